-- The lowest and highest income of each standard band.
SELECT label, lowest, coalesce(nextafter(lead(lowest) OVER (ORDER BY lowest), 0), 'inf') AS highest
FROM (
    VALUES
        ('-inf'::DOUBLE, 'Acima de 100000'),
        (nextafter(1000::DOUBLE, 2000), '1000----|20000'),
        (20000, '20000---|40000'),
        (40000, '40000---|60000'),
        (60000, '60000---|80000'),
        (80000, '80000--|100000'),
        (100000, 'Acima de 100000')
) AS bands (lowest, label)
