SELECT
    Status_civil,
    count(*) AS n_rows,
    n_rows - count(Renda_familiar) AS n_missing,
    100 * n_missing / n_rows AS pct_missing,
    50 * n_missing < n_rows AS under_2_pct
FROM load_typed_customers
GROUP BY Status_civil
