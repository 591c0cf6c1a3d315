SELECT
    least(list_min(a.ids), list_min(b.ids)) AS id_a,
    greatest(list_min(a.ids), list_min(b.ids)) AS id_b,
    field_name
FROM profiles_with_a_gap a
JOIN profiles_with_a_gap b USING (field_name, rest)
WHERE a.value < b.value
