WITH readings AS (
    SELECT platform_number, cycle_number, n_levels, name, value
    FROM (UNPIVOT levels ON chla, doxy, psal, temp) SEMI JOIN bgc_profiles USING (platform_number)
)
SELECT platform_number, a.name AS parameter_a, b.name AS parameter_b, count(*) AS pair_count,
       if(count(DISTINCT a.value) > 1 AND count(DISTINCT b.value) > 1, corr(a.value, b.value), NULL) AS correlation
FROM readings a JOIN readings b USING (platform_number, cycle_number, n_levels)
WHERE a.name < b.name GROUP BY ALL
