WITH v AS (
    SELECT code, year, min(basic) AS basic FROM access_levels GROUP BY code, year HAVING count(DISTINCT basic) = 1
)
SELECT n.code AS country_code, n.year, n.basic AS national_basic, count(*) AS n_areas,
    min(a.basic) AS lowest_basic, max(a.basic) AS highest_basic, avg(a.basic) AS mean_basic,
    count(*) FILTER (a.basic < n.basic) AS n_below,
    n.basic < min(a.basic) OR n.basic > max(a.basic) AS outside_range
FROM v n JOIN v a ON a.year = n.year AND contains(a.code, '.') AND split_part(a.code, '.', 1) = n.code
WHERE NOT contains(n.code, '.')
GROUP BY n.code, n.year, n.basic
