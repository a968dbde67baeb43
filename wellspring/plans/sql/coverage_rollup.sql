WITH areas AS (
    SELECT code, year, min(basic) AS basic FROM access_levels
    WHERE contains(code, '.') GROUP BY code, year HAVING count(DISTINCT basic) = 1
), places AS (
    SELECT 'region' AS level, split_part(code, '.', 1) || '.' || split_part(code, '.', 2) AS place, * FROM areas
    UNION ALL SELECT 'country', split_part(code, '.', 1), * FROM areas
    UNION ALL SELECT 'all', 'all', * FROM areas
)
SELECT level, place, year, count(*) AS n_areas, count(*) FILTER (basic = 100) AS n_full, avg(basic) AS mean_basic
FROM places GROUP BY ALL
