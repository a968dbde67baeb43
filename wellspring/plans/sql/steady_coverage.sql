WITH agreed AS (
    SELECT code, year, min(basic) AS basic FROM access_levels GROUP BY code, year HAVING count(DISTINCT basic) = 1
), runs AS (
    SELECT s.code, s.year AS first_year, e.year AS last_year,
           avg(m.basic) AS mean
    FROM agreed s JOIN agreed e ON s.code = e.code AND s.year <= e.year
    JOIN agreed m ON m.code = s.code AND m.year BETWEEN s.year AND e.year
    GROUP BY ALL
), lowest AS (
    SELECT a.code, a.year, a.basic, r.first_year, min(r.mean) AS mean
    FROM agreed a JOIN runs r ON r.code = a.code AND a.year BETWEEN r.first_year AND r.last_year
    GROUP BY ALL
)
SELECT code, year, basic, max(mean) AS steady_basic FROM lowest GROUP BY code, year, basic
