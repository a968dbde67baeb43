WITH areas AS (
    SELECT split_part(code, '.', 1) AS country_code, code, year, min(basic) AS basic FROM access_levels
    WHERE contains(code, '.') GROUP BY code, year HAVING count(DISTINCT basic) = 1
)
SELECT a.country_code, a.year, count(DISTINCT a.code) AS n_areas,
       CASE WHEN avg(a.basic) <> 0 THEN avg(abs(a.basic - b.basic)) / (2 * avg(a.basic)) END AS gini
FROM areas a JOIN areas b USING (country_code, year) GROUP BY a.country_code, a.year
