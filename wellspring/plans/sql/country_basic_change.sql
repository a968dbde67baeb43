SELECT country,
  avg(basic) FILTER (WHERE year = 2000) AS mean_2000,
  avg(basic) FILTER (WHERE year = 2015) AS mean_2015,
  count(basic) FILTER (WHERE year = 2000) AS n_2000,
  count(basic) FILTER (WHERE year = 2015) AS n_2015,
  avg(basic) FILTER (WHERE year = 2015) - avg(basic) FILTER (WHERE year = 2000) AS change
FROM access_levels
WHERE year IN (2000, 2015) AND basic IS NOT NULL
GROUP BY country
HAVING count(basic) FILTER (WHERE year = 2000) > 0 AND count(basic) FILTER (WHERE year = 2015) > 0
