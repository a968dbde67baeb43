SELECT year, basic AS level, count(*) AS n_rows,
  count(DISTINCT country) AS n_distinct_countries,
  coalesce(list(DISTINCT country ORDER BY country) FILTER (WHERE country IS NOT NULL), []) AS countries
FROM access_levels WHERE basic IS NOT NULL
GROUP BY year, basic
