SELECT basic AS level, count(*) AS n_countries,
  coalesce(list(country ORDER BY country) FILTER (WHERE country IS NOT NULL), []) AS countries
FROM access_levels WHERE year = 2015 AND basic IS NOT NULL
GROUP BY basic ORDER BY basic DESC LIMIT 1
