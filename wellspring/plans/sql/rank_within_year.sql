SELECT year, code, basic,
  CAST(dense_rank() OVER (PARTITION BY year ORDER BY basic) AS INTEGER) AS level_rank
FROM access_levels WHERE basic IS NOT NULL
