SELECT year, code, country, basic, position FROM (
  SELECT year, code, country, basic,
    CAST(rank() OVER (PARTITION BY year ORDER BY basic) AS INTEGER) AS position
  FROM access_levels WHERE basic IS NOT NULL
) WHERE position <= 10
