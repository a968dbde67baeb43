SELECT country, year, count(basic) AS n_observed,
  count(*) FILTER (WHERE basic = 100) AS n_full,
  CAST(count(*) FILTER (WHERE basic = 100) AS DOUBLE) / nullif(count(basic), 0) AS full_share
FROM access_levels GROUP BY country, year
