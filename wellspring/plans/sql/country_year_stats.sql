SELECT country, year, count(*) AS n_rows, count(basic) AS n_basic,
  min(basic) AS min_basic, max(basic) AS max_basic, avg(basic) AS mean_basic,
  CAST(quantile_disc(basic, 0.5) AS INTEGER) AS median_basic
FROM access_levels GROUP BY country, year
