SELECT country, year, count(*) AS n_rows,
  count(*) FILTER (WHERE basic < 100) AS n_restricted,
  count(*) FILTER (WHERE basic = 100) AS n_full
FROM access_levels GROUP BY country, year
