SELECT code, year, count(*) AS n_rows,
  count(DISTINCT (code, country, year, basic, limited, unimproved, surface, basic_rate_change)) AS n_versions
FROM access_levels GROUP BY code, year HAVING count(*) > 1
