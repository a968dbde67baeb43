SELECT code, min(year) AS first_full_year, count(DISTINCT year) AS n_full_years
FROM access_levels WHERE basic = 100 GROUP BY code
