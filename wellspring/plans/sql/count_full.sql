SELECT count(*) FILTER (WHERE basic = 100) AS n_full FROM access_levels WHERE year = 2015
