SELECT count(*) FILTER (WHERE basic < 100) AS n_restricted FROM access_levels WHERE year = 2015
