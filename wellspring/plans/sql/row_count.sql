SELECT count(*) AS n_rows FROM access_levels
