SELECT basic, country, year FROM access_levels WHERE year = 2015 AND basic IS NOT NULL
