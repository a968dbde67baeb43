SELECT DISTINCT country FROM access_levels WHERE year = 2000 AND basic = 100 AND country IS NOT NULL
EXCEPT
SELECT country FROM access_levels WHERE year = 2015 AND basic = 100
