SELECT min(year) AS base_year, max(year) AS comparison_year
FROM (SELECT DISTINCT year FROM access_levels ORDER BY year LIMIT 2) y
HAVING count(*) = 2
