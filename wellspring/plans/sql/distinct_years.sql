SELECT DISTINCT year FROM access_levels ORDER BY year
