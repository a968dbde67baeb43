SELECT DISTINCT a.code, a.year, a.country AS access_name, s.country AS supply_name
FROM (SELECT DISTINCT code, year, country FROM access_levels) a
JOIN (SELECT DISTINCT code, year, country FROM supply_levels) s ON a.code = s.code AND a.year = s.year
WHERE a.country IS DISTINCT FROM s.country
