SELECT access_on_premises, count(*) AS count FROM supply_levels
WHERE year = 2000 AND access_on_premises IS NOT NULL
GROUP BY access_on_premises ORDER BY access_on_premises DESC
