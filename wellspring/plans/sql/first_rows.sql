SELECT access_on_premises, country, year FROM supply_levels
WHERE year = 2000 AND access_on_premises IS NOT NULL
ORDER BY access_on_premises, country NULLS LAST LIMIT 20
