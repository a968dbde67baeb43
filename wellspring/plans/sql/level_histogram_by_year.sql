SELECT year, access_on_premises, count(*) AS count FROM supply_levels
WHERE access_on_premises IS NOT NULL GROUP BY year, access_on_premises
