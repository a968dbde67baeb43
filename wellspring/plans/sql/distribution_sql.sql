SELECT country, year, piped, nonpiped FROM supply_levels
WHERE piped IS NOT NULL AND nonpiped IS NOT NULL
ORDER BY country, year, piped, nonpiped
