SELECT code, country, year, safely_managed, access_on_premises, available_when_needed,
  free_from_contamination, piped, nonpiped, count(*) AS copies
FROM supply_levels
GROUP BY ALL
