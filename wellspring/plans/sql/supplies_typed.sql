SELECT country, year,
  coalesce(access_on_premises, 0) AS access_on_premises,
  coalesce(available_when_needed, 0) AS available_when_needed,
  coalesce(free_from_contamination, 0) AS free_from_contamination,
  coalesce(piped, 0) AS piped,
  coalesce(nonpiped, 0) AS nonpiped
FROM supply_levels
