SELECT a.code, a.year, a.country AS access_country, s.country AS supply_country,
  a.basic, a.limited, a.unimproved, a.surface, a.basic_rate_change,
  s.safely_managed, s.access_on_premises, s.available_when_needed,
  s.free_from_contamination, s.piped, s.nonpiped
FROM access_levels a JOIN supply_levels s ON a.code = s.code AND a.year = s.year
