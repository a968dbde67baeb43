SELECT 'access_levels' AS source, code, year, measure, value FROM (
  UNPIVOT (SELECT code, year, basic, limited, unimproved, surface FROM access_levels)
  ON basic, limited, unimproved, surface INTO NAME measure VALUE value
) WHERE value < 0 OR value > 100
UNION ALL
SELECT 'supply_levels' AS source, code, year, measure, value FROM (
  UNPIVOT (SELECT code, year, safely_managed, access_on_premises, available_when_needed,
      free_from_contamination, piped, nonpiped FROM supply_levels)
  ON safely_managed, access_on_premises, available_when_needed, free_from_contamination, piped, nonpiped
  INTO NAME measure VALUE value
) WHERE value < 0 OR value > 100
