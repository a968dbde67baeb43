WITH a AS (SELECT year, basic, limited, unimproved, surface FROM access_levels),
s AS (
  SELECT year, safely_managed, access_on_premises, available_when_needed,
    free_from_contamination, piped, nonpiped FROM supply_levels
),
al AS (SELECT year, measure, value FROM a UNPIVOT INCLUDE NULLS (value FOR measure IN (basic, limited, unimproved, surface))),
sl AS (
  SELECT year, measure, value FROM s UNPIVOT INCLUDE NULLS (value FOR measure IN (
    safely_managed, access_on_premises, available_when_needed, free_from_contamination, piped, nonpiped))
),
u AS (
  SELECT 'access_levels' AS source, year, measure, value FROM al
  UNION ALL
  SELECT 'supply_levels' AS source, year, measure, value FROM sl
)
SELECT source, measure, year,
  count(*) FILTER (WHERE value < 100) AS n_below,
  count(*) FILTER (WHERE value = 100) AS n_full,
  count(*) FILTER (WHERE value > 100) AS n_above,
  count(*) FILTER (WHERE value IS NULL) AS n_missing
FROM u GROUP BY source, measure, year
