WITH a AS (
  SELECT year, count(*) AS n_rows,
    count(*) FILTER (WHERE basic IS NULL AND limited IS NULL AND unimproved IS NULL
      AND surface IS NULL AND basic_rate_change IS NULL) AS n_all_missing,
    count(*) FILTER (WHERE code IS NULL) AS code,
    count(*) FILTER (WHERE country IS NULL) AS country,
    count(*) FILTER (WHERE basic IS NULL) AS basic,
    count(*) FILTER (WHERE limited IS NULL) AS limited,
    count(*) FILTER (WHERE unimproved IS NULL) AS unimproved,
    count(*) FILTER (WHERE surface IS NULL) AS surface,
    count(*) FILTER (WHERE basic_rate_change IS NULL) AS basic_rate_change
  FROM access_levels GROUP BY year
), s AS (
  SELECT year, count(*) AS n_rows,
    count(*) FILTER (WHERE safely_managed IS NULL AND access_on_premises IS NULL
      AND available_when_needed IS NULL AND free_from_contamination IS NULL
      AND piped IS NULL AND nonpiped IS NULL) AS n_all_missing,
    count(*) FILTER (WHERE code IS NULL) AS code,
    count(*) FILTER (WHERE country IS NULL) AS country,
    count(*) FILTER (WHERE safely_managed IS NULL) AS safely_managed,
    count(*) FILTER (WHERE access_on_premises IS NULL) AS access_on_premises,
    count(*) FILTER (WHERE available_when_needed IS NULL) AS available_when_needed,
    count(*) FILTER (WHERE free_from_contamination IS NULL) AS free_from_contamination,
    count(*) FILTER (WHERE piped IS NULL) AS piped,
    count(*) FILTER (WHERE nonpiped IS NULL) AS nonpiped
  FROM supply_levels GROUP BY year
)
SELECT 'access_levels' AS source, column_name, year, n_rows, n_null, n_all_missing FROM (
  UNPIVOT a ON code, country, basic, limited, unimproved, surface, basic_rate_change
  INTO NAME column_name VALUE n_null)
UNION ALL
SELECT 'supply_levels' AS source, column_name, year, n_rows, n_null, n_all_missing FROM (
  UNPIVOT s ON code, country, safely_managed, access_on_premises, available_when_needed,
    free_from_contamination, piped, nonpiped
  INTO NAME column_name VALUE n_null)
