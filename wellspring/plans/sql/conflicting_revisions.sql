SELECT code, year,
  coalesce(list(DISTINCT basic ORDER BY basic) FILTER (WHERE basic IS NOT NULL), []) AS basic_values,
  bool_or(basic IS NULL) AS has_null,
  min(basic) AS min_basic, max(basic) AS max_basic
FROM access_levels GROUP BY code, year
HAVING count(DISTINCT basic) + max(CASE WHEN basic IS NULL THEN 1 ELSE 0 END) >= 2
