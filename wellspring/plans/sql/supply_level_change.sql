WITH per_code AS (
  SELECT code,
    min(safely_managed) FILTER (WHERE year = 2000) AS b_min, max(safely_managed) FILTER (WHERE year = 2000) AS b_max,
    min(safely_managed) FILTER (WHERE year = 2015) AS c_min, max(safely_managed) FILTER (WHERE year = 2015) AS c_max
  FROM supply_levels WHERE safely_managed IS NOT NULL AND year IN (2000, 2015) GROUP BY code
)
SELECT code,
  CASE WHEN b_min = b_max THEN b_min END AS safely_managed_2000,
  CASE WHEN c_min = c_max THEN c_min END AS safely_managed_2015,
  (CASE WHEN c_min = c_max THEN c_min END) - (CASE WHEN b_min = b_max THEN b_min END) AS change,
  (b_min <> b_max OR c_min <> c_max) AS ambiguous
FROM per_code WHERE b_min IS NOT NULL AND c_min IS NOT NULL
