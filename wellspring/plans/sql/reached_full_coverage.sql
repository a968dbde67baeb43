WITH per_code AS (
  SELECT code,
    min(basic) FILTER (WHERE year = 2000) AS b_min, max(basic) FILTER (WHERE year = 2000) AS b_max,
    min(basic) FILTER (WHERE year = 2015) AS c_min, max(basic) FILTER (WHERE year = 2015) AS c_max
  FROM access_levels WHERE basic IS NOT NULL AND year IN (2000, 2015) GROUP BY code
)
SELECT code, b_min AS basic_2000 FROM per_code
WHERE b_min = b_max AND c_min = c_max AND b_min < 100 AND c_min = 100
