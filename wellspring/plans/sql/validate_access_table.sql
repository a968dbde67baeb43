WITH v AS (
  SELECT
    count(*) FILTER (WHERE code IS NULL) AS null_code,
    count(*) FILTER (WHERE country IS NULL) AS null_country,
    count(*) FILTER (WHERE year IS NULL) AS null_year,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT code, year FROM access_levels)) AS repeated_key,
    count(*) FILTER (WHERE basic < 0 OR basic > 100 OR limited < 0 OR limited > 100
      OR unimproved < 0 OR unimproved > 100 OR surface < 0 OR surface > 100) AS out_of_range
  FROM access_levels
)
SELECT rule, n_violations, n_violations = 0 AS passed FROM (
  UNPIVOT v ON null_code, null_country, null_year, repeated_key, out_of_range
  INTO NAME rule VALUE n_violations
)
