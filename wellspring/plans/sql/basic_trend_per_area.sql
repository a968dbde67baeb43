SELECT code, count(basic) AS n_points,
  regr_slope(basic, year) AS slope,
  CASE WHEN min(basic_rate_change) = max(basic_rate_change) THEN min(basic_rate_change) END AS stated_rate
FROM access_levels GROUP BY code
HAVING count(DISTINCT year) FILTER (WHERE basic IS NOT NULL) >= 2
