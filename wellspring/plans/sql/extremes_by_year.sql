WITH ext AS (
  SELECT year, min(basic) AS lo, max(basic) AS hi FROM access_levels
  WHERE basic IS NOT NULL GROUP BY year
), picks AS (
  SELECT year, 'lowest' AS extreme, lo AS level FROM ext
  UNION ALL
  SELECT year, 'highest' AS extreme, hi AS level FROM ext
)
SELECT p.year, p.extreme, p.level, count(*) AS n_countries,
  coalesce(list(a.country ORDER BY a.country) FILTER (WHERE a.country IS NOT NULL), []) AS countries
FROM picks p JOIN access_levels a ON a.year = p.year AND a.basic = p.level
GROUP BY p.year, p.extreme, p.level
