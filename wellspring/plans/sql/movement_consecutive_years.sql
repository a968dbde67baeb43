WITH years AS (SELECT DISTINCT year FROM access_levels),
pairs AS (
  SELECT year AS y, (SELECT min(year) FROM years y2 WHERE y2.year > years.year) AS z FROM years
),
ext AS (
  SELECT year, min(basic) AS lo, max(basic) AS hi FROM access_levels
  WHERE basic IS NOT NULL GROUP BY year
),
members AS (
  SELECT a.year, 'lowest' AS extreme, a.country FROM access_levels a JOIN ext e ON a.year = e.year AND a.basic = e.lo
  UNION ALL
  SELECT a.year, 'highest' AS extreme, a.country FROM access_levels a JOIN ext e ON a.year = e.year AND a.basic = e.hi
)
SELECT DISTINCT p.y AS base_year, p.z AS comparison_year, m.extreme, m.country
FROM pairs p JOIN members m ON m.year = p.y
WHERE p.z IS NOT NULL AND m.country IS NOT NULL
  AND EXISTS (SELECT 1 FROM ext WHERE ext.year = p.z)
  AND NOT EXISTS (SELECT 1 FROM members m2 WHERE m2.year = p.z AND m2.extreme = m.extreme AND m2.country = m.country)
