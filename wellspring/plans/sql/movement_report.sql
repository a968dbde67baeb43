WITH years AS (SELECT DISTINCT year FROM access_levels ORDER BY year LIMIT 2),
pair AS (
  SELECT min(year) AS b, max(year) AS c FROM years HAVING count(*) = 2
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
SELECT DISTINCT m.extreme, m.country
FROM members m, pair
WHERE m.year = pair.b AND m.country IS NOT NULL
  AND EXISTS (SELECT 1 FROM ext WHERE ext.year = pair.c)
  AND NOT EXISTS (
    SELECT 1 FROM members m2 WHERE m2.year = pair.c AND m2.extreme = m.extreme AND m2.country = m.country
  )
