WITH ext AS (
  SELECT year, min(basic) AS lo, max(basic) AS hi FROM access_levels
  WHERE basic IS NOT NULL AND year IN (2000, 2015) GROUP BY year
),
members AS (
  SELECT a.year, 'lowest' AS extreme, a.country FROM access_levels a JOIN ext e ON a.year = e.year AND a.basic = e.lo
  UNION ALL
  SELECT a.year, 'highest' AS extreme, a.country FROM access_levels a JOIN ext e ON a.year = e.year AND a.basic = e.hi
),
ok AS (SELECT count(*) = 2 AS both_years FROM ext)
SELECT DISTINCT m.extreme, 'left' AS direction, m.country FROM members m, ok
WHERE ok.both_years AND m.year = 2000 AND m.country IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM members m2 WHERE m2.year = 2015 AND m2.extreme = m.extreme AND m2.country = m.country)
UNION ALL
SELECT DISTINCT m.extreme, 'entered' AS direction, m.country FROM members m, ok
WHERE ok.both_years AND m.year = 2015 AND m.country IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM members m2 WHERE m2.year = 2000 AND m2.extreme = m.extreme AND m2.country = m.country)
