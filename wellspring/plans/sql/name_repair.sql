WITH damaged AS (
  SELECT DISTINCT code, year, country AS access_name FROM access_levels
  WHERE strpos(country, chr(65533)) > 0
),
candidates AS (
  SELECT DISTINCT d.access_name, s.country AS supply_name
  FROM damaged d JOIN supply_levels s ON s.code = d.code AND s.year = d.year
  WHERE s.country IS NOT NULL AND length(s.country) = length(d.access_name)
    AND list_bool_and(list_transform(range(1, length(d.access_name) + 1),
      lambda i: substring(d.access_name, i, 1) = chr(65533)
        OR substring(d.access_name, i, 1) = substring(s.country, i, 1)))
)
SELECT n.access_name,
  CASE WHEN count(c.supply_name) = 1 THEN min(c.supply_name) END AS repaired_name,
  count(c.supply_name) AS n_candidates
FROM (SELECT DISTINCT access_name FROM damaged) n
LEFT JOIN candidates c ON c.access_name = n.access_name
GROUP BY n.access_name
