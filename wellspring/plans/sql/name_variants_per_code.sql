SELECT code, count(DISTINCT country) AS n_names, list(DISTINCT country ORDER BY country) AS names
FROM access_levels WHERE country IS NOT NULL
GROUP BY code HAVING count(DISTINCT country) >= 2
