WITH pairs AS (
    SELECT code, year, CASE WHEN count(DISTINCT safely_managed) = 1 THEN min(safely_managed) END AS reported,
           min(access_on_premises) AS p, min(available_when_needed) AS a, min(free_from_contamination) AS c
    FROM supply_levels GROUP BY code, year
), alike AS (
    SELECT pairs.code, pairs.year, reported, coalesce(least(p, a, c), basic, -1) AS least, p IS NULL AS no_p, a IS NULL AS no_a, c IS NULL AS no_c
    FROM pairs LEFT JOIN (SELECT code, year, min(basic) AS basic FROM access_levels GROUP BY code, year) b
    ON b.code = pairs.code AND b.year = pairs.year
), others AS (
    SELECT *, sum(reported) OVER same AS total, count(reported) OVER same AS n,
           (sum(reported) OVER () - coalesce(reported, 0)) / (count(reported) OVER () - (reported IS NOT NULL)::int) AS overall
    FROM alike WINDOW same AS (PARTITION BY least, no_p, no_a, no_c)
)
SELECT code, year, reported,
       greatest(0, least(100, (coalesce(total, 0) - coalesce(reported, 0) + overall) / (n - (reported IS NOT NULL)::int + 1))) AS estimate
FROM others
