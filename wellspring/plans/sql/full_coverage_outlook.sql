WITH v AS (
    SELECT code, year, min(basic) AS basic FROM access_levels GROUP BY code, year HAVING count(DISTINCT basic) = 1
), latest AS (
    SELECT code, max(year) AS last_year, max_by(basic, year) AS last_basic FROM v GROUP BY code
), rates AS (
    SELECT code, CASE WHEN count(DISTINCT basic_rate_change) = 1 AND isfinite(min(basic_rate_change)) THEN min(basic_rate_change) END AS stated_rate
    FROM access_levels GROUP BY code
)
SELECT code, last_year, last_basic, stated_rate,
    CASE WHEN last_basic >= 100 THEN last_year::DOUBLE
        WHEN stated_rate > 0 THEN last_year + (100 - last_basic) / stated_rate END AS full_year
FROM latest JOIN rates USING (code)
