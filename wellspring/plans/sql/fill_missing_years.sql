WITH v AS (
    SELECT code, year, min(basic) AS basic FROM access_levels GROUP BY code, year HAVING count(DISTINCT basic) = 1
), span AS (
    SELECT code, unnest(range(min(year), max(year) + 1))::INT AS year FROM v GROUP BY code
), around AS (
    SELECT span.code, span.year, v.basic,
        max(v.year) OVER before AS y0, max_by(v.basic, v.year) OVER before AS b0,
        min(v.year) OVER after AS y1, min_by(v.basic, v.year) OVER after AS b1
    FROM span LEFT JOIN v USING (code, year)
    WINDOW before AS (PARTITION BY span.code ORDER BY span.year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
        after AS (PARTITION BY span.code ORDER BY span.year ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT code, year, coalesce(basic::DOUBLE, b0 + (b1 - b0) * (year - y0) / (y1 - y0)) AS basic, basic IS NULL AS estimated
FROM around
