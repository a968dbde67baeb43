WITH r AS (
    SELECT split_part(code, '.', 1) AS country_code, country FROM access_levels
    UNION ALL SELECT split_part(code, '.', 1), country FROM supply_levels
), votes AS (
    SELECT country_code, trim(country, ' ') AS name, count(*) AS n FROM r
    WHERE trim(country, ' ') <> '' AND NOT contains(country, chr(65533)) GROUP BY ALL
), best AS (
    SELECT country_code, name FROM votes
    QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY n DESC, name) = 1
)
SELECT country_code, any_value(best.name) AS country, count(DISTINCT r.country) AS n_names, count(*) AS n_rows
FROM r LEFT JOIN best USING (country_code) GROUP BY country_code
