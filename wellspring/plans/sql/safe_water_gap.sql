WITH a AS (
    SELECT code, year, min(basic) AS basic FROM access_levels GROUP BY code, year HAVING count(DISTINCT basic) = 1
), s AS (
    SELECT code, year, min(safely_managed) AS safely_managed FROM supply_levels GROUP BY code, year HAVING count(DISTINCT safely_managed) = 1
)
SELECT code, year, basic, safely_managed, basic - safely_managed AS gap
FROM a JOIN s USING (code, year)
QUALIFY row_number() OVER (PARTITION BY code ORDER BY year DESC) = 1
