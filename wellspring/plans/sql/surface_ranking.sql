SELECT surface, country FROM access_levels WHERE year = 2015 AND surface IS NOT NULL
ORDER BY surface, country NULLS LAST
