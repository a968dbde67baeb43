SELECT code, year, CAST(basic + limited + unimproved + surface AS INTEGER) AS share_sum
FROM access_levels
WHERE basic IS NOT NULL AND limited IS NOT NULL AND unimproved IS NOT NULL AND surface IS NOT NULL
  AND basic + limited + unimproved + surface <> 100
