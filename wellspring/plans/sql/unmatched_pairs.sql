SELECT code, year, 'access' AS only_in FROM (
  SELECT DISTINCT code, year FROM access_levels
  EXCEPT SELECT DISTINCT code, year FROM supply_levels)
UNION ALL
SELECT code, year, 'supply' AS only_in FROM (
  SELECT DISTINCT code, year FROM supply_levels
  EXCEPT SELECT DISTINCT code, year FROM access_levels)
