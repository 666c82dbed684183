, qualified AS (
  SELECT g.* FROM games g
  WHERE g.k_map IS NOT NULL AND (g.player, g.k_map) IN (
    SELECT (player, k_map) FROM games WHERE k_map IS NOT NULL GROUP BY player, k_map HAVING count(*) >= 5)
)
SELECT sheet_row, player, k_map AS map_name, side, outcome, hero, role FROM qualified
