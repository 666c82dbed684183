, stacked AS (
  SELECT player, 'map_name' AS dimension, k_map AS value, outcome FROM games
  UNION ALL SELECT player, 'gamemode', k_mode, outcome FROM games
  UNION ALL SELECT player, 'side', k_side, outcome FROM games
  UNION ALL SELECT player, 'hero', hero, outcome FROM games
  UNION ALL SELECT player, 'role', k_role, outcome FROM games
)
SELECT player, dimension, value, CAST(count_if(outcome = 'Win') AS BIGINT) AS wins,
  CAST(count_if(outcome = 'Lose') AS BIGINT) AS losses,
  CAST(count(*) AS BIGINT) AS games,
  count_if(outcome = 'Win') / count(*) AS winrate
FROM stacked WHERE value IS NOT NULL GROUP BY player, dimension, value
