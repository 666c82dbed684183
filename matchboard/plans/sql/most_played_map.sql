, p AS (SELECT player, k_map AS map_name, CAST(count(*) AS BIGINT) AS games,
  CAST(row_number() OVER (PARTITION BY player ORDER BY count(*) DESC, k_map) AS BIGINT) AS position
FROM games WHERE k_map IS NOT NULL GROUP BY player, k_map)
SELECT player, map_name, games FROM p WHERE position = 1
