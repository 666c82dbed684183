, per_map AS (
  SELECT player, season, k_map, count(*) AS games FROM games
  WHERE season IS NOT NULL AND k_map IS NOT NULL GROUP BY player, season, k_map
)
SELECT player, season, CAST(count(*) AS BIGINT) AS maps, CAST(sum(games) AS BIGINT) AS games,
  arg_min(k_map, (-games, k_map)) AS top_map, max(games) / sum(games) AS top_share
FROM per_map GROUP BY player, season
