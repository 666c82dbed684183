SELECT player, season, k_map AS map_name, CAST(count(*) AS BIGINT) AS games,
  count(*) / sum(count(*)) OVER (PARTITION BY player, season) AS share
FROM games WHERE season IS NOT NULL AND k_map IS NOT NULL GROUP BY player, season, k_map
