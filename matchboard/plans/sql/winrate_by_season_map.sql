SELECT player, season, k_map AS map_name,
  CAST(count_if(outcome = 'Win') AS BIGINT) AS wins,
  CAST(count_if(outcome = 'Lose') AS BIGINT) AS losses,
  CAST(count_if(outcome = 'Win') + count_if(outcome = 'Lose') AS BIGINT) AS games,
  count_if(outcome = 'Win') / (count_if(outcome = 'Win') + count_if(outcome = 'Lose')) AS winrate,
  CAST(row_number() OVER (PARTITION BY player, season ORDER BY count_if(outcome = 'Win') / (count_if(outcome = 'Win') + count_if(outcome = 'Lose')) DESC, k_map) AS BIGINT) AS position
FROM games
WHERE k_map IS NOT NULL AND season IS NOT NULL
GROUP BY player, season, k_map
HAVING count_if(outcome = 'Win') + count_if(outcome = 'Lose') >= 5
