SELECT player, k_mode AS gamemode,
  CAST(count_if(outcome = 'Win') AS BIGINT) AS wins,
  CAST(count_if(outcome = 'Lose') AS BIGINT) AS losses,
  CAST(count_if(outcome = 'Win') + count_if(outcome = 'Lose') AS BIGINT) AS games,
  count_if(outcome = 'Win') / (count_if(outcome = 'Win') + count_if(outcome = 'Lose')) AS winrate,
  CAST(row_number() OVER (PARTITION BY player ORDER BY count_if(outcome = 'Win') / (count_if(outcome = 'Win') + count_if(outcome = 'Lose')) DESC, k_mode) AS BIGINT) AS position
FROM games
WHERE k_mode IS NOT NULL
GROUP BY player, k_mode
HAVING count_if(outcome = 'Win') + count_if(outcome = 'Lose') >= 5
