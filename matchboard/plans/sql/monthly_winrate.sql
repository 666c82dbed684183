SELECT player, year, month, CAST(count_if(outcome = 'Win') AS BIGINT) AS wins,
  CAST(count_if(outcome = 'Lose') AS BIGINT) AS losses,
  CAST(count(*) AS BIGINT) AS games,
  count_if(outcome = 'Win') / count(*) AS winrate FROM games WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY player, year, month
