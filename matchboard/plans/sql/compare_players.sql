, pick AS (SELECT player, slot FROM roster ORDER BY slot LIMIT 3),
rates AS (SELECT player, hero AS hero,
  CAST(count_if(outcome = 'Win') AS BIGINT) AS wins,
  CAST(count_if(outcome = 'Lose') AS BIGINT) AS losses,
  CAST(count_if(outcome = 'Win') + count_if(outcome = 'Lose') AS BIGINT) AS games,
  count_if(outcome = 'Win') / (count_if(outcome = 'Win') + count_if(outcome = 'Lose')) AS winrate,
  CAST(row_number() OVER (PARTITION BY player ORDER BY count_if(outcome = 'Win') / (count_if(outcome = 'Win') + count_if(outcome = 'Lose')) DESC, hero) AS BIGINT) AS position
FROM games
WHERE hero IS NOT NULL
GROUP BY player, hero
HAVING count_if(outcome = 'Win') + count_if(outcome = 'Lose') >= 5)
SELECT r.*, r.player = (SELECT player FROM main_player) AS is_primary
FROM rates r WHERE r.player IN (SELECT player FROM pick)
