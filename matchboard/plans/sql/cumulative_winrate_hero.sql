SELECT player, CAST(row_number() OVER w AS BIGINT) AS game_num, sheet_row, match_id, played_at,
  CAST(count_if(outcome = 'Win') OVER w AS BIGINT) AS wins,
  count_if(outcome = 'Win') OVER w / row_number() OVER w AS winrate
FROM games WHERE played_at IS NOT NULL AND hero = 'Brakka'
WINDOW w AS (PARTITION BY player ORDER BY played_at, match_id ASC NULLS LAST, sheet_row ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
