, rolled AS (
  SELECT player, season, sheet_row,
    CAST(row_number() OVER (PARTITION BY player ORDER BY played_at, match_id ASC NULLS LAST, sheet_row) AS BIGINT) AS game_num,
    CAST(count(*) OVER w AS BIGINT) AS games, CAST(count_if(outcome = 'Win') OVER w AS BIGINT) AS wins,
    count_if(outcome = 'Win') OVER w / count(*) OVER w AS winrate
  FROM games WHERE played_at IS NOT NULL
  WINDOW w AS (PARTITION BY player ORDER BY played_at, match_id ASC NULLS LAST, sheet_row ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT player, season, max(game_num) AS game_num, arg_max(games, game_num) AS games,
  arg_max(wins, game_num) AS wins, arg_max(winrate, game_num) AS winrate
FROM rolled WHERE season IS NOT NULL GROUP BY player, season
