SELECT player, k_map AS map_name, CASE WHEN side = 'Attack Attack' THEN 'Overall' ELSE side END AS side, season,
  TRY_CAST(nullif(regexp_extract(season, '[0-9]+'), '') AS BIGINT) AS season_number,
  CAST(count_if(outcome = 'Win') AS BIGINT) AS wins, CAST(count_if(outcome = 'Lose') AS BIGINT) AS losses,
  CAST(count(*) AS BIGINT) AS games, count_if(outcome = 'Win') / count(*) AS winrate
FROM games
WHERE k_map IS NOT NULL AND season IS NOT NULL AND side IN ('Attack', 'Defense', 'Attack Attack')
GROUP BY player, k_map, side, season
