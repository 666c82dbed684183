SELECT sheet_row, match_id, season, map_name, outcome, COALESCE(strftime(played_at, '%d.%m.%Y'), 'Invalid Date') AS date_label,
  CASE WHEN outcome = 'Win' THEN 'VICTORY' ELSE 'DEFEAT' END AS result_label,
  concat_ws(' • ', gamemode, COALESCE(strftime(played_at, '%d.%m.%Y'), 'Invalid Date'), CASE WHEN side <> 'Attack Attack' THEN side END) AS subtitle
FROM matches WHERE map_name IS NOT NULL
