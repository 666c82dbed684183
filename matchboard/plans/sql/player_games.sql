SELECT sheet_row, player, match_id, played_at, season, year, month, map_name, gamemode, side, outcome, role, hero
FROM games
