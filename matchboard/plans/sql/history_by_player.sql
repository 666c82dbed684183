SELECT m.sheet_row, m.match_id, m.map_name, m.outcome, l.hero
FROM matches m JOIN lineup l ON l.sheet_row = m.sheet_row
WHERE l.player = (SELECT player FROM main_player) AND l.hero IS NOT NULL AND l.hero <> 'not present'
