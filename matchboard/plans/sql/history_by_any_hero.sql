SELECT m.sheet_row, m.match_id, m.map_name, m.outcome, CAST(count(*) AS INTEGER) AS players
FROM matches m JOIN lineup l ON l.sheet_row = m.sheet_row
WHERE l.hero = 'Brakka' GROUP BY m.sheet_row, m.match_id, m.map_name, m.outcome
