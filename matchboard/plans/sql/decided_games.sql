, lineups AS (
  SELECT sheet_row, list({'player': player, 'role': role, 'hero': hero} ORDER BY slot) AS lineup
  FROM lineup GROUP BY sheet_row
)
SELECT m.sheet_row, m.match_id, m.played_at, m.season, m.year, m.month, m.map_name, m.gamemode, m.side, m.outcome, l.lineup
FROM matches m LEFT JOIN lineups l ON l.sheet_row = m.sheet_row
WHERE m.outcome IN ('Win', 'Lose')
