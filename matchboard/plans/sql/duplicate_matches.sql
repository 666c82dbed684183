, lineups AS (
  SELECT sheet_row, list({'player': player, 'role': role, 'hero': hero} ORDER BY slot) AS lineup
  FROM lineup GROUP BY sheet_row
), full_rows AS (
  SELECT m.*, l.lineup FROM matches m LEFT JOIN lineups l ON l.sheet_row = m.sheet_row WHERE m.match_id IS NOT NULL
)
SELECT match_id, CAST(count(*) AS BIGINT) AS rows, min(sheet_row) AS first_row, max(sheet_row) AS last_row,
  count(DISTINCT (played_at, season, year, month, map_name, gamemode, side, outcome, lineup)::VARCHAR) = 1 AS identical
FROM full_rows GROUP BY match_id HAVING count(*) > 1
