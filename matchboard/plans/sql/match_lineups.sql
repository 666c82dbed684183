, shown AS (
  SELECT sheet_row, list({'player': player, 'role': COALESCE(role, 'N/A'), 'hero': hero} ORDER BY slot)
    FILTER (WHERE hero IS NOT NULL AND hero <> 'not present') AS participants
  FROM lineup GROUP BY sheet_row
)
SELECT m.sheet_row, COALESCE(s.participants, []) AS participants, CAST(len(COALESCE(s.participants, [])) AS INTEGER) AS size
FROM matches m LEFT JOIN shown s ON s.sheet_row = m.sheet_row
