, ordered AS (
  SELECT sheet_row, match_id, played_at,
    (max(played_at, 2) OVER (ORDER BY match_id, sheet_row ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))[2] AS latest_before
  FROM matches WHERE match_id IS NOT NULL AND played_at IS NOT NULL
)
SELECT sheet_row, match_id, played_at, latest_before,
  CAST(date_diff('day', CAST(played_at AS DATE), CAST(latest_before AS DATE)) AS INTEGER) AS days_late
FROM ordered
WHERE date_diff('day', CAST(played_at AS DATE), CAST(latest_before AS DATE)) >= 3
