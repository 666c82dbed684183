, ordered AS (
  SELECT CAST(row_number() OVER (ORDER BY match_id DESC NULLS LAST, sheet_row DESC) AS BIGINT) AS position,
    sheet_row, match_id, played_at, map_name, outcome FROM matches
)
SELECT * FROM ordered WHERE position > 10 AND position <= 35
