, flags AS (
  SELECT r.sheet_row, r.match_id AS raw_match_id, r.date AS raw_date, r.year AS raw_year,
    r.match_id IS NOT NULL AND m.match_id IS NULL AS id_invalid,
    r.date IS NOT NULL AND m.played_at IS NULL AS date_invalid,
    r.year IS NOT NULL AND m.year IS NULL AS year_invalid
  FROM raw r JOIN matches m ON m.sheet_row = r.sheet_row
)
SELECT sheet_row,
  list_filter([CASE WHEN id_invalid THEN 'id_invalid' END, CASE WHEN date_invalid THEN 'date_invalid' END,
    CASE WHEN year_invalid THEN 'year_invalid' END], lambda x: x IS NOT NULL) AS reasons,
  raw_match_id, raw_date, raw_year
FROM flags WHERE id_invalid OR date_invalid OR year_invalid
