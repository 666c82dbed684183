, feed AS (
  SELECT CAST(row_number() OVER (ORDER BY match_id DESC NULLS LAST, sheet_row DESC) AS BIGINT) AS position, sheet_row, season
  FROM matches WHERE map_name IS NOT NULL
), prev AS (
  SELECT *, last_value(season IGNORE NULLS) OVER (ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_season
  FROM feed
)
SELECT position, sheet_row, season,
  season IS NOT NULL AND (prev_season IS NULL OR season <> prev_season) AS is_break,
  CASE WHEN season IS NOT NULL AND (prev_season IS NULL OR season <> prev_season) THEN
    CASE WHEN regexp_extract(season, '\p{Nd}+') <> '' THEN 'Season ' || regexp_extract(season, '\p{Nd}+') ELSE season END
  END AS label
FROM prev
