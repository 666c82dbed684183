, j AS (SELECT r.*, m.match_id AS id, m.played_at, m.year AS y, m.side AS s FROM raw r JOIN matches m ON m.sheet_row = r.sheet_row),
ids AS (SELECT id, count(*) AS n FROM j GROUP BY id),
c AS (
  SELECT count(*) AS total,
    count_if(match_id IS NULL) AS id_missing,
    count_if(match_id IS NOT NULL AND id IS NULL) AS id_invalid,
    count_if(date IS NULL) AS date_missing,
    count_if(date IS NOT NULL AND played_at IS NULL) AS date_invalid,
    count_if(year IS NOT NULL AND y IS NULL) AS year_invalid,
    count_if(win_lose IS NULL OR win_lose NOT IN ('Win', 'Lose')) AS outcome_undecided,
    count_if(s IS NULL OR s NOT IN ('Attack', 'Defense', 'Attack Attack')) AS side_unknown,
    count_if(map_name IS NULL OR regexp_replace(map_name, '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g') = '') AS map_missing,
    (SELECT COALESCE(sum(n) FILTER (WHERE id IS NOT NULL AND n > 1), 0) FROM ids) AS id_repeated
  FROM j
)
SELECT "check", CAST(failed AS BIGINT) AS failed, CAST(total AS BIGINT) AS total, failed / total AS share
FROM (UNPIVOT c ON id_missing, id_invalid, date_missing, date_invalid, year_invalid, outcome_undecided, side_unknown, map_missing, id_repeated
  INTO NAME "check" VALUE failed)
