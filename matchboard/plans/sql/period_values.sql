, vals AS (
  SELECT DISTINCT 'season' AS dimension, season AS value FROM matches WHERE season IS NOT NULL
  UNION SELECT DISTINCT 'month', month FROM matches WHERE month IS NOT NULL
  UNION SELECT DISTINCT 'year', CAST(year AS VARCHAR) FROM matches WHERE year IS NOT NULL
), flagged AS (
  SELECT *, TRY_CAST(value AS DOUBLE) AS num,
    bool_and(regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) OVER (PARTITION BY dimension) AS all_num
  FROM vals
)
SELECT dimension, value, CAST(row_number() OVER (PARTITION BY dimension ORDER BY
    CASE WHEN all_num THEN (CASE WHEN dimension = 'season' THEN -num ELSE num END) END NULLS LAST,
    CASE WHEN dimension = 'season' THEN value END DESC NULLS LAST,
    CASE WHEN dimension <> 'season' THEN value END ASC NULLS LAST) AS BIGINT) AS position
FROM flagged
