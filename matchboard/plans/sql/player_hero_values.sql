, v AS (SELECT DISTINCT hero FROM lineup WHERE player = (SELECT player FROM main_player) AND hero IS NOT NULL AND hero <> 'not present')
SELECT hero, CAST(row_number() OVER (ORDER BY hero) AS BIGINT) AS position FROM v
