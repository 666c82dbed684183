, v AS (SELECT DISTINCT player, hero FROM games)
SELECT player, hero, CAST(row_number() OVER (PARTITION BY player ORDER BY hero) AS BIGINT) AS position FROM v
