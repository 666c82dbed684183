, p AS (SELECT player, hero AS hero, CAST(count(*) AS BIGINT) AS games,
  CAST(row_number() OVER (PARTITION BY player ORDER BY count(*) DESC, hero) AS BIGINT) AS position
FROM games WHERE hero IS NOT NULL GROUP BY player, hero)
SELECT player, hero, games FROM p WHERE position = 1
