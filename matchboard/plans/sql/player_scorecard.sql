, tot AS (SELECT player, count(*) AS games, count_if(outcome = 'Win') AS wins, count_if(outcome = 'Lose') AS losses FROM games GROUP BY player),
th AS (SELECT player, hero AS hero, CAST(count(*) AS BIGINT) AS games,
  CAST(row_number() OVER (PARTITION BY player ORDER BY count(*) DESC, hero) AS BIGINT) AS position
FROM games WHERE hero IS NOT NULL GROUP BY player, hero), tm AS (SELECT player, k_map AS map_name, CAST(count(*) AS BIGINT) AS games,
  CAST(row_number() OVER (PARTITION BY player ORDER BY count(*) DESC, k_map) AS BIGINT) AS position
FROM games WHERE k_map IS NOT NULL GROUP BY player, k_map),
bh AS (SELECT player, hero AS hero,
  CAST(count_if(outcome = 'Win') AS BIGINT) AS wins,
  CAST(count_if(outcome = 'Lose') AS BIGINT) AS losses,
  CAST(count_if(outcome = 'Win') + count_if(outcome = 'Lose') AS BIGINT) AS games,
  count_if(outcome = 'Win') / (count_if(outcome = 'Win') + count_if(outcome = 'Lose')) AS winrate,
  CAST(row_number() OVER (PARTITION BY player ORDER BY count_if(outcome = 'Win') / (count_if(outcome = 'Win') + count_if(outcome = 'Lose')) DESC, hero) AS BIGINT) AS position
FROM games
WHERE hero IS NOT NULL
GROUP BY player, hero
HAVING count_if(outcome = 'Win') + count_if(outcome = 'Lose') >= 5), bm AS (SELECT player, k_map AS map_name,
  CAST(count_if(outcome = 'Win') AS BIGINT) AS wins,
  CAST(count_if(outcome = 'Lose') AS BIGINT) AS losses,
  CAST(count_if(outcome = 'Win') + count_if(outcome = 'Lose') AS BIGINT) AS games,
  count_if(outcome = 'Win') / (count_if(outcome = 'Win') + count_if(outcome = 'Lose')) AS winrate,
  CAST(row_number() OVER (PARTITION BY player ORDER BY count_if(outcome = 'Win') / (count_if(outcome = 'Win') + count_if(outcome = 'Lose')) DESC, k_map) AS BIGINT) AS position
FROM games
WHERE k_map IS NOT NULL
GROUP BY player, k_map
HAVING count_if(outcome = 'Win') + count_if(outcome = 'Lose') >= 5)
SELECT t.player, CAST(t.games AS BIGINT) AS games, CAST(t.wins AS BIGINT) AS wins, CAST(t.losses AS BIGINT) AS losses,
  CAST(round_even(100.0 * t.wins / t.games, 0) AS BIGINT) || '%' AS winrate_label,
  COALESCE(th.hero, 'N/A') AS top_hero, COALESCE(th.games || ' Games', 'No data') AS top_hero_detail,
  COALESCE(bh.hero, 'N/A') AS best_hero, COALESCE(CAST(round_even(100.0 * bh.wins / bh.games, 0) AS BIGINT) || '%' || ' (' || bh.games || ' Games)', 'Min. 5 games') AS best_hero_detail,
  COALESCE(tm.map_name, 'N/A') AS top_map, COALESCE(tm.games || ' Games', 'No data') AS top_map_detail,
  COALESCE(bm.map_name, 'N/A') AS best_map, COALESCE(CAST(round_even(100.0 * bm.wins / bm.games, 0) AS BIGINT) || '%' || ' (' || bm.games || ' Games)', 'Min. 5 games') AS best_map_detail
FROM tot t
LEFT JOIN th ON th.player = t.player AND th.position = 1
LEFT JOIN tm ON tm.player = t.player AND tm.position = 1
LEFT JOIN bh ON bh.player = t.player AND bh.position = 1
LEFT JOIN bm ON bm.player = t.player AND bm.position = 1
