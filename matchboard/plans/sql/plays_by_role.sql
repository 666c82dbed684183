SELECT player, k_role AS role, CAST(count(*) AS BIGINT) AS games,
  CAST(row_number() OVER (PARTITION BY player ORDER BY count(*) DESC, k_role) AS BIGINT) AS position
FROM games WHERE k_role IS NOT NULL GROUP BY player, k_role
