, pairs AS (SELECT hero, role, count(*) AS n FROM games GROUP BY hero, role),
usual AS (SELECT hero, arg_min(role, (-n, role)) AS usual_role, sum(n) AS games FROM pairs GROUP BY hero)
SELECT u.hero, u.usual_role, CAST(u.games AS BIGINT) AS games,
  CAST(u.games - p.n AS BIGINT) AS other, (u.games - p.n) / u.games AS other_share
FROM usual u JOIN pairs p ON p.hero = u.hero AND p.role IS NOT DISTINCT FROM u.usual_role
