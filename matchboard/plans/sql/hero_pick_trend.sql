SELECT CAST(date_trunc('month', played_at) AS DATE) AS month_start, hero, CAST(count(*) AS BIGINT) AS picks,
  count(*) / sum(count(*)) OVER (PARTITION BY CAST(date_trunc('month', played_at) AS DATE)) AS share
FROM games WHERE played_at IS NOT NULL
GROUP BY CAST(date_trunc('month', played_at) AS DATE), hero
