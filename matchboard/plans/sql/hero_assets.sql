, hero_names AS (SELECT DISTINCT hero AS name FROM lineup), hero_cands AS (
  SELECT name, stem, stem_rank, ext, ext_rank FROM (
    SELECT name, unnest(stems) AS stem, generate_subscripts(stems, 1) AS stem_rank FROM (
      SELECT name, list_filter(candidates, lambda s: s <> '') AS stems FROM (
        SELECT name, [replace(c, ' ', '_'), replace(c, ' ', ''), regexp_replace(lower(name), '[^a-z0-9]', '', 'g')] AS candidates
        FROM (SELECT name, replace(replace(replace(lower(name), '.', ''), ':', ''), 'ú', 'u') AS c FROM hero_names WHERE name IS NOT NULL)
      )
    )
  ) CROSS JOIN (VALUES ('.png', 1), ('.jpg', 2), ('.jpeg', 3)) e(ext, ext_rank)
), hero_found AS (
  SELECT name, arg_min('/assets/heroes/' || stem || ext, (stem_rank, ext_rank)) AS image
  FROM hero_cands WHERE 'heroes/' || stem || ext IN (SELECT path FROM asset_files WHERE kind = 'heroes')
  GROUP BY name
)
SELECT n.name AS hero, COALESCE(f.image, '/assets/heroes/default_hero.png') AS image
FROM hero_names n LEFT JOIN hero_found f ON f.name = n.name
