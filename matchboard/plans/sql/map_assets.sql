, names AS (SELECT DISTINCT map_name FROM matches)
SELECT map_name, CASE WHEN map_name IS NULL THEN '/assets/maps/default.jpg'
    WHEN 'maps/' || replace(replace(lower(map_name), ' ', '_'), '''', '') || '.jpg' IN (SELECT path FROM asset_files WHERE kind = 'maps')
      THEN '/assets/maps/' || replace(replace(lower(map_name), ' ', '_'), '''', '') || '.jpg'
    WHEN 'maps/' || replace(replace(lower(map_name), ' ', '_'), '''', '') || '.png' IN (SELECT path FROM asset_files WHERE kind = 'maps')
      THEN '/assets/maps/' || replace(replace(lower(map_name), ' ', '_'), '''', '') || '.png'
    ELSE '/assets/maps/default.png' END AS image FROM names
