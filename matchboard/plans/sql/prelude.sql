-- Shared cleaning steps of the reference SQL, as common table expressions.
-- raw: the export with null spellings as NULL. cells: one row per filled player
-- cell. matches: typed scalar columns. lineup: one row per match and roster
-- player with the cells as typed. games: the statistics rows (decided matches,
-- role present, hero non-blank) with role and hero stripped and k_* keys
-- (stripped, blank as NULL) for grouping.
WITH raw AS (
  SELECT sheet_row,
    CASE WHEN match_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE match_id END AS match_id,
    CASE WHEN date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE date END AS date,
    CASE WHEN season IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE season END AS season,
    CASE WHEN year IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE year END AS year,
    CASE WHEN month IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE month END AS month,
    CASE WHEN map_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE map_name END AS map_name,
    CASE WHEN gamemode IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE gamemode END AS gamemode,
    CASE WHEN attack_def IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE attack_def END AS attack_def,
    CASE WHEN win_lose IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE win_lose END AS win_lose,
    CASE WHEN p1_role IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE p1_role END AS p1_role,
    CASE WHEN p1_hero IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE p1_hero END AS p1_hero,
    CASE WHEN p2_role IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE p2_role END AS p2_role,
    CASE WHEN p2_hero IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE p2_hero END AS p2_hero,
    CASE WHEN p3_role IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE p3_role END AS p3_role,
    CASE WHEN p3_hero IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE p3_hero END AS p3_hero,
    CASE WHEN p4_role IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE p4_role END AS p4_role,
    CASE WHEN p4_hero IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE p4_hero END AS p4_hero,
    CASE WHEN p5_role IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE p5_role END AS p5_role,
    CASE WHEN p5_hero IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE p5_hero END AS p5_hero,
    CASE WHEN p6_role IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE p6_role END AS p6_role,
    CASE WHEN p6_hero IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE p6_hero END AS p6_hero,
    CASE WHEN replay_code IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE replay_code END AS replay_code,
    CASE WHEN notes IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE notes END AS notes
  FROM match_log
),
cells AS (
  UNPIVOT (SELECT sheet_row, p1_role, p1_hero, p2_role, p2_hero, p3_role, p3_hero, p4_role, p4_hero, p5_role, p5_hero, p6_role, p6_hero FROM raw)
  ON p1_role, p1_hero, p2_role, p2_hero, p3_role, p3_hero, p4_role, p4_hero, p5_role, p5_hero, p6_role, p6_hero INTO NAME col VALUE val
),
matches AS (
  SELECT sheet_row,
    CASE WHEN regexp_full_match(regexp_replace(match_id, '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), '[+-]?([0-9]+(\.0*)?|\.0+)') THEN TRY_CAST(TRY_CAST(regexp_replace(match_id, '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS DECIMAL(38,0)) AS BIGINT) END AS match_id,
    COALESCE(
      CASE WHEN regexp_full_match(regexp_replace(date, '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(regexp_replace(date, '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(regexp_replace(date, '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(date, '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), '%Y-%m-%d %H:%M') END,
      CASE WHEN regexp_full_match(regexp_replace(date, '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(regexp_replace(date, '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), '%d.%m.%Y') END) AS played_at,
    season,
    CASE WHEN regexp_full_match(regexp_replace(year, '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), '[+-]?([0-9]+(\.0*)?|\.0+)') THEN TRY_CAST(TRY_CAST(regexp_replace(year, '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS DECIMAL(38,0)) AS INTEGER) END AS year,
    month, map_name, gamemode,
    regexp_replace(attack_def, '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS side,
    win_lose AS outcome
  FROM raw
),
lineup AS (
  SELECT m.sheet_row, r.slot, r.player, cr.val AS role, ch.val AS hero
  FROM matches m CROSS JOIN roster r
  LEFT JOIN cells cr ON cr.sheet_row = m.sheet_row AND cr.col = r.role_column
  LEFT JOIN cells ch ON ch.sheet_row = m.sheet_row AND ch.col = r.hero_column
),
main_player AS (
  SELECT player FROM roster ORDER BY slot LIMIT 1
),
games AS (
  SELECT m.sheet_row, l.player, l.slot, m.match_id, m.played_at, m.season, m.year, m.month,
    m.map_name, m.gamemode, m.side, m.outcome,
    regexp_replace(l.role, '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS role, regexp_replace(l.hero, '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS hero,
    NULLIF(regexp_replace(m.map_name, '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), '') AS k_map,
    NULLIF(regexp_replace(m.gamemode, '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), '') AS k_mode,
    NULLIF(m.side, '') AS k_side,
    NULLIF(regexp_replace(l.role, '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g'), '') AS k_role
  FROM matches m JOIN lineup l ON l.sheet_row = m.sheet_row
  WHERE m.outcome IN ('Win', 'Lose')
    AND l.role IS NOT NULL AND l.role <> 'not present'
    AND regexp_replace(l.hero, '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+$', '', 'g') <> ''
)
