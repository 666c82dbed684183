"""Declared schemas of the raw export and of the two canonical tables.

``matches`` holds one cleaned row per sheet row with the roster folded into an
ordered ``lineup`` array; ``games`` (built by ``player_games``) holds one row per
roster player per decided match. Declaring the schemas keeps a numeric-looking
season a string and keeps empty results typed.
"""

from __future__ import annotations

from pyspark.sql import types as T

LINEUP_ELEMENT = T.StructType(
    [
        T.StructField("player", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("hero", T.StringType()),
    ]
)
LINEUP = T.ArrayType(LINEUP_ELEMENT)

# Text columns of the export, before the player column pairs.
SCALAR_RAW_COLUMNS = [
    "match_id",
    "date",
    "season",
    "year",
    "month",
    "map_name",
    "gamemode",
    "attack_def",
    "win_lose",
]
PLAYER_PAIRS = 6
PLAYER_RAW_COLUMNS = [f"p{i}_{part}" for i in range(1, PLAYER_PAIRS + 1) for part in ("role", "hero")]
TRAILING_RAW_COLUMNS = ["replay_code", "notes"]

# Headers of the team's sheet, besides "<player> Role" and "<player> Hero".
SHEET_HEADERS = {
    "Sheet Row": "sheet_row",
    "Match ID": "match_id",
    "Date": "date",
    "Season": "season",
    "Year": "year",
    "Month": "month",
    "Map": "map_name",
    "Gamemode": "gamemode",
    "Attack Def": "attack_def",
    "Win Lose": "win_lose",
    "Notes": "notes",
}

MATCH_LOG_SCHEMA = T.StructType(
    [T.StructField("sheet_row", T.LongType(), nullable=False)]
    + [
        T.StructField(name, T.StringType())
        for name in SCALAR_RAW_COLUMNS + PLAYER_RAW_COLUMNS + TRAILING_RAW_COLUMNS
    ]
)

ROSTER_SCHEMA = T.StructType(
    [
        T.StructField("player", T.StringType()),
        T.StructField("slot", T.IntegerType()),
        T.StructField("role_column", T.StringType()),
        T.StructField("hero_column", T.StringType()),
    ]
)

ASSET_FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("filename", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
    ]
)

MATCHES_SCHEMA = T.StructType(
    [
        T.StructField("sheet_row", T.LongType()),
        T.StructField("match_id", T.LongType()),
        T.StructField("played_at", T.TimestampNTZType()),
        T.StructField("season", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.StringType()),
        T.StructField("map_name", T.StringType()),
        T.StructField("gamemode", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("lineup", LINEUP),
    ]
)
MATCH_COLUMNS = MATCHES_SCHEMA.fieldNames()
MATCH_SCALAR_COLUMNS = [c for c in MATCH_COLUMNS if c != "lineup"]

GAME_COLUMNS = [
    "sheet_row",
    "player",
    "match_id",
    "played_at",
    "season",
    "year",
    "month",
    "map_name",
    "gamemode",
    "side",
    "outcome",
    "role",
    "hero",
]
