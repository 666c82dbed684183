"""Text cleaning expressions: null spellings, whitespace stripping, slugs, labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts a spreadsheet export uses for "no value"; matched exactly and
# case-sensitively, so a padded " N/A" stays text.
NULL_SPELLINGS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Every code point Python's str.strip() removes: tab, line breaks, U+001C-U+001F,
# space, no-break space and the other Unicode spaces. Spark's plain trim() only
# removes the ASCII space, so stripping uses btrim with this set.
WHITESPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
# The ASCII part of that set, enough for text without multi-byte characters.
ASCII_WHITESPACE = "".join(ch for ch in WHITESPACE if ord(ch) < 128)


def null_spelling_to_null(c: Column | str) -> Column:
    """The cell, or null when it is exactly one of the null spellings."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~c.isin(*NULL_SPELLINGS), c)


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (null stays null).

    btrim's cost grows with the size of its character set, so pure-ASCII text
    (one byte per character, the common case) is trimmed with the ten ASCII
    whitespace characters and only other text with the full set.
    """
    c = F.col(c) if isinstance(c, str) else c
    ascii_only = F.length(c) == F.octet_length(c)
    return F.when(ascii_only, F.btrim(c, F.lit(ASCII_WHITESPACE))).otherwise(F.btrim(c, F.lit(WHITESPACE)))


def key(c: Column | str) -> Column:
    """A grouping key: the stripped text, or null when it is null or blank."""
    s = strip(c)
    return F.when(s != "", s)


def map_slug(name: Column | str) -> Column:
    """Image file stem of a map: lower case, spaces to '_', apostrophes removed."""
    name = F.col(name) if isinstance(name, str) else name
    return F.translate(F.lower(name), " '", "_")


def hero_slugs(name: Column | str) -> Column:
    """Image file stems to try for a hero, in order, without empty or repeated ones.

    1. lower case, '.' and ':' removed, 'ú' as 'u', spaces as '_';
    2. the same with spaces removed;
    3. only the ASCII letters and digits of the lower-cased name.
    """
    name = F.col(name) if isinstance(name, str) else name
    lowered = F.lower(name)
    folded = F.translate(lowered, "ú.:", "u")
    candidates = F.array(
        F.translate(folded, " ", "_"),
        F.replace(folded, F.lit(" "), F.lit("")),
        F.regexp_replace(lowered, r"[^a-z0-9]", ""),
    )
    return F.array_distinct(F.filter(candidates, lambda s: s != ""))


def season_label(season: Column | str) -> Column:
    """'Season <first run of decimal digits>', or the raw season without digits."""
    season = F.col(season) if isinstance(season, str) else season
    digits = F.regexp_extract(season, r"(\p{Nd}+)", 1)
    return F.when(digits != "", F.concat(F.lit("Season "), digits)).otherwise(season)


def percent_label(wins: Column | str, games: Column | str) -> Column:
    """Whole percent of wins in games, rounded half to even: 5 of 8 is '62%'."""
    wins = F.col(wins) if isinstance(wins, str) else wins
    games = F.col(games) if isinstance(games, str) else games
    pct = F.bround((wins * 100) / games, 0).cast("long")
    return F.concat(pct.cast("string"), F.lit("%"))


def content_digest(value: Column | str) -> Column:
    """128 bits that name a struct or an array, nulls and microseconds included; null for null.

    Where values are only compared, their digests spare a shuffle most of its bytes.
    """
    text = F.to_json(value, {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
    return F.unhex(F.md5(text))
