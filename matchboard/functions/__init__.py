"""Column expressions shared by the jobs; all run inside the JVM."""

from matchboard.functions.dates import date_label, parse_played_at
from matchboard.functions.numbers import integral
from matchboard.functions.text import (
    NULL_SPELLINGS,
    WHITESPACE,
    hero_slugs,
    key,
    map_slug,
    null_spelling_to_null,
    percent_label,
    season_label,
    strip,
)

__all__ = [
    "NULL_SPELLINGS",
    "WHITESPACE",
    "date_label",
    "hero_slugs",
    "integral",
    "key",
    "map_slug",
    "null_spelling_to_null",
    "parse_played_at",
    "percent_label",
    "season_label",
    "strip",
]
