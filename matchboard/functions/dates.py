"""Play-date parsing and display labels, free of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchboard.functions.text import strip

# Accepted spellings, tried in order: yyyy-MM-dd, yyyy-MM-dd HH:mm, d.M.yyyy.
ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
ISO_MINUTE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2})$"
DAY_FIRST = r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})$"


def _int(s: Column, pos: int, length: int) -> Column:
    return F.substring(s, pos, length).cast("int")


def parse_played_at(c: Column | str, stripped: bool = False, formats: Sequence[str] = ()) -> Column:
    """A timestamp without time zone, or null for junk and impossible dates.

    One CASE tries the layouts in order of frequency; each is recognised by its
    pattern and then read by position (or by the '.' separators), which is
    cheaper than extracting every field with a regular expression. Pass
    ``stripped=True`` when ``c`` is already stripped. ``formats`` are further date
    patterns of Spark, such as ``M/d/yyyy``, tried in order on what the layouts leave.
    """
    s = (F.col(c) if isinstance(c, str) else c) if stripped else strip(c)
    zero = F.lit(0)
    iso_date = F.try_make_timestamp_ntz(_int(s, 1, 4), _int(s, 6, 2), _int(s, 9, 2), zero, zero, zero)
    iso_minute = F.try_make_timestamp_ntz(
        _int(s, 1, 4), _int(s, 6, 2), _int(s, 9, 2), _int(s, 12, 2), _int(s, 15, 2), zero
    )
    day, month, year = (F.split_part(s, F.lit("."), F.lit(i)).cast("int") for i in (1, 2, 3))
    day_first = F.try_make_timestamp_ntz(year, month, day, zero, zero, zero)
    known = (
        F.when(s.rlike(ISO_DATE), iso_date)
        .when(s.rlike(ISO_MINUTE), iso_minute)
        .when(s.rlike(DAY_FIRST), day_first)
    )
    return F.coalesce(known, *[F.try_to_date(s, f).cast("timestamp_ntz") for f in formats]) if formats else known


def date_label(played_at: Column | str) -> Column:
    """dd.MM.yyyy, or 'Invalid Date' when the play date is unknown."""
    played_at = F.col(played_at) if isinstance(played_at, str) else played_at
    return F.coalesce(F.date_format(played_at, "dd.MM.yyyy"), F.lit("Invalid Date"))
