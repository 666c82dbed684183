"""Lenient number coercion for hand-typed id and year cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchboard.functions.text import strip

# A decimal number whose value is a whole number: '12', ' 12', '12.0', '+12.', '.0'.
INTEGRAL_TEXT = r"^[+-]?([0-9]+(\.0*)?|\.0+)$"


def integral(c: Column | str, to: str = "bigint", stripped: bool = False) -> Column:
    """The stripped cell as an integer of type ``to`` when it is a whole decimal
    number that fits; '12.5', junk and out-of-range values become null. Pass
    ``stripped=True`` when ``c`` is already stripped."""
    s = (F.col(c) if isinstance(c, str) else c) if stripped else strip(c)
    whole = s.try_cast("decimal(38,0)")
    return F.when(s.rlike(INTEGRAL_TEXT), whole.try_cast(to))
