"""Value lists for the dashboard's pickers: periods and heroes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchboard.operators.games import ABSENT
from matchboard.plans.ordered import running

# Text that reads as a plain decimal number.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def period_values(matches: DataFrame) -> DataFrame:
    """Distinct non-null seasons, months and years with their picker positions.

    Seasons and months are raw text, years their integer in decimal. Within a
    dimension the order is numeric when every value is a number, else by code
    point; seasons descend, months and years ascend.
    """
    stacked = matches.select(
        F.inline(
            F.array(
                F.struct(F.lit("season").alias("dimension"), F.col("season").alias("value")),
                F.struct(F.lit("month").alias("dimension"), F.col("month").alias("value")),
                F.struct(F.lit("year").alias("dimension"), F.col("year").cast("string").alias("value")),
            )
        )
    ).where(F.col("value").isNotNull()).distinct()
    numeric = F.when(F.col("value").rlike(NUMBER_TEXT), F.col("value").cast("double"))
    # One partition per dimension over its distinct values only.
    dim_w = Window.partitionBy("dimension")
    flagged = stacked.withColumn("_num", numeric).withColumn(
        "_all_numeric", F.min(F.col("_num").isNotNull().cast("int")).over(dim_w) == 1
    )
    sort_num = F.when(F.col("_all_numeric"), F.col("_num"))
    descending = F.col("dimension") == "season"
    num_key = F.when(descending, -sort_num).otherwise(sort_num)
    order_w = Window.partitionBy("dimension").orderBy(
        num_key.asc_nulls_last(),
        F.when(descending, F.col("value")).desc_nulls_last(),
        F.when(~descending, F.col("value")).asc_nulls_last(),
    )
    return flagged.select("dimension", "value", F.row_number().over(order_w).cast("bigint").alias("position"))


def heroes_seen(matches: DataFrame, player: str | None = None) -> DataFrame:
    """Distinct heroes, as typed, that roster players (or one ``player``) ever
    used by the history rule (hero not null and not exactly 'not present'),
    ranked in code-point order."""
    heroes = matches.select(F.inline("lineup")).where(
        F.col("hero").isNotNull() & (F.col("hero") != ABSENT)
    )
    if player is not None:
        heroes = heroes.where(F.col("player") == F.lit(player))
    distinct = heroes.select("hero").distinct()
    # Hero spellings are an open set, so the global numbering is block-wise
    # rather than one window over every distinct value.
    return running(distinct, by=[], order=[F.col("hero").asc()], counter="position").select("hero", "position")


def heroes_played(games: DataFrame) -> DataFrame:
    """Distinct stripped heroes per player in decided games, ranked per player."""
    distinct = games.select("player", "hero").distinct()
    w = Window.partitionBy("player").orderBy("hero")
    return distinct.select("player", "hero", F.row_number().over(w).cast("bigint").alias("position"))
