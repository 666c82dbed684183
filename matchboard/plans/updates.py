"""Keeping published statistics up to date from the changed rows of the log.

``root`` holds versions of two tables: ``period_statistics`` and, under the same version names,
``counted_matches``, the log that these statistics count. The statistics are written last, so
a run that stops before its end leaves the previous pair in use and can simply be repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchboard.operators.games import player_games
from matchboard.operators.packed import PACKED, packable, packed, unpacked
from matchboard.operators.periods import PERIOD_KEY, period_statistics
from matchboard.operators.rates import with_rate
from matchboard.plans.ordered import materialize
from matchboard.schema import MATCHES_SCHEMA
from matchboard.sources.versions import latest_complete, new_version

KEY = [*PERIOD_KEY, "dimension", "value", "detail"]
UNCOUNTED = ("sheet_row", "match_id", "played_at")
COUNTED = [c for c in MATCHES_SCHEMA.fieldNames() if c not in UNCOUNTED]


def _publish(statistics: DataFrame, matches: DataFrame, root: str) -> None:
    path = new_version(f"{root}/period_statistics")
    matches.select(*COUNTED).write.parquet(f"{root}/counted_matches/{os.path.basename(path)}")
    statistics.write.parquet(path)


def changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that only one of two logs holds, with ``sign`` -1 for old and 1 for new ones; repeated rows each count.

    Only columns that the statistics count are compared; the others are null.
    """
    plain = [c for c in COUNTED if c not in packable(COUNTED)]
    signed = old.select(*plain, packed(COUNTED), F.lit(-1).alias("sign")).unionByName(new.select(*plain, packed(COUNTED), F.lit(1).alias("sign")))
    net = signed.groupBy(*plain, PACKED).agg(F.sum("sign").alias("net")).where("net <> 0")
    copies = F.explode(F.array_repeat(F.signum("net").cast("int"), F.abs("net").cast("int"))).alias("sign")
    rows = net.select(*plain, unpacked(COUNTED).alias("cells"), copies).select(*plain, "cells.*", "sign")
    return rows.withColumns({c: F.lit(None).cast(MATCHES_SCHEMA[c].dataType) for c in UNCOUNTED})


def update_statistics(matches: DataFrame, root: str) -> DataFrame:
    """Bring the statistics under ``root`` up to date with ``matches`` and return every count that moved.

    Only rows that differ from the log counted before are counted: old ones are taken off, new
    ones added. The first run counts everything as it is. ``matches`` must stay the same during the run,
    as a snapshot does. A run without changed rows publishes nothing and returns no rows.
    """
    spark, root = matches.sparkSession, root.rstrip("/")
    current = latest_complete(spark, f"{root}/period_statistics")
    if current is None:
        before, changes = period_statistics(player_games(matches.limit(0))), {1: matches}
    else:
        before, counted = spark.read.parquet(current), spark.read.parquet(f"{root}/counted_matches/{os.path.basename(current)}")
        changed = materialize(changed_rows(counted, matches), "changed-rows")
        changes = {sign: changed.where(F.col("sign") == sign) for sign in (-1, 1)}

    none = F.lit(0).cast("bigint")
    counts = before.select(*KEY, F.col("wins").alias("old_wins"), F.col("losses").alias("old_losses"), none.alias("wins"), none.alias("losses"))
    for sign, rows in changes.items():
        part = period_statistics(player_games(rows))
        moved = [(F.col(c) * sign).alias(c) for c in ("wins", "losses")]
        counts = counts.unionByName(part.select(*KEY, none.alias("old_wins"), none.alias("old_losses"), *moved))
    sums = counts.groupBy(*KEY).agg(*[F.sum(c).alias(c) for c in ("old_wins", "old_losses", "wins", "losses")])
    both = materialize(sums.select(*KEY, "old_wins", "old_losses", *[(F.col(f"old_{c}") + F.col(c)).alias(f"new_{c}") for c in ("wins", "losses")]), "moved-counts")
    if current is None or not changed.isEmpty():
        held = both.where("new_wins + new_losses > 0").select(*KEY, F.col("new_wins").alias("wins"), F.col("new_losses").alias("losses"))
        _publish(with_rate(held), matches, root)
    return both.where("old_wins <> new_wins or old_losses <> new_losses")
