"""Statistics kept current as export rows stream in.

Running counts live in Spark's state store (in the checkpoint folder), so they
survive restarts. After each micro-batch ``foreachBatch`` publishes the whole
current result as a version folder named by the batch number; a replayed batch
rewrites its own version, and readers take the newest complete one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchboard.operators.clean import normalize_log
from matchboard.operators.games import player_games
from matchboard.operators.history import recent
from matchboard.operators.rates import keyed, losses_expr, rank_within, with_rate, wins_expr
from matchboard.sources.match_log import RosterEntry
from matchboard.sources.versions import latest_complete, new_version

RECENT_COLUMNS = ["sheet_row", "match_id", "played_at", "map_name", "outcome"]


def _batch_name(batch_id: int) -> str:
    return f"{batch_id:012d}"


def _start(stream: DataFrame, publish, checkpoint: str, mode: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def live_overall_summary(
    source: DataFrame,
    roster: Sequence[RosterEntry],
    out_root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep each player's wins, losses, games and win rate current."""
    counts = player_games(normalize_log(source, roster)).groupBy("player").agg(wins_expr(), losses_expr())

    def publish(batch: DataFrame, batch_id: int) -> None:
        result = with_rate(batch).select("player", "wins", "losses", "games", "winrate")
        result.write.mode("overwrite").parquet(new_version(out_root, _batch_name(batch_id)))

    return _start(counts, publish, checkpoint, "complete", available_now)


def live_winrate_by_map(
    source: DataFrame,
    roster: Sequence[RosterEntry],
    out_root: str,
    checkpoint: str,
    min_games: int = 5,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep each player's win rate per stripped map current, with the threshold
    and ranking applied to the running counts at every publish."""
    games = keyed(player_games(normalize_log(source, roster)), "map_name")
    counts = games.groupBy("player", "map_name").agg(wins_expr(), losses_expr())

    def publish(batch: DataFrame, batch_id: int) -> None:
        rates = with_rate(batch).where(F.col("games") >= min_games)
        ranked = rank_within(rates, ["player"], F.col("winrate").desc(), F.col("map_name").asc())
        ranked.select("player", "map_name", "wins", "losses", "games", "winrate", "position").write.mode(
            "overwrite"
        ).parquet(new_version(out_root, _batch_name(batch_id)))

    return _start(counts, publish, checkpoint, "complete", available_now)


def live_recent_matches(
    source: DataFrame,
    roster: Sequence[RosterEntry],
    out_root: str,
    checkpoint: str,
    n: int = 10,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the newest ``n`` matches by id (then sheet row) current, rows entered
    late included: each batch's own top ``n`` is merged with the previous result."""
    rows = normalize_log(source, roster).select(*RECENT_COLUMNS)
    spark = source.sparkSession

    def publish(batch: DataFrame, batch_id: int) -> None:
        name = _batch_name(batch_id)
        candidates = batch.select(*RECENT_COLUMNS)
        previous = latest_complete(spark, out_root, before=name)
        if previous is not None:
            candidates = candidates.unionByName(spark.read.parquet(previous).select(*RECENT_COLUMNS))
        top = recent(candidates, n).select("position", *RECENT_COLUMNS)
        top.write.mode("overwrite").parquet(new_version(out_root, name))

    return _start(rows, publish, checkpoint, "append", available_now)


def read_live(spark: SparkSession, out_root: str, schema: str) -> DataFrame:
    """The newest published result, or an empty table of ``schema`` before the first."""
    path = latest_complete(spark, out_root)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
