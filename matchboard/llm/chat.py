"""Format conversations as training text with Spark expressions only.

A conversation becomes blocks, one for each run of turns of the same role::

    <|role|>user<|text|>first turn<|text|>second turn<|end|>

Control strings begin with ``<|``. Texts and roles that hold ``<``, any number of backslashes
and ``|`` get one more backslash between, so no text can end its turn and the original can
be read back. The result is a list of pieces with a loss flag; joined, they are the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"
SEGMENT = 256


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _merged(turns: Column) -> Column:
    """Sorted turns as runs (role, texts): each turn joins the run before it if the role is the same."""
    run = "array<struct<role:string,texts:array<string>>>"
    return F.aggregate(
        turns,
        F.array().cast(run),
        lambda runs, t: F.when(
            (F.size(runs) > 0) & (F.try_element_at(runs, F.lit(-1))["role"] == t["role"]),
            F.concat(
                F.slice(runs, 1, F.greatest(F.size(runs) - 1, F.lit(0))),
                F.array(F.struct(t["role"].alias("role"), F.concat(F.try_element_at(runs, F.lit(-1))["texts"], F.array(t["text"])).alias("texts"))),
            ),
        ).otherwise(F.concat(runs, F.array(F.struct(t["role"].alias("role"), F.array(t["text"]).alias("texts"))))),
    )


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id and pieces, an array of (text, loss).

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns are ordered by
    number (null first), then role and text; repeated rows are repeated turns. A null role
    or text is empty. The loss covers each text of ``loss_role``, without control strings.
    Long conversations are sorted and merged in segments of turn numbers, then joined.
    """
    one = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    segment = F.floor(F.col("turn") / SEGMENT).alias("segment")
    sorted_turns = turns.select("conv_id", segment, one.alias("t")).groupBy("conv_id", "segment").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    runs = sorted_turns.select("conv_id", "segment", _merged(F.col("turns")).alias("runs"))
    joined = runs.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("segment", "runs"))).alias("segments"))
    joined = joined.select("conv_id", F.flatten(F.col("segments.runs")).alias("runs"))
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    control = lambda *parts: piece(F.concat(*parts), F.lit(False))
    roles = F.concat(F.array(F.lit(None).cast("string")), F.col("runs.role"))

    def block(run: Column, before: Column) -> Column:
        texts = F.flatten(F.transform(run["texts"], lambda t: F.array(control(F.lit(TEXT)), piece(escape(t), run["role"] == loss_role))))
        # A run that goes on from the segment before it stays in the same block.
        opening = F.when(run["role"].eqNullSafe(before), F.array().cast("array<struct<text:string,loss:boolean>>"))
        ending = F.when(before.isNull() | run["role"].eqNullSafe(before), F.lit("")).otherwise(F.lit(END))
        return F.concat(opening.otherwise(F.array(control(ending, F.lit(ROLE), escape(run["role"])))), texts)

    blocks = F.zip_with("runs", F.slice(roles, 1, F.size("runs")), block)
    return joined.select("conv_id", F.concat(F.flatten(blocks), F.array(control(F.lit(END)))).alias("pieces"))


def formatted_text(pieces: Column) -> Column:
    return F.array_join(pieces["text"], "")


def loss_text(pieces: Column) -> Column:
    """The original texts under the loss mask, one after the other."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["loss"]), lambda p: unescape(p["text"])), "")


def read_turns(text: Column) -> Column:
    """The turns (role, text) of a formatted text."""
    blocks = F.filter(F.split(text, r"<\|end\|>"), lambda b: b != "")

    def turns(block: Column) -> Column:
        parts = F.split(F.substring(block, len(ROLE) + 1, 1 << 30), r"<\|text\|>")
        return F.transform(F.slice(parts, 2, F.size(parts)), lambda t: F.struct(unescape(parts[0]).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))
