"""Fill-in-the-middle training texts, cut at code points but handled as UTF-8 bytes.

Cuts are given in code points, texts lie in Arrow buffers as bytes. Instead of decoding a
text, only its multibyte characters are recorded: their positions in code points and the
bytes that they and those before them take beyond one. A cut's byte is then the cut plus the
excess of the characters before it, found by binary search; where a text is ASCII nothing is
recorded and the two are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchboard.llm.words import text_chunks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = (PREFIX, SUFFIX, MIDDLE)
FIM_PERCENT = 90
SPM_PERCENT = 20


class CodePoints:
    """Converts between code points and bytes of UTF-8 ``data``, from its multibyte characters alone."""

    def __init__(self, data: np.ndarray):
        self.bytes = np.flatnonzero(data >= 0xC0)
        leads = data[self.bytes]
        extra = 1 + (leads >= 0xE0).astype(np.int64) + (leads >= 0xF0)
        self.excess = np.concatenate([[0], np.cumsum(extra)])
        self.points = self.bytes - self.excess[:-1]

    def to_points(self, at: np.ndarray) -> np.ndarray:
        return at - self.excess[np.searchsorted(self.bytes, at)]

    def to_bytes(self, points: np.ndarray) -> np.ndarray:
        return points + self.excess[np.searchsorted(self.points, points)]


def _draws(seed: int) -> list[Column]:
    """Four unsigned 32-bit integers that depend on the seed and doc_id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("null"))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]


def rearranged(texts: pa.Array, draws: np.ndarray, fim: int, spm: int) -> Iterator[pa.RecordBatch]:
    """n, form, prefix_chars, middle_chars and output for every text, a few megabytes at a time."""
    marks = [mark.encode() for mark in MARKS]
    for first, data, offsets in text_chunks(texts):
        index, content = CodePoints(data), data.tobytes()
        starts = index.to_points(offsets)
        n, h = np.diff(starts), draws[first : first + len(offsets) - 1]
        cuts = np.sort(h[:, :2] % (n + 1)[:, None], axis=1)
        ends = index.to_bytes(starts[:-1, None] + cuts)
        forms, outputs = [], []
        for (a, d), (b, c), (_, _, h3, h4) in zip(zip(offsets[:-1].tolist(), offsets[1:].tolist()), ends.tolist(), h.tolist()):
            text = content[a:d]
            if not text or h3 % 100 >= fim or any(mark in text for mark in marks):
                forms.append("plain")
                outputs.append(text)
                continue
            prefix, middle, suffix = (marks[0], content[a:b]), (marks[2], content[b:c]), (marks[1], content[c:d])
            forms.append("spm" if h4 % 100 < spm else "psm")
            parts = (suffix, prefix, middle) if forms[-1] == "spm" else (prefix, suffix, middle)
            outputs.append(b"".join([piece for part in parts for piece in part]))
        plain = np.array([form == "plain" for form in forms])
        sizes = [pa.array(size, pa.int64(), mask=plain) for size in (cuts[:, 0], cuts[:, 1] - cuts[:, 0])]
        columns = [pa.array(n, pa.int64()), pa.array(forms), *sizes, pa.array(outputs, pa.binary()).cast(pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, seed: int = 1, fim: int = FIM_PERCENT, spm: int = SPM_PERCENT) -> DataFrame:
    """``docs`` as texts whose middle comes last, for models that learn to fill gaps.

    Each text is cut at two places drawn from ``seed`` and doc_id. ``form`` says how ``output`` is
    built: psm (prefix, suffix, middle, each after its mark), spm (suffix first; ``spm`` percent of
    them) or plain, the text as it is. Plain are empty texts, texts that hold a mark, and those that are
    not among the ``fim`` percent to rearrange. Columns: doc_id, n (code points), form, prefix_chars,
    middle_chars (null if plain), output. There is one row for each row of ``docs``. Null texts are empty;
    rows with the same doc_id, null included, draw the same; other columns are ignored.
    """

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            draws, row = np.stack([column.to_numpy(zero_copy_only=False) for column in batch.columns[2:]], axis=1), 0
            for part in rearranged(batch.column(1), draws, fim, spm):
                ids = batch.column(0).slice(row, len(part))
                yield pa.RecordBatch.from_arrays([ids, *part.columns], ["doc_id", *part.schema.names])
                row += len(part)

    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *_draws(seed)).mapInArrow(rearrange, schema)


def restored_text() -> Column:
    """The exact original text, from the columns ``form`` and ``output``."""
    parts = F.split("output", "|".join(MARKS))
    psm, spm = F.concat(parts[1], parts[3], parts[2]), F.concat(parts[2], parts[3], parts[1])
    return F.when(F.col("form") == "psm", psm).when(F.col("form") == "spm", spm).otherwise(F.col("output"))
