"""Toxicity scores from subword embeddings.

A word is a bag of character n-grams, a window is a bag of words, and a window's averaged
embedding goes into a linear softmax. Embeddings and softmax are trained together in
numpy on labelled documents. Unseen spellings share n-grams, and so vectors, with known
ones. A document is as toxic as its most toxic window, so a remark does not vanish in a
long text. The softmax is linear, so after training each n-gram needs one number, and
whole texts are scored with table look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchboard.llm.words import text_chunks

BUCKETS = 1 << 18
LENGTHS = (3, 4, 5)
WINDOW = 12
DIMENSIONS = 12
# Documents that score this or more are called toxic.
TOXIC_FROM = 0.7

# Byte classes: 0 ends words (white space, ASCII punctuation); A-Z count as a-z.
_SYMBOL = np.arange(256, dtype=np.uint32)
_SYMBOL[ord("A") : ord("Z") + 1] += 32
_SYMBOL[[b for b in range(128) if not chr(b).isalnum()]] = 0


@dataclass
class Grams:
    """The n-grams of some texts, by word: buckets of word i are ``ids[:, begins[i]:ends[i]]`` where ``valid``."""

    ids: np.ndarray
    valid: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    before: np.ndarray


def grams(data: np.ndarray, offsets: np.ndarray) -> Grams:
    """N-grams start at a word's first byte, or at the boundary before it, and may end with the boundary after it."""
    texts = len(offsets) - 1
    symbols = np.zeros(len(data) + texts + max(LENGTHS), dtype=np.uint32)
    place = np.arange(len(data)) + np.repeat(np.arange(1, texts + 1), np.diff(offsets))
    symbols[place] = _SYMBOL[data]
    inside = symbols > 0
    size = len(data) + texts
    begins = np.flatnonzero(inside[1 : size + 1] & ~inside[:size])
    ends = np.flatnonzero(inside[:size] & ~inside[1 : size + 1]) + 1
    ids, valid = np.zeros((len(LENGTHS), size), np.int32), np.zeros((len(LENGTHS), size), bool)
    code, whole = symbols[:size].copy(), np.ones(size, dtype=bool)
    for n in range(2, max(LENGTHS) + 1):
        code = code * np.uint32(0x01000193) + symbols[n - 1 : size + n - 1] + np.uint32(n)
        if n > 2:
            whole &= inside[n - 2 : size + n - 2]
        if n in LENGTHS:
            i = LENGTHS.index(n)
            ids[i] = ((code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - 18)
            valid[i] = whole
    return Grams(ids, valid, begins, ends, np.searchsorted(begins, offsets + np.arange(texts + 1)))


def _word_sums(found: Grams, values: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0.0], np.cumsum(values)])
    return sums[found.ends] - sums[found.begins]


def _repeated(found: Grams) -> np.ndarray:
    """Words that also stand among the ``WINDOW`` words before them."""
    names = _word_sums(found, found.ids[0] * 1000.0 + found.ids[-1]) + (found.ends - found.begins)
    order = np.argsort(names, kind="stable")
    near = (np.diff(names[order]) == 0) & (np.diff(order) < WINDOW)
    return order[1:][near]


def best_windows(found: Grams, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text: first word of its most toxic window, words in it, and its average weight."""
    values = np.where(found.valid, weights[found.ids], 0).sum(axis=0, dtype=np.float64)
    words = _word_sums(found, values) / np.maximum(_word_sums(found, found.valid.sum(axis=0)), 1)
    # A toxic word counts once in a window; its repetitions count as ordinary words.
    again = _repeated(found)
    words[again] = np.minimum(words[again], np.median(words) if len(words) else 0)
    sums = np.concatenate([[0.0], np.cumsum(words)])
    texts = len(found.before) - 1
    first, size, score = found.before[:-1].copy(), np.zeros(texts, np.int64), np.zeros(texts)
    for i, (a, b) in enumerate(zip(found.before[:-1], found.before[1:])):
        n = min(WINDOW, b - a)
        if n:
            means = (sums[a + n : b + 1] - sums[a : b - n + 1]) / n
            best = int(means.argmax())
            first[i], size[i], score[i] = a + best, n, means[best]
    return first, size, score


class Model(NamedTuple):
    """The weight of every n-gram's bucket, averaged over a window, and a constant: log odds of being toxic."""

    weights: np.ndarray
    bias: float


def score_texts(texts: pa.Array, weights: np.ndarray, bias: float) -> np.ndarray:
    """The chance, from 0 to 1, that each text is toxic; it is 0 for texts without words."""
    parts = [np.zeros(0)]
    for _, data, offsets in text_chunks(texts):
        _, size, score = best_windows(grams(data, offsets), weights)
        parts.append(np.where(size > 0, 1 / (1 + np.exp(-np.clip(score + bias, -30, 30))), 0.0))
    return np.concatenate(parts)


def _log_odds(texts: list[str], labels: np.ndarray) -> np.ndarray:
    """For each n-gram, the log odds that a document holding it is toxic, with one document of doubt."""
    counts = np.zeros((2, BUCKETS))
    for first, data, offsets in text_chunks(pa.array(texts, pa.large_string())):
        found = grams(data, offsets)
        edges = offsets + np.arange(len(offsets))
        for i in range(len(offsets) - 1):
            span = slice(edges[i], edges[i + 1])
            counts[labels[first + i], np.unique(found.ids[:, span][found.valid[:, span]])] += 1
    totals = np.bincount(labels, minlength=2)[:, None]
    rates = (counts + totals / totals.sum()) / totals
    return np.log(rates[1] / rates[0])


def _window_bags(texts: list[str], weights: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The n-grams of each text's most toxic window, and the share of each in the window's average."""
    bags = []
    for _, data, offsets in text_chunks(pa.array(texts, pa.large_string())):
        found = grams(data, offsets)
        first, size, _ = best_windows(found, weights)
        in_word = _word_sums(found, found.valid.sum(axis=0))
        for a, n in zip(first, size):
            words = np.arange(a, a + n)
            at = np.concatenate([np.arange(found.begins[w], found.ends[w]) for w in words] or [np.zeros(0, np.int64)])
            shares = np.repeat(1 / np.maximum(in_word[words], 1) / max(n, 1), found.ends[words] - found.begins[words])
            valid = found.valid[:, at]
            bags.append((found.ids[:, at][valid], np.broadcast_to(shares, valid.shape)[valid]))
    return bags


def train(texts: list[str], labels: np.ndarray, passes: int = 5, steps: int = 120, rate: float = 0.15, seed: int = 0) -> Model:
    """Fit embeddings and softmax with AdaGrad, each document seen through its most toxic window.

    One dimension starts from the log odds of each n-gram, which finds the first windows; they
    are chosen anew before every pass. A pass goes over all documents, and again until it has made
    ``steps`` steps of 64 documents.
    """
    rng = np.random.default_rng(seed)
    embeddings = rng.uniform(-0.1, 0.1, (BUCKETS, DIMENSIONS)) / DIMENSIONS
    embeddings[:, 0] = _log_odds(texts, labels)
    softmax = rng.uniform(-0.1, 0.1, (DIMENSIONS, 2))
    softmax[0] = (-2, 2)
    biases = np.zeros(2)
    seen_rows, seen_softmax, seen_biases = np.full(BUCKETS, 1e-8), np.full_like(softmax, 1e-8), np.full(2, 1e-8)
    weight = len(labels) / (2 * np.bincount(labels, minlength=2))
    for _ in range(passes):
        bags = _window_bags(texts, embeddings @ (softmax[:, 1] - softmax[:, 0]))
        batches = -(-len(texts) // 64)
        for _ in range(-(-steps // batches)):
            for part in np.array_split(rng.permutation(len(texts)), batches):
                rows = np.concatenate([bags[i][0] for i in part])
                shares = np.concatenate([bags[i][1] for i in part])
                owners = np.repeat(np.arange(len(part)), [len(bags[i][0]) for i in part])
                if not len(rows):
                    continue
                unique, at = np.unique(rows, return_inverse=True)
                mixed = np.zeros((len(part), len(unique)))
                np.add.at(mixed, (owners, at), shares)
                vectors = mixed @ embeddings[unique]
                logits = vectors @ softmax + biases
                chances = np.exp(logits - logits.max(axis=1, keepdims=True))
                chances /= chances.sum(axis=1, keepdims=True)
                error = (chances - np.eye(2)[labels[part]]) * weight[labels[part]][:, None] / len(part)
                slope, to_softmax, to_biases = mixed.T @ (error @ softmax.T), vectors.T @ error, error.sum(axis=0)
                seen_rows[unique] += (slope**2).mean(axis=1)
                embeddings[unique] -= rate * slope / np.sqrt(seen_rows[unique])[:, None]
                seen_softmax += to_softmax**2
                softmax -= rate * to_softmax / np.sqrt(seen_softmax)
                seen_biases += to_biases**2
                biases -= rate * to_biases / np.sqrt(seen_biases)
    return Model((embeddings @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(biases[1] - biases[0]))


def calibrate(texts: list[str], labels: np.ndarray, clean_weight: float = 1.0, toxic_from: float = TOXIC_FROM, folds: int = 3) -> Model:
    """Train, and set the constant so that scores from ``toxic_from`` on find toxic documents best.

    Each third of the texts is scored by a model of the others. The threshold is where these
    scores give the best balance of found documents and false alarms (F1), halfway to the next
    score; ``clean_weight`` is how many clean documents each of the clean texts stands for.
    """
    model, fold = train(texts, labels), np.random.default_rng(1).permutation(len(texts)) % folds
    held_out = np.zeros(len(texts))
    for k in range(folds):
        rest, part = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
        if len(set(labels[rest])) < 2:
            return model
        scores = score_texts(pa.array([texts[i] for i in part], pa.large_string()), *train([texts[i] for i in rest], labels[rest]))
        held_out[part] = _log_odds_of(np.clip(scores, 1e-9, 1 - 1e-9))
    order = np.argsort(-held_out)
    scores, toxic = held_out[order], labels[order]
    balance = 2 * np.cumsum(toxic) / (np.cumsum(np.where(toxic, 1, clean_weight)) + toxic.sum())
    balance[:-1][np.diff(scores) == 0] = 0
    best = int(balance.argmax())
    threshold = (scores[best] + scores[min(best + 1, len(scores) - 1)]) / 2
    return Model(model.weights, model.bias + _log_odds_of(toxic_from) - threshold)


def _log_odds_of(chance):
    return np.log(chance / (1 - chance))


def train_on_labels(docs: DataFrame, labels: DataFrame, usable: Column | None = None, sample: int = 2000) -> Model:
    """Train on at most ``sample`` documents of each class, those with the smallest hash of doc_id.

    ``labels`` has doc_id and toxic (0 or 1; other rows are ignored), ``usable`` is a condition
    on doc_id. Without documents of both classes nothing is toxic.
    """
    ids = labels.where("toxic in (0, 1) and doc_id is not null").where(F.lit(True) if usable is None else usable)
    ids = ids.groupBy(F.col("doc_id").alias("id")).agg(F.max("toxic").alias("toxic"))
    chosen = [ids.where(F.col("toxic") == c).orderBy(F.xxhash64("id"), "id").limit(sample) for c in (0, 1)]
    texts = docs.select(F.col("doc_id").alias("of"), F.coalesce("text", F.lit("")).alias("text"))
    rows = texts.join(F.broadcast(chosen[0].union(chosen[1])), F.col("of") == F.col("id"))
    rows = sorted(rows.select("id", "text", "toxic").collect())
    known = np.array([r.toxic for r in rows], dtype=np.int64)
    if len(set(known)) < 2:
        return Model(np.zeros(BUCKETS, np.float32), -5.0)
    labelled = ids.where("toxic = 0").count()
    return calibrate([r[1] for r in rows], known, clean_weight=max(1.0, labelled / int((known == 0).sum())))


def toxicity_scores(docs: DataFrame, model: Model) -> DataFrame:
    """All columns of ``docs`` but text, and score. Null and empty texts get a low score, repeated rows one each."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    columns = [c for c in docs.columns if c not in ("text", "score")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(score_texts(batch.column(0), *shared.value), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], scores], [*columns, "score"])

    rest = docs.select(*columns)
    return docs.select("text", *columns).mapInArrow(score, ", ".join([*(f"`{c}` {t}" for c, t in rest.dtypes), "score double"]))


def without_toxic(docs: DataFrame, model: Model, limit: float) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``limit``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    text = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(score_texts(batch.column(text), *shared.value) < limit))

    return docs.mapInArrow(keep, docs.schema)
