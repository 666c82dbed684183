"""SentencePiece ids of whole texts, found in merge rounds over numpy arrays.

Texts are cut into words where no piece reaches across. The new words of a few megabytes lie
in one flat array of symbols. Every round takes the best pair of each word, merges all its
occurrences from left to right and closes the gaps; words without a pair leave. Merging one
occurrence may create a pair that would go before the next one; the word's later occurrences
then wait for the next round, so the ids are those of the sequential algorithm.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

CACHED_WORDS = 400_000
CACHED_LENGTH = 64
CHUNK_CHARS = 1_000_000
# A word that still merges then, such as a long run of spaces, is finished pair by pair.
ROUNDS = 100
SPACE = "▁"
# Ways to cut a text into words, finest first; a model takes the first that leaves all its pieces whole.
LETTERS = r"[^\W\d_¹²³]"
CUTS = [rf" *{LETTERS}+| *(?:(?!{LETTERS})[^ \n])+| +|\n", r" +[^ \n]*|[^ \n]+|\n", r"(?s:.+)"]
_WIDTH = 1 << 22
_NO_PAIR = np.iinfo(np.int64).max


def merge_table(library) -> dict:
    """What encoding needs to know of a model: every pair of symbols that forms a piece (sorted), that piece and its rank, best first; ids of characters and bytes; how to cut words.

    A symbol is a piece's id, or the vocabulary's size plus the code point of a character that is no piece.
    """
    size = library.get_piece_size()
    plain = [i for i in range(size) if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
    ids = {library.id_to_piece(i): i for i in plain}
    if any(library.is_unused(i) for i in plain):
        raise ValueError("models with unused pieces are not supported")
    if library.normalize("Ａ  b") != f"{SPACE}Ａ{SPACE * 2}b":
        raise ValueError("only models that leave texts as they are, but for a space in front, are supported")
    ranks = np.unique([-library.get_score(i) for i in plain], return_inverse=True)[1]
    pairs = []
    for (piece, i), rank in zip(ids.items(), ranks):
        for cut in range(1, len(piece)):
            ends = [ids.get(part, size + ord(part[0]) if len(part) == 1 else None) for part in (piece[:cut], piece[cut:])]
            if None not in ends:
                pairs.append((ends[0] * _WIDTH + ends[1], i, rank))
    characters = np.arange(size, size + 0x110000)
    for piece, i in ids.items():
        if len(piece) == 1:
            characters[ord(piece)] = i
    pairs = np.array(sorted(pairs)).reshape(-1, 3)
    whole = [piece.replace(SPACE, " ") for piece in ids]
    return {
        "pairs": pairs[:, 0].copy(),
        "pieces": pairs[:, 1].copy(),
        "ranks": pairs[:, 2].copy(),
        "characters": characters,
        "bytes": np.array([library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]),
        "cut": next(cut for cut in CUTS if all(re.findall(cut, piece) == [piece] for piece in whole)),
    }


def _pairs(table: dict, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank and piece of each pair; the rank of pairs that form no piece comes after all others."""
    wanted = left * _WIDTH + right
    at = np.minimum(np.searchsorted(table["pairs"], wanted), len(table["pairs"]) - 1)
    return np.where(table["pairs"][at] == wanted, table["ranks"][at], _NO_PAIR), table["pieces"][at]


def _one_by_one(table: dict, symbols: np.ndarray) -> np.ndarray:
    """Merge the best pair of one word, the leftmost of equals, until none is left."""
    after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
    if "formed" not in table:
        table["formed"] = dict(zip(table["pairs"].tolist(), zip(table["ranks"].tolist(), table["pieces"].tolist())))
    formed, symbols, gone = table["formed"].get, symbols.tolist(), -1
    pairs = [formed(a * _WIDTH + b) for a, b in zip(symbols, symbols[1:])]
    queue = [(pair[0], i, symbols[i], symbols[i + 1], pair[1]) for i, pair in enumerate(pairs) if pair]
    heapq.heapify(queue)
    while queue:
        _, i, left, right, piece = heapq.heappop(queue)
        j = after[i]
        if symbols[i] != left or j == len(symbols) or symbols[j] != right:
            continue
        symbols[i], symbols[j], after[i] = piece, gone, after[j]
        if after[i] < len(symbols):
            before[after[i]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b < len(symbols):
                pair = formed(symbols[a] * _WIDTH + symbols[b])
                if pair:
                    heapq.heappush(queue, (pair[0], a, symbols[a], symbols[b], pair[1]))
    return np.array([s for s in symbols if s != gone])


def merge_words(table: dict, symbols: np.ndarray, words: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """The symbols left when no pair can merge, and the word of each. ``words`` ascends and numbers the word of every symbol."""
    done = []
    ranks, pieces = _pairs(table, symbols, np.roll(symbols, -1))
    ranks[np.append(words[1:] != words[:-1], True)[: len(ranks)]] = _NO_PAIR
    for turn in range(rounds + 1):
        if not len(symbols):
            break
        first = np.flatnonzero(np.diff(words, prepend=-1))
        lengths = np.diff(first, append=len(words))
        best = np.repeat(np.minimum.reduceat(ranks, first), lengths)
        busy = best < _NO_PAIR
        done.append((symbols[~busy], words[~busy]))
        symbols, words, ranks, pieces, best = symbols[busy], words[busy], ranks[busy], pieces[busy], best[busy]
        if turn == rounds:
            for word in np.unique(words):
                left = _one_by_one(table, symbols[words == word])
                done.append((left, np.full(len(left), word)))
            break
        hits = np.flatnonzero(ranks == best)
        # Of hits that overlap in a row, every second one merges.
        starts = np.diff(hits, prepend=-2) != 1
        order = np.arange(len(hits))
        hits = hits[(order - np.maximum.accumulate(np.where(starts, order, 0))) % 2 == 0]
        if not len(hits):
            continue
        keep = _up_to_better_pair(table, symbols, words, hits, pieces[hits], best[hits])
        hits = hits[keep]
        symbols[hits] = pieces[hits]
        stay = np.ones(len(symbols), dtype=bool)
        stay[hits + 1] = False
        symbols, words, ranks, pieces = symbols[stay], words[stay], ranks[stay], pieces[stay]
        # Only pairs with a merged symbol are new.
        merged, new = hits - np.arange(len(hits)), np.zeros(len(symbols), dtype=bool)
        new[merged] = new[np.maximum(merged - 1, 0)] = True
        changed = np.flatnonzero(new)
        following = np.minimum(changed + 1, len(symbols) - 1)
        ranks[changed], pieces[changed] = _pairs(table, symbols[changed], symbols[following])
        ranks[changed[(words[changed] != words[following]) | (changed == following)]] = _NO_PAIR
    symbols, words = (np.concatenate([part[i] for part in done] or [np.zeros(0, np.int64)]) for i in (0, 1))
    order = np.argsort(words, kind="stable")
    return symbols[order], words[order]


def _up_to_better_pair(table, symbols, words, hits, merged, best) -> np.ndarray:
    """Which merges come, in their word, before or with the first one that creates a pair to be merged before the next."""
    padded, owner = np.append(symbols, [0, 0]), np.append(words, [-1, -1])
    left = padded[hits - 1]
    chained = np.diff(hits, prepend=-9) == 2
    left[chained] = merged[np.flatnonzero(chained) - 1]
    before = np.where((hits > 0) & (owner[hits - 1] == words[hits]), _pairs(table, left, merged)[0], _NO_PAIR)
    after = np.where(owner[hits + 2] == words[hits], _pairs(table, merged, padded[hits + 2])[0], _NO_PAIR)
    better = np.minimum(before, after) <= best
    earlier = np.cumsum(better) - better
    first = np.flatnonzero(np.diff(words[hits], prepend=-1))
    return earlier == np.repeat(earlier[first], np.diff(first, append=len(hits)))


def word_encoder(table: dict) -> Callable[[list], list[bytes]]:
    """A function from texts to their ids as 32-bit integers, which remembers the words it has met."""
    size, known = int(table["characters"].max()) - 0x10FFFF, {}
    cut = re.compile(table["cut"]).findall

    def learn(new: list[str]) -> None:
        letters = np.frombuffer("".join(new).replace(" ", SPACE).encode("utf-32-le"), dtype=np.uint32)
        symbols, words = merge_words(table, table["characters"][letters], np.repeat(np.arange(len(new)), [len(w) for w in new]))
        if len(symbols) and symbols.max() >= size:
            parts = [table["bytes"][list(chr(s - size).encode())] if s >= size else [s] for s in symbols.tolist()]
            symbols, words = np.concatenate(parts), np.repeat(words, [len(p) for p in parts])
        ids, ends = symbols.astype("<i4").tobytes(), np.searchsorted(words, np.arange(len(new) + 1)) * 4
        known.update((word, ids[a:b]) for word, a, b in zip(new, ends[:-1].tolist(), ends[1:].tolist()))

    def encode(texts: list) -> list[bytes]:
        cuts = [cut(" " + text.replace(SPACE, " ")) if text else [] for text in texts]
        new = set().union(*cuts).difference(known)
        if len(known) + len(new) > CACHED_WORDS:
            known.clear()
            new = set().union(*cuts)
        learn(sorted(new))
        out = [b"".join(map(known.__getitem__, words)) for words in cuts]
        for word in new:
            if len(word) > CACHED_LENGTH:
                del known[word]
        return out

    return encode


def _portions(texts: list) -> Iterator[list]:
    """Consecutive texts of about a million characters together, or one longer text."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held >= CHUNK_CHARS or i == len(texts) - 1:
            yield texts[start : i + 1]
            start, held = i + 1, 0


def encode_texts(docs: DataFrame, model: str, decode: bool = False) -> DataFrame:
    """``ids`` of every text, as the SentencePiece model in the file ``model`` encodes it, without begin and end.

    ``docs`` has doc_id and text; the result has a row for each row with doc_id and ids, and
    with ``decode`` also ``decoded``, the text that the library reads from the ids. Null and empty
    texts have no ids; repeated rows, null ids and other columns of ``docs`` don't matter.
    """
    import sentencepiece

    spark: SparkSession = docs.sparkSession
    with open(model, "rb") as file:
        content = file.read()
    table = merge_table(sentencepiece.SentencePieceProcessor(model_proto=content))
    worker = spark.sparkContext.broadcast({"model": content, "table": table})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        state = worker.value
        if "encode" not in state:
            state["encode"] = word_encoder(state["table"])
            state["library"] = sentencepiece.SentencePieceProcessor(model_proto=state["model"])
        for batch in batches:
            row = 0
            for texts in _portions(batch.column(1).to_pylist()):
                ids = state["encode"](texts)
                ends = np.cumsum([0, *map(len, ids)]) // 4
                flat = np.frombuffer(b"".join(ids), dtype="<i4")
                columns = [batch.column(0).slice(row, len(texts)), pa.ListArray.from_arrays(ends.astype(np.int32), flat)]
                if decode:
                    columns.append(pa.array([state["library"].decode(np.frombuffer(i, "<i4").tolist()) for i in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"][: len(columns)])
                row += len(texts)

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(encode, "doc_id long, ids array<int>" + (", decoded string" if decode else ""))
