"""SentencePiece ids against the library's own, on made-up texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchboard.llm import subwords

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ALPHABETS = ["aaab▁ ", "etaoinshrdlu", "=-_.,\n\t ", "ÄÖüßłąż漢字かな🙂é ", "0123456789 .²½", "\x00　 \r\n x"]


@pytest.fixture(scope="module")
def library():
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def table(library):
    return subwords.merge_table(library)


def ids(found: list[bytes]) -> list[list[int]]:
    return [np.frombuffer(one, "<i4").tolist() for one in found]


def made_up_texts(library) -> list[str]:
    pick = random.Random(7)
    texts = ["".join(pick.choices(pick.choice(ALPHABETS) + pick.choice(ALPHABETS), k=pick.randint(0, 50))) for _ in range(4000)]
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(259, 32000)]
    return texts + ["".join(pick.choices(pieces, k=pick.randint(1, 10))) for _ in range(4000)]


def test_ids_are_those_of_the_library(library, table):
    texts = made_up_texts(library)
    assert ids(subwords.word_encoder(table)(texts)) == library.encode(texts)


def test_long_runs_end_pair_by_pair(library, table):
    texts = [" " * 3000 + "x", "a" * 3001, "-=" * 900, "漢字abc" * 800, " " * 15]
    assert ids(subwords.word_encoder(table)(texts)) == library.encode(texts)


def test_every_number_of_rounds_gives_the_same_symbols(table):
    letters = np.frombuffer("▁mississippi▁▁▁▁▁▁▁▁aaaaaa".encode("utf-32-le"), np.uint32)
    words = np.repeat([0, 1], [12, len(letters) - 12])
    runs = [subwords.merge_words(table, table["characters"][letters], words, rounds) for rounds in (0, 1, 3, 50)]
    assert all(np.array_equal(run[i], runs[-1][i]) for run in runs for i in (0, 1))


def test_forgotten_words_are_found_again(library, table, monkeypatch):
    monkeypatch.setattr(subwords, "CACHED_WORDS", 5)
    texts = ["one two three four", "five six seven one", "one two"]
    encode = subwords.word_encoder(table)
    assert [ids(encode([text]))[0] for text in texts] == library.encode(texts)


def test_odd_rows(spark, library):
    # Made-up rows: null, empty and repeated texts, a null id, a long text, and extra columns with the names of results.
    rows = [(1, None, 0), (2, "", 0), (3, "Hello  world\n", 1), (3, "Hello  world\n", 1), (None, "<s> ▁x", 2), (4, "Ça été. " * 5000, 3)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids int").withColumn("decoded", F.lit("taken"))
    got = subwords.encode_texts(docs, MODEL, decode=True)
    assert got.columns == ["doc_id", "ids", "decoded"]
    expected = [(i, library.encode(text or ""), library.decode(library.encode(text or ""))) for i, text, _ in rows]
    key = lambda row: (row[0] or 0, row[2])
    assert sorted([tuple(r) for r in got.collect()], key=key) == sorted(expected, key=key)
    assert subwords.encode_texts(docs.limit(0), MODEL).collect() == []

