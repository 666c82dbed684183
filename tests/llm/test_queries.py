"""The corpus jobs over whole folders against plain Python. All texts, labels and pages are made up."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from matchboard.llm import queries
from matchboard.session import new_work_folder

DOCUMENTS = "doc_id long, text string, source string"
SOURCES = ["news", "Ärzte", None, "web"]
TEXTS = {i: " ".join(f"word{i * j % 97}" for j in range(i * 13 % 151)) + ("\n é" if i % 7 == 0 else "") for i in range(-3, 400)}
ROWS = [(i, text if i % 50 else None, SOURCES[i % 4]) for i, text in TEXTS.items()] + [(500, "very long " * 3000, "web")]


def folder_with(spark, **tables) -> str:
    folder = new_work_folder(spark, "corpus")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def corpus(spark):
    return folder_with(spark, documents=(ROWS, DOCUMENTS))


def test_every_source_comes_near_its_target(spark, corpus):
    sizes = {doc: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc, text, _ in ROWS}
    held = {source: sum(sizes[doc] for doc, _, own in ROWS if own == source) for source in SOURCES}
    weights = dict(zip(sorted(SOURCES, key=lambda s: (s is None, s or "")), (3, 1, 2, 3)))
    full, left = {}, 1.5 * sum(held.values())
    while True:  # sources above twice their size stop there, and the others share the rest
        shares = {s: left * w / sum(weights[o] for o in weights if o not in full) for s, w in weights.items() if s not in full}
        above = [s for s, share in shares.items() if share > 2 * held[s]]
        if not above:
            break
        for s in above:
            full[s] = 2.0 * held[s]
            left -= full[s]
    targets = full | shares
    mixed = queries.source_mix(spark, corpus).collect()
    assert {r.doc_id: r["size"] for r in mixed} == sizes and len(mixed) == len(ROWS)
    for source, target in targets.items():
        rows = [r for r in mixed if r.source == source]
        assert {r.source_size for r in rows} == {held[source]} and np.allclose([r.target for r in rows], target)
        assert abs(sum(r.taken for r in rows) - target) <= max(r["size"] for r in rows)
    assert all(0 <= r.taken <= 2 * r["size"] for r in mixed)


def test_pieces_hold_every_id_of_every_document(spark, corpus):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    ids = {doc: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4") for doc, text, _ in ROWS}
    pieces, reached = queries.packed_sequences(spark, corpus).collect(), dict.fromkeys(ids, 0)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == reached[p.doc_id] and p.doc_tokens == len(ids[p.doc_id])
        reached[p.doc_id] += p.length
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start : reached[p.doc_id]].tobytes())
    assert reached == {doc: len(found) for doc, found in ids.items()}


def test_archived_pages(spark):
    pages = [(1, "http://a/", "é<p>"), (12, None, "é<p>"), (3, "http://b/", "x" * 70_000), (4, "u", None), (9, "u", ""), (7, "u", "é<p>")]
    found = {r.page_id: tuple(r)[1:] for r in queries.archived_pages(spark, folder_with(spark, pages=(pages, "page_id long, url string, html string"))).collect()}
    expected = {}
    for page, _, html in pages:
        body, newest = (html or "").encode(), max(p for p, _, other in pages if (other or "") == (html or ""))
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        expected[page] = (len(body), digest, *(("response", None) if page == newest else ("revisit", newest)))
    assert found == expected


def test_chat_digests(spark):
    turns = [(1, 0, "user", "Hi\n"), (1, 1, "assistant", "<|end|> é"), (1, 2, "assistant", "\\"), (2, 0, "system", None), (3, 5, "assistant", ""), (3, 2, "user", "later?")]
    found = {r.conv_id: r for r in queries.chat_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(3)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert set(found) == {1, 2, 3}
    for conv, r in found.items():
        own = [(role, text or "") for c, _, role, text in sorted(turns, key=lambda t: t[:2]) if c == conv]
        loss = "".join(text for role, text in own if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(own), digest("".join(f"{role}\n{text}\n" for role, text in own)))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), digest(loss))


def test_held_out_labels_teach_nothing(spark):
    # "grumblefrotz" stands for an insult; the second folder has all held-out labels turned round.
    held_out = lambda doc: zlib.crc32(str(doc).encode()) % 3 == 1
    rows = [(i, f"{TEXTS[i]} {'grumblefrotz ' * 3 if i % 4 == 0 else ''}end", "web") for i in range(200)]
    labels = [[(i, int((i % 4 == 0) != (turned and held_out(i)))) for i in range(200)] for turned in (False, True)]
    plain, turned = (
        {r.doc_id: r for r in queries.toxicity_scores(spark, folder_with(spark, documents=(rows, DOCUMENTS), labels=(own, "doc_id long, toxic int"))).collect()}
        for own in labels
    )
    assert {doc: r.held_out for doc, r in plain.items()} == {i: held_out(i) for i in range(200)}
    assert {doc: round(r.score, 6) for doc, r in plain.items()} == {doc: round(r.score, 6) for doc, r in turned.items()}
    assert all(r.predicted == int(r.score >= 0.7) for r in plain.values())
    right = [r.predicted == int(doc % 4 == 0) for doc, r in plain.items() if r.held_out]
    assert sum(right) >= 0.95 * len(right)


def test_empty_folders(spark):
    folder = folder_with(spark, documents=([], DOCUMENTS), pages=([], "page_id long, url string, html string"))
    for job in (queries.token_counts, queries.token_spans, queries.archived_pages, queries.subword_ids, queries.source_mix, queries.packed_sequences):
        assert job(spark, folder).count() == 0, job.__name__
    assert queries.chat_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
