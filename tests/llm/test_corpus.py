"""The corpus operators against plain Python on small made-up rows, odd ones included."""

from __future__ import annotations

import base64
import collections
import hashlib
import math
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from matchboard.llm import chat, exact, jaccard, mixing, neighbours, packing, token_counts, token_files, toxicity, web_archive
from matchboard.llm.components import components
from matchboard.llm.tokens import encoder
from matchboard.session import new_work_folder, shared_root

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, source string, score double"
WORDS = [f"w{i}" for i in range(400)]

# Made-up texts: copies, near copies, empty, null, white space only, repeated rows, no id.
LONG = " ".join(WORDS)
NEAR = " ".join([*WORDS[:399], "other"])
ROWS = [
    (1, LONG, "a", 1.0), (2, LONG.replace(" ", "\n "), "a", None), (3, NEAR, None, None), (4, "", "b", None), (5, None, "b", None),
    (6, " \t\n", None, None), (7, "One two", "b", None), (8, "one TWO", "c", None), (8, "one TWO", "c", None), (None, "it's, <|endoftext|>!", "c", None),
    (-9, "Ça été straße. " * 900, "a", None),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def ids_of(text, plain=False):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = plain
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def shingles(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


@pytest.mark.parametrize("limit", [4_000_000, 300])
def test_similar_documents_equal_brute_force(docs, limit):
    got = collections.Counter(tuple(r) for r in jaccard.similar_documents(docs, 3, 0.9, limit).collect())
    sets = [shingles(row[1], 3) for row in ROWS]
    linked = [[bool(a and b) and 100 * len(a & b) >= 90 * len(a | b) for b in sets] for a in sets]
    expected = collections.Counter()
    for i, row in enumerate(ROWS):
        reached, queue = {i}, [i]
        while queue:
            new = {j for j in range(len(ROWS)) if linked[queue[-1]][j]} - reached
            queue.pop()
            reached |= new
            queue.extend(new)
        ids = [ROWS[j][0] for j in reached if ROWS[j][0] is not None]
        expected[(row[0], len(sets[i]), min(ids, default=None), max(0, sum(linked[i]) - 1))] += 1
    assert got == expected


def test_components_of_a_path_and_a_star(spark):
    path, star = [(i, i + 1) for i in range(40)], [(100, i) for i in range(101, 130)]
    roots = {r.node: r.root for r in components(spark.createDataFrame(path + star, "a long, b long")).collect()}
    assert len({roots[i] for i in range(41)}) == 1 and len({roots[i] for i in range(100, 130)}) == 1 and roots[0] != roots[100]


@pytest.mark.parametrize("content_hash", [F.md5, lambda text: F.length(text) % 2])
def test_exact_duplicates_survive_hash_collisions(docs, content_hash):
    got = exact.exact_duplicates(docs, content_hash).collect()
    groups = collections.defaultdict(list)
    for doc, text, *_ in ROWS:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc is None, doc))
    expected = collections.Counter((doc, min(v)[2], len(v), hashlib.sha256(k.encode()).hexdigest()) for k, v in groups.items() for _, _, doc in v)
    assert collections.Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected
    assert sum(r.kept for r in got) == len(groups)


def test_tokens_in_orc_and_flat_files(spark, docs):
    path = new_work_folder(spark, "orc")
    token_files.write_token_files(docs, path, encoder(spark, TOKENIZER), 1)
    got = token_files.token_spans(token_files.read_token_files(spark, path)).orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted((r[0] for r in ROWS), key=lambda i: (i is not None, i or 0))
    assert [r.start for r in got] == [sum(r.n_tokens for r in got[:i]) for i in range(len(got))]
    crc = lambda text: zlib.crc32(np.array([*ids_of(text), 1], "<u4").tobytes())
    assert collections.Counter((r.doc_id, r.ids_crc32) for r in got) == collections.Counter((r[0], crc(r[1])) for r in ROWS)

    path = new_work_folder(spark, "flat")
    token_counts.write_flat_tokens(docs, path, encoder(spark, TOKENIZER, plain=True), 49407)
    expected = collections.Counter((r[0], len(ids_of(r[1], plain=True))) for r in ROWS)
    for block in (1 << 20, 7):
        found = token_counts.count_tokens(spark, path, 49407, token_counts.KEY_DIGITS, block).collect()
        assert collections.Counter((r.doc_id, r.n_tokens) for r in found) == expected


def test_packing_is_gapless_whole_and_tight(spark, docs):
    parts = packing.pack(packing.pieces(docs, encoder(spark, TOKENIZER), 1, capacity=512), capacity=512).collect()
    by_sequence = collections.defaultdict(list)
    for p in parts:
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for pieces in by_sequence.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 512
    total = sum(len(ids_of(r[1])) + 1 for r in ROWS)
    assert sum(p.length for p in parts) == total and len(by_sequence) <= math.ceil(total / 512) + 1


def test_cutting_plan_holds_every_piece():
    demand = {5: 1000, 37: 800, 60: 411, 64: 3, 128: 7, 90: 250}
    plan = packing.cutting_plan(demand)
    assert {w: sum(p.get(w, 0) * n for p, n in plan) for w in demand} == demand
    assert all(sum(w * n for w, n in p.items()) <= 128 for p, _ in plan)
    assert sum(n for _, n in plan) <= 1.08 * sum(w * n for w, n in demand.items()) / 128


def test_mix_reaches_targets(spark, nothing):
    rows = [(i, ["x", "y", None][i % 3], 5 + i % 40) for i in range(3000)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    targets = mixing.source_targets(sizes)
    wanted = {r.source: r.target for r in targets.collect()}
    assert math.isclose(sum(wanted.values()), 1.5 * sum(r[2] for r in rows))
    mixed = mixing.mix_sources(sizes, targets, block=50).collect()
    assert {r.copies for r in mixed} <= {0, 1, 2} and len(mixed) == len(rows)
    for source, target in wanted.items():
        assert abs(sum(r.copies * r["size"] for r in mixed if r.source == source) / target - 1) < 0.01
    again = {r.doc_id: r.copies for r in mixing.mix_sources(sizes.repartition(5), targets, block=50).collect()}
    assert again == {r.doc_id: r.copies for r in mixed}


def test_chat_round_trip(spark):
    # Made-up turns that hold control strings, change roles across a segment and repeat.
    turns = [(1, 0, "assistant", "a<|end|>b"), (1, 300, "assistant", r"<\|<||"), (1, 301, "user", None), (1, 301, "user", None),
             (2, None, None, r"\### Assistant: </turn> ok"), (2, 1, "assistant", "<|text|>"), (2, 2, "a<|b", "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    pieces = chat.format_conversations(table).select("conv_id", "pieces", chat.formatted_text(F.col("pieces")).alias("text"))
    for r in pieces.select("conv_id", chat.read_turns(F.col("text")).alias("turns"), chat.loss_text(F.col("pieces")).alias("loss")).collect():
        expected = [(role or "", text or "") for conv, _, role, text in turns if conv == r.conv_id]
        assert [tuple(t) for t in r.turns] == expected
        assert r.loss == "".join(text for role, text in expected if role == "assistant")


def test_archive_gives_payloads_back(spark):
    pages = [(1, "http://a/", "é<p>"), (5, None, "é<p>"), (3, "http://b/\n", "x"), (4, "u", None), (9, "u", "")]
    path = new_work_folder(spark, "archive")
    web_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    fields = [web_archive.header_field(f"WARC-{n}").alias(n.split("-")[0].lower()) for n in ("Record-ID", "Type", "Refers-To", "Payload-Digest")]
    got = {r.record: r for r in web_archive.read_archive(spark, path).select("payload", *fields).collect()}
    assert len(got) == len(pages)
    for page, _, html in pages:
        r, body = got[f"<urn:page:{page}>"], (html or "").encode()
        assert bytes(r.payload) == body and r.payload is not None
        assert r.type == ("revisit" if page in (1, 4) else "response")
    assert got["<urn:page:1>"].refers == "<urn:page:5>" and got["<urn:page:4>"].refers == "<urn:page:9>"


def test_sha1_in_base32(spark):
    digest = spark.range(1).select(web_archive.sha1_base32(F.lit("abc").cast("binary"))).first()[0]
    assert digest == base64.b32encode(hashlib.sha1(b"abc").digest()).decode()


def test_nearest_on_few_vectors_is_exact(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.standard_normal(8).round(1).tolist()) for i in range(60)]
    rows += [(100 + i, rows[20][1]) for i in range(15)] + [(200, None), (220, [0.0] * 8), (240, [float("nan")] * 8), (260, [1.0])]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, k=5)
    got = {(r.query_id, r.rank): r.vec_id for r in found.collect()}
    good = {i: np.array(v, np.float32).astype(float) for i, v in rows if i < 200}
    queries = [i for i in good if i % 20 == 0]
    assert len(got) == 5 * len(queries)
    for q in queries:
        order = sorted((math.sqrt(((good[q] - v) ** 2).sum()), i) for i, v in good.items() if i != q)
        assert [got[q, r] for r in range(1, 6)] == [i for _, i in order[:5]]


def assert_nearest_are_exact(spark, vectors, every):
    """The five nearest of each ``every``-th vector are those that brute force finds."""
    import pyarrow as pa

    vectors = vectors.astype(np.float32)
    table = pa.table({"vec_id": np.arange(len(vectors)), "embedding": pa.array(list(vectors), pa.list_(pa.float32()))})
    found = neighbours.nearest(spark.createDataFrame(table), F.col("vec_id") % every == 0, k=5).collect()
    got = {(r.query_id, r.rank): r.vec_id for r in found}
    vectors = vectors.astype(float)
    for q in range(0, len(vectors), every):
        far = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        far[q] = np.inf
        assert [got[q, r] for r in range(1, 6)] == np.argsort(far, kind="stable")[:5].tolist()


def test_nearest_of_many_vectors_without_structure(spark):
    assert_nearest_are_exact(spark, np.random.default_rng(4).standard_normal((50_000, 64)), 250)


def test_nearest_in_a_large_group_of_close_vectors(spark):
    rng = np.random.default_rng(5)
    assert_nearest_are_exact(spark, rng.standard_normal(64) + 0.0001 * rng.standard_normal((12_000, 64)), 400)


def test_nearest_beside_a_huge_vector(spark):
    vectors = np.random.default_rng(6).standard_normal((4_000, 64))
    vectors[7] *= 1e8
    assert_nearest_are_exact(spark, vectors, 200)


def test_toxicity_of_unseen_spellings():
    # Made-up texts; "grumblefrotz" stands for an insult and is spelt differently in the test texts.
    rng = np.random.default_rng(0)
    clean = lambda: [WORDS[i][1:] + "ab" for i in rng.integers(0, 400, 80)]
    texts = [" ".join(clean() + (["grumblefrotz"] if i % 4 == 0 else []) + clean()) for i in range(400)]
    model = toxicity.train(texts, np.array([int(i % 4 == 0) for i in range(400)]))
    import pyarrow as pa

    bad, good, empty, none = toxicity.score_texts(pa.array([" ".join(clean() + ["grumblefrots"] + clean()), " ".join(clean()), "", None]), *model)
    assert bad > 0.7 > 0.5 > good and empty == none == 0


def test_empty_tables(spark, nothing):
    encode = encoder(spark, TOKENIZER)
    sizes = mixing.word_counts(nothing, "doc_id", "source")
    assert jaccard.similar_documents(nothing).count() == 0
    assert exact.exact_duplicates(nothing).count() == 0
    assert packing.pack(packing.pieces(nothing, encode, 1)).count() == 0
    assert mixing.mix_sources(sizes, mixing.source_targets(sizes)).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest(vectors, F.col("vec_id") > 0).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.toxicity_scores(nothing, toxicity.train_on_labels(nothing, labels)).count() == 0


def test_threshold_fits_the_training_texts():
    # Made-up texts; "grumblefrotz" stands for an insult, and some texts hold only a part of it.
    rng = np.random.default_rng(2)
    clean = lambda: [WORDS[i][1:] + "ab" for i in rng.integers(0, 400, 40)]
    texts = [" ".join(clean() + (["grumblefrotz" if i % 8 else "frotz"] if i % 4 == 0 else []) + clean()) for i in range(240)]
    labels = np.array([int(i % 4 == 0) for i in range(240)])
    import pyarrow as pa

    called = toxicity.score_texts(pa.array(texts), *toxicity.calibrate(texts, labels)) >= toxicity.TOXIC_FROM
    assert (called == labels).mean() > 0.97
    assert toxicity.calibrate(texts[:5], np.array([1, 0, 0, 0, 0])).weights.shape == (toxicity.BUCKETS,)


def test_similar_documents_leaves_only_the_tables_it_reads(spark):
    folder = f"{shared_root(spark)}/matchboard".removeprefix("file:")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    texts = ["one two three four five six", "one two three four five six", "one two three four five six seven", "else"]
    found = jaccard.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), k=2)
    left = {name.rsplit("-", 1)[0] for name in set(os.listdir(folder)) - before}
    assert left == {"points", "classes"}
    assert {r.doc_id: r.component_id for r in found.collect()} == {0: 0, 1: 0, 2: 0, 3: 3}
