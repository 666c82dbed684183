"""The corpus jobs over a data folder, with the settings they run with in production.

Every function takes a session and a folder of Parquet tables (``documents``, ``labels``,
``pages``, ``embeddings``) and returns one row per document, page, piece or answer.
Tokenizer files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchboard.llm import chat, exact, fill_in_middle, jaccard, merkle, mixing, neighbours, packing, subwords, token_files, toxicity, web_archive
from matchboard.llm import token_counts as counts
from matchboard.llm.tokens import encoder
from matchboard.plans.ordered import materialize
from matchboard.plans.tables import table_path
from matchboard.session import new_work_folder

TOKENIZER = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
TEXT_END = 49407
DOCUMENT_END = 1


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_path(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as flat token files, then count each one's tokens from the files alone."""
    path = new_work_folder(spark, "flat-tokens")
    make_encoder = encoder(spark, tokenizer_path(), plain=True)
    counts.write_flat_tokens(table(spark, folder, "documents"), path, make_encoder, TEXT_END)
    found = counts.count_tokens(spark, path, TEXT_END, key_digits=counts.KEY_DIGITS)
    return found.select("doc_id", "n_tokens", F.element_at(F.split("file", "/"), -1).alias("file"), "start")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words the mix takes from every document so that sources reach their target weights."""
    sizes = materialize(mixing.word_counts(table(spark, folder, "documents"), "doc_id", "source"), "sizes")
    mixed = mixing.mix_sources(sizes, mixing.source_targets(sizes))
    taken = (F.col("copies") * F.col("size")).cast("long").alias("taken")
    return mixed.select("doc_id", "source", "size", "source_size", "target", taken, "copies")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what a reader of the formatted text gets back."""
    formatted = chat.format_conversations(turns).select("conv_id", "pieces", chat.formatted_text(F.col("pieces")).alias("text"))
    read = formatted.select("conv_id", "text", chat.loss_text(F.col("pieces")).alias("loss"), chat.read_turns(F.col("text")).alias("turns"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by 90 % similar sets of three-word shingles."""
    return jaccard.similar_documents(table(spark, folder, "documents"), k=3, threshold=0.9)


def token_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as ORC token files and say where each one lies in the stream of ids."""
    path = new_work_folder(spark, "tokens")
    token_files.write_token_files(table(spark, folder, "documents"), path, encoder(spark, tokenizer_path()), DOCUMENT_END)
    return token_files.token_spans(token_files.read_token_files(spark, path))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, each payload once, and list the records read back."""
    path = new_work_folder(spark, "archive")
    web_archive.write_archive(table(spark, folder, "pages"), path)
    number = lambda field: F.regexp_extract(web_archive.header_field(field), r"<urn:page:(-?\d+)>", 1).try_cast("long")
    return web_archive.read_archive(spark, path).select(
        number("WARC-Record-ID").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.substring_index(web_archive.header_field("WARC-Payload-Digest"), ":", -1).alias("payload_digest"),
        web_archive.header_field("WARC-Type").alias("record_type"),
        number("WARC-Refers-To").alias("refers_to"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vec_id."""
    return neighbours.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of every group of texts equal but for white space."""
    return exact.exact_duplicates(table(spark, folder, "documents")).drop("chars")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens."""
    parts = packing.pieces(table(spark, folder, "documents"), encoder(spark, tokenizer_path()), DOCUMENT_END)
    return packing.pack(parts)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the labels, chosen by doc_id, is held out of training."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.train_on_labels(docs, table(spark, folder, "labels"), ~held_out)
    scores = toxicity.toxicity_scores(docs, model)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= toxicity.TOXIC_FROM).cast("int").alias("predicted"))


def subword_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to, as digests."""
    encoded = subwords.encode_texts(table(spark, folder, "documents"), tokenizer_path(PIECES), decode=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Prove that every document belongs to the dataset, and find those whose received copy lost its line feeds.

    The copies are those of documents whose crc32(doc_id) is even, with every line feed deleted.
    """
    docs = table(spark, folder, "documents")
    damaged = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    received = F.when(damaged, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    fields = ("doc_id", "source", "lang", "n_chars")
    rows = docs.select("doc_id", "source", merkle.leaf(*fields, "text").alias("leaf"), merkle.leaf(*fields, received).alias("received"))
    siblings = F.array_join(F.transform("proof", lambda level: F.concat(level["before"], level["after"])), "")
    proved = merkle.manifest(rows).withColumn("folded_root", merkle.folded("received", "proof"))
    return proved.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange every document for fill-in-the-middle training, and read the original back."""
    made = fill_in_middle.fill_in_middle(table(spark, folder, "documents"))
    digests = F.sha2("output", 256).alias("output_sha256"), F.sha2(fill_in_middle.restored_text(), 256).alias("restored_sha256")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
