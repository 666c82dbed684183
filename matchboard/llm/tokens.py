"""Token ids of whole texts, with one of the public tokenizers."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable

from pyspark.sql import SparkSession

CACHED_WORDS = 400_000
CACHED_LENGTH = 64
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
MARKS = r"!-&(-/:-@\[-`{-~"


def _plain_words(tokenizer, config: dict) -> Callable[[str], bytes | None]:
    """Ids of a word of Latin letters and the marks after it, straight from the tokenizer's model.

    This holds for tokenizers that lower-case, split letters from marks and then map bytes
    to letters. For others, and for any other word, the answer is None.
    """
    steps = (("normalizer", "normalizers"), ("pre_tokenizer", "pretokenizers"))
    kinds = [[part["type"] for part in (config[step] or {}).get(parts, [])] for step, parts in steps]
    if kinds != [["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]]:
        return lambda word: None
    from tokenizers import pre_tokenizers

    to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    letters = {c: to_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(ord("ß"), ord("ÿ") + 1)}
    model, known = tokenizer.model, {"": b""}
    as_bytes = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size())]
    plain = re.compile(f"([{LETTERS}]+)([{MARKS}]*)").fullmatch

    def ids(part: str) -> bytes:
        found = known.get(part)
        if found is None:
            if len(known) > CACHED_WORDS:
                known.clear()
            if not part.isascii():
                tokens = model.tokenize(part.translate(letters))
            else:
                tokens = model.tokenize(part) if part else []
            found = known[part] = b"".join([as_bytes[token.id] for token in tokens])
        return found

    def encode(word: str) -> bytes | None:
        match = plain(word)
        return ids(match[1].lower()) + ids(match[2]) if match else None

    return encode


def encoder(spark: SparkSession, path: str, plain: bool = False) -> Callable[[], Callable[[list], list[bytes]]]:
    """A maker of encoders from texts to ids, as little-endian unsigned 32-bit integers.

    ``path`` is a ``tokenizers`` JSON file whose pre-tokenizer never joins text across a
    space or a line feed; words between those are encoded once and remembered, up to a
    fixed number. With ``plain``, the strings of special tokens are ordinary text. Null
    texts are empty. Call the maker once in each task; a Python worker keeps its encoder,
    and the words that it remembers, for its next tasks.
    """
    with open(path, encoding="utf-8") as file:
        worker = spark.sparkContext.broadcast({"model": file.read()})

    def make() -> Callable[[list], list[bytes]]:
        from tokenizers import Tokenizer

        if "encode" in worker.value:
            return worker.value["encode"]
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
        tokenizer = Tokenizer.from_str(worker.value["model"])
        tokenizer.encode_special_tokens = plain
        plain_word = _plain_words(tokenizer, json.loads(worker.value["model"]))
        known: dict[str, bytes] = {}

        def encode(texts: list) -> list[bytes]:
            out = []
            for text in texts:
                words = (text or "").replace("\n", " ").split(" ")
                new = set(words).difference(known)
                if new:
                    if len(known) > CACHED_WORDS:
                        known.clear()
                        new = set(words)
                    for word in new:
                        ids = plain_word(word)
                        if ids is None:
                            ids = b"".join([i.to_bytes(4, "little") for i in tokenizer.encode(word, add_special_tokens=False).ids])
                        known[word] = ids
                out.append(b"".join(map(known.__getitem__, words)))
                for word in new:
                    if len(word) > CACHED_LENGTH:
                        del known[word]
            return out

        worker.value["encode"] = encode
        return encode

    return make
