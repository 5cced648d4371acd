"""Encoding by whole pieces and merged bytes, against the tiktoken library and exact round trips."""

import base64
import os
import random
import sys

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from tillbook.llm.piece_encoding import SPLIT_PATTERN, PerfectHash, decode_pieces, encode_pieces, load_encoder


def library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def made_up_texts():
    pick = random.Random(4)
    letters = [chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000]
    rare = ["".join(pick.choice(letters) for _ in range(40)) for _ in range(300)]
    usual = ["".join(pick.choice("aAbeé' \n\t \x1c\x85.,!12३'s'll ") for _ in range(200)) for _ in range(300)]
    return [None, "", " ", "\n\n  x", "<|endoftext|>", "the " * 3000, "a" * 100_000, "ab" * 40_000, " " * 5000 + "end", *rare, *usual]


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, t, [0]) for k, t in enumerate(texts)], "doc_id long, text string, ids array<int>")
    rows = docs.select("doc_id", encode_pieces(F.col("text")).alias("found")).select("doc_id", "found", decode_pieces(F.col("found")).alias("back")).collect()
    assert len(rows) == len(texts)
    encoding = library()
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.found == encoding.encode_ordinary(text)
        assert row.back == text.encode()
    assert docs.limit(0).select(encode_pieces(F.col("text"))).count() == 0


def test_every_key_has_its_own_slot():
    for size in (0, 1, 2, 1000):
        keys = np.unique(np.random.default_rng(size).integers(0, 2**63, size, dtype=np.uint64))
        assert sorted(PerfectHash(keys).slots(keys).tolist()) == list(range(len(keys)))


def test_all_tokens_are_found_whole():
    encoder = load_encoder()
    assert len(encoder.ids) == encoder.table.size > 40_000
    assert encoder.merge("") == b"" and np.frombuffer(encoder.merge("a"), np.uint32).tolist() == encoder.encode(["a"])[0].tolist()
