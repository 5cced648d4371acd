"""Byte-level BPE encoding that reuses the chunks which documents share.

A rolling hash over the last bytes decides where a text is cut, so equal passages are
cut alike wherever they stand.  Each chunk is encoded once and looked up when it
comes again.  A cut may fall inside a word and spoil the tokens on both sides of it,
so each join is mended: the text around the cut is encoded anew, and the window grows
outwards until it ends on both sides at a border that every encoding of the text
has.  Joined tokens are therefore exactly those of the whole text.
"""

from __future__ import annotations

import base64
import json
import os
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.llm.words import rolling_hashes

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A cut follows each window of 32 bytes whose hash ends in 11 zero bits: every 2 KB on average.
WINDOW, CUT_MASK = 32, np.uint64((1 << 11) - 1)
CACHE_BYTES = 64 << 20
_WORD_BYTE = np.array([chr(b).isalnum() and b < 128 for b in range(256)])


@cache
def load_encoding(folder: str | None = None) -> tiktoken.Encoding:
    """The 50k byte-level vocabulary in ``folder`` (default: ``$TOKENIZER_DIR``), with its special tokens."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        special = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


class ChunkEncoder:
    """Encodes texts and keeps the tokens of chunks, up to ``CACHE_BYTES``, for texts to come."""

    def __init__(self, encoding: tiktoken.Encoding) -> None:
        self.encoding = encoding
        self.chunks: dict[bytes, np.ndarray] = {}
        self.held = 0

    def _encode(self, data: bytes) -> np.ndarray:
        return self.encoding.encode_to_numpy(data.decode(), allowed_special="all")

    def _chunk(self, data: bytes) -> np.ndarray:
        tokens = self.chunks.get(data)
        if tokens is None:
            tokens = self._encode(data)
            if self.held > CACHE_BYTES:
                self.chunks, self.held = {}, 0
            self.chunks[data] = tokens
            self.held += len(data) + tokens.nbytes
        return tokens

    def encode(self, text: str) -> np.ndarray:
        data = text.encode()
        cuts = np.flatnonzero((rolling_hashes(data, WINDOW) & CUT_MASK) == 0) + WINDOW
        if not len(cuts):
            return self._encode(data)
        # No token reaches over a space that follows an ASCII letter or digit,
        # so there any encoding of the text has a border.
        codes = np.frombuffer(data, dtype=np.uint8)
        borders = np.flatnonzero(_WORD_BYTE[codes[:-1]] & (codes[1:] == 32)) + 1
        borders = np.concatenate([[0], borders, [len(data)]])
        opens = borders[np.searchsorted(borders, cuts, side="right") - 1]
        closes = borders[np.searchsorted(borders, cuts)]
        parts, at = [], 0
        for start, end in zip(opens.tolist(), closes.tolist()):
            if end <= at:
                continue
            if start > at:
                parts.append(self._chunk(data[at:start]))
            if end > max(start, at):
                parts.append(self._encode(data[max(start, at):end]))
            at = end
        if at < len(data):
            parts.append(self._chunk(data[at:]))
        return np.concatenate(parts)


@cache
def _encoder(folder: str | None) -> ChunkEncoder:
    return ChunkEncoder(load_encoding(folder))


def encode_text(text: Column, folder: str | None = None) -> Column:
    """The token ids of a text column, as little-endian unsigned 32-bit integers in one binary.

    Special tokens that stand in a text get their own ids; none are added.  Null and
    empty texts give an empty binary.
    """
    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = _encoder(folder)
        return pa.array([encoder.encode(x.as_py() or "").astype("<u4").tobytes() for x in texts], pa.binary())

    return encode(text)


def decode_ids(ids: Column, folder: str | None = None) -> Column:
    """The text of a column of token ids as ``encode_text`` gives them, special tokens included.

    Bytes that are no UTF-8 become replacement characters.  Null gives null.
    """
    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        encoding = load_encoding(folder)
        texts = (None if x.as_py() is None else encoding.decode_bytes(np.frombuffer(x.as_buffer(), dtype="<u4").tolist())
                 for x in column)
        return pa.array([None if x is None else x.decode("utf-8", errors="replace") for x in texts], pa.string())

    return decode(ids)
