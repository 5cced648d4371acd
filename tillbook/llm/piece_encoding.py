"""Byte-level BPE encoding in two tiers: whole pieces by a perfect hash, the others by merging bytes.

A text is split into pieces, and most pieces are tokens of the vocabulary as they stand.  A minimal
perfect hash, which has one slot for each token and no collisions, finds those for all pieces of
many texts with a few array operations.  The other pieces are merged from their bytes: pairs
wait in a heap by rank, and neighbours are linked, so a piece of n bytes takes n log n steps.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import cache, lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.llm.chunk_encoding import SPLIT_PATTERN
from tillbook.llm.words import SequenceHasher, mix

# Texts are handled together up to this many characters, to bound the arrays.
GROUP_CHARS = 1 << 20
# Longer pieces are merged anew each time, to bound the memory of those remembered.
REMEMBERED_CHARS, REMEMBERED_PIECES = 32, 3 << 18


class PerfectHash:
    """A slot of its own, 0 to n - 1, for each of n distinct 64-bit keys; any slot for other keys.

    Keys are dealt to n buckets.  A bucket of several keys, the largest first, takes the first seed that
    sends them all to free slots; a bucket of one key then names a slot left over.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.size = len(keys)
        self.seeds = np.zeros(max(1, self.size), dtype=np.int64)
        if not self.size:
            return
        buckets = self._bucket(keys)
        order = np.argsort(buckets, kind="stable")
        groups = np.split(keys[order], np.flatnonzero(np.diff(buckets[order])) + 1)
        free = np.ones(self.size, dtype=bool)
        for group in sorted(groups, key=len, reverse=True):
            if len(group) == 1:
                break
            seed = 1
            while True:
                slots = self._slot(group, seed)
                if free[slots].all() and len(set(slots.tolist())) == len(slots):
                    break
                seed += 1
            free[slots] = False
            self.seeds[self._bucket(group[:1])] = seed
        single = np.array([group[0] for group in groups if len(group) == 1], dtype=np.uint64)
        self.seeds[self._bucket(single)] = -np.flatnonzero(free) - 1

    def _bucket(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys) % np.uint64(max(1, self.size))).astype(np.int64)

    def _slot(self, keys: np.ndarray, seeds: np.ndarray | int) -> np.ndarray:
        salt = np.asarray(seeds).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mix(keys ^ salt) % np.uint64(self.size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        seeds = self.seeds[self._bucket(keys)]
        return np.where(seeds < 0, -seeds - 1, self._slot(keys, seeds))


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)


def _stretches(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places starts[0], starts[0] + 1, ... of each stretch, one stretch after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class PieceEncoder:
    """Encodes texts by a table of ranks: token bytes and their ids, where lower ones merge first."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.remembered = lru_cache(REMEMBERED_PIECES)(self.merge)
        self.bytes = [ranks[bytes([value])] for value in range(256)]
        # The token that two neighbouring ones make, in the upper half of a heap entry.
        self.pairs = {ranks[token[:cut]] << 32 | ranks[token[cut:]]: rank << 32 for token, rank in ranks.items()
                      for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks}
        self.byte_pairs = [self.pairs.get(left << 32 | right) for left in self.bytes for right in self.bytes]
        # A piece holds whole characters, so only tokens that do so can equal one.
        whole = {}
        for token, rank in ranks.items():
            try:
                whole[token.decode()] = rank
            except UnicodeDecodeError:
                pass
        sizes = np.array([len(token) for token in whole], dtype=np.int64)
        starts = np.cumsum(sizes) - sizes
        text = "".join(whole)
        hashes = SequenceHasher(text).hashes(starts, sizes)
        self.table = PerfectHash(hashes)
        at = np.argsort(self.table.slots(hashes))
        self.codes, self.starts, self.sizes = _codes(text), starts[at], sizes[at]
        self.ids = np.array(list(whole.values()), dtype=np.int64)[at]

    def _known(self, hashes: np.ndarray, codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The id of each piece that is a token, else -1.  A piece is a stretch of ``codes``, the characters."""
        slots = self.table.slots(hashes)
        same = self.sizes[slots] == sizes
        # Equal hashes don't prove equal pieces: compare the characters.
        some = np.flatnonzero(same)
        if len(some):
            lengths = sizes[some]
            equal = codes[_stretches(starts[some], lengths)] == self.codes[_stretches(self.starts[slots[some]], lengths)]
            same[some] = np.logical_and.reduceat(equal, np.cumsum(lengths) - lengths)
        return np.where(same, self.ids[slots], -1)

    def _merged(self, text: str, hashes: np.ndarray, codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of pieces that are no tokens, in a row, and the number of ids of each.  Equal pieces are merged once."""
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        alike = first[which]
        if not (np.array_equal(sizes[alike], sizes) and np.array_equal(codes[_stretches(starts[alike], sizes)], codes[_stretches(starts, sizes)])):
            first = which = np.arange(len(sizes))  # two different pieces share a hash
        merged = [self.remembered(text[start:stop]) if stop - start <= REMEMBERED_CHARS else self.merge(text[start:stop])
                  for start, stop in zip(starts[first].tolist(), (starts + sizes)[first].tolist())]
        counts = np.fromiter(map(len, merged), dtype=np.int64, count=len(merged)) // 4
        ids = np.frombuffer(b"".join(merged), dtype=np.uint32)
        return ids[_stretches((np.cumsum(counts) - counts)[which], counts[which])], counts[which]

    def merge(self, piece: str) -> bytes:
        """The ids of a piece, as 32-bit numbers: its bytes, with the neighbours of least rank merged first, the left one of equals.

        A part is known by the byte where it starts.  Heap entries hold the token that it makes with the part
        after it, and that start; ``waiting`` tells which entry of a part still holds.
        """
        data = piece.encode()
        size = len(data)
        parts = [self.bytes[value] for value in data]
        waiting = [self.byte_pairs[left << 8 | right] for left, right in zip(data, data[1:])]
        waiting = [entry and entry | start for start, entry in enumerate(waiting)] + [None]
        after = list(range(1, size + 1))
        before = list(range(-1, size))
        heap = [entry for entry in waiting if entry]
        heapify(heap)
        entry_of = self.pairs.get
        while heap:
            entry = heappop(heap)
            start = entry & 0xFFFFFFFF
            if waiting[start] != entry:
                continue
            token = parts[start] = entry >> 32
            middle = after[start]
            parts[middle] = waiting[middle] = None
            end = after[start] = after[middle]
            entry = None
            if end < size:
                before[end] = start
                entry = entry_of(token << 32 | parts[end])
                if entry:
                    entry |= start
                    heappush(heap, entry)
            waiting[start] = entry
            if start:
                left = before[start]
                entry = entry_of(parts[left] << 32 | token)
                if entry:
                    entry |= left
                    heappush(heap, entry)
                waiting[left] = entry
        return array("I", [part for part in parts if part is not None]).tobytes()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of ``texts`` in a row, and the number of tokens of each text."""
        pieces: list[str] = []
        ends = [0]
        for text in texts:
            pieces += self.split(text)
            ends.append(len(pieces))
        if not pieces:
            return np.zeros(0, dtype=np.int64), np.zeros(len(texts), dtype=np.int64)
        sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        starts = np.cumsum(sizes) - sizes
        text = "".join(pieces)
        hashes, codes = SequenceHasher(text).hashes(starts, sizes), _codes(text)
        known = self._known(hashes, codes, starts, sizes)
        missed = known < 0
        merged, lengths = self._merged(text, hashes[missed], codes, starts[missed], sizes[missed])
        counts = np.ones(len(pieces), dtype=np.int64)
        counts[missed] = lengths
        ids = np.repeat(known, counts)
        ids[ids < 0] = merged
        return ids, np.diff(np.concatenate([[0], np.cumsum(counts)])[ends])


@cache
def load_encoder(folder: str | None = None) -> PieceEncoder:
    """An encoder of the 50k byte-level vocabulary in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        return PieceEncoder({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def _groups(texts: pa.Array) -> Iterator[list[str]]:
    group: list[str] = []
    held = 0
    for text in texts:
        text = text.as_py() or ""
        if group and held + len(text) > GROUP_CHARS:
            yield group
            group, held = [], 0
        group.append(text)
        held += len(text)
    yield group


def encode_pieces(text: Column, folder: str | None = None) -> Column:
    """The token ids of a text column, as an array; empty for null and empty texts.

    The names of special tokens are ordinary text.
    """
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = load_encoder(folder)
        ids, counts = zip(*map(encoder.encode, _groups(texts)))
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
        return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(np.concatenate(ids).astype(np.int32)))

    return encode(text)


def decode_pieces(ids: Column, folder: str | None = None) -> Column:
    """The bytes of a column of token ids; null for null."""
    @F.arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        token = load_encoder(folder).tokens.__getitem__
        counts = column.value_lengths().fill_null(0).to_numpy()
        ends = np.cumsum(counts)
        values = column.flatten().to_numpy()
        return pa.array([b"".join(map(token, values[end - count:end].tolist())) if known else None
                         for end, count, known in zip(ends, counts, column.is_valid().to_pylist())], pa.binary())

    return decode(ids)
