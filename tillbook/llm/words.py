"""Vectorised hashing of words and word runs, shared by the text operators.

A text is handled as its UTF-8 bytes.  Word hashes are polynomial sums of
random byte values modulo 2^64, so all words of a text are hashed with a few
array operations, whatever their number.  All constants come from fixed seeds:
hashes agree between tasks, machines and runs.
"""

from __future__ import annotations

import numpy as np

_RNG = np.random.default_rng(20240229)
_BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)

# Bytes that separate words: ASCII white space, or white space and punctuation.
SPACES = np.zeros(256, dtype=bool)
SPACES[[32, *range(9, 14)]] = True
SPACES_AND_MARKS = SPACES.copy()
SPACES_AND_MARKS[[b for b in range(128) if not chr(b).isalnum()]] = True

_powers = {_BASE: np.ones(1, dtype=np.uint64), _BASE_INVERSE: np.ones(1, dtype=np.uint64)}


def _power_table(base: int, size: int) -> np.ndarray:
    """base^0 .. base^(size-1) modulo 2^64, doubled in length as longer texts come."""
    table = _powers[base]
    while len(table) < size:
        step = np.uint64(pow(base, len(table), 2**64))
        table = np.concatenate([table, table * step])
    _powers[base] = table
    return table[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def word_hashes(data: bytes, separators: np.ndarray = SPACES) -> np.ndarray:
    """One 64-bit hash for each word of ``data``, in order."""
    codes = np.frombuffer(data, dtype=np.uint8)
    if not len(codes):
        return np.zeros(0, dtype=np.uint64)
    inside = np.concatenate([[False], ~separators[codes], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[codes] * _power_table(_BASE, len(codes)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(codes) + 1)[starts])


def run_hashes(words: np.ndarray, offsets: list[int]) -> np.ndarray:
    """A hash at each position for the words standing at ``offsets`` from it.

    ``range(k)`` gives plain runs of k words; leaving offsets out makes the
    hash blind to the words there.  Positions whose last offset lies past the
    end have no hash.
    """
    count = len(words) - max(offsets)
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for k, offset in enumerate(offsets):
        total += words[offset:offset + count] * _FACTORS[k % 256]
    return mix(total)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; a shorter text is one run."""
    if not len(words):
        return words
    return np.unique(run_hashes(words, list(range(min(size, len(words))))))


def rolling_hashes(data: bytes, window: int) -> np.ndarray:
    """A hash of the ``window`` bytes from each position on."""
    count = len(data) - window
    if count < 0:
        return np.zeros(0, dtype=np.uint64)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[np.frombuffer(data, dtype=np.uint8)] * _power_table(_BASE, len(data)), out=sums[1:])
    hashes = (sums[window:] - sums[:-window]) * _power_table(_BASE_INVERSE, count + 1)
    return (hashes * np.uint64(0xFF51AFD7ED558CCD)) >> np.uint64(40)


class SequenceHasher:
    """Hashes of any stretches of one text, counted in characters."""

    def __init__(self, text: str) -> None:
        codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
        self.sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(mix(codes + np.uint64(1)) * _power_table(_BASE, len(codes)), out=self.sums[1:])

    def hashes(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        scale = _power_table(_BASE_INVERSE, len(self.sums))
        return mix((self.sums[starts + sizes] - self.sums[starts]) * scale[starts])
