"""Spelling variants: words of a corpus that lie one letter apart, and the usual form of each.

Words one letter apart share either their first or their last half, so each word goes to the groups
of its halves.  Groups are packed into buckets of bounded size, and a large group is cut into blocks of which
every two meet.  A bucket is indexed by position: for each position and letter, a bitset tells which
words have that letter there.  All words of the bucket then run over the index at once, 64 words to an
operation.  One set of bits tracks the words that equal the letters read so far; others track those with one
letter replaced, left out or put in, for which the positions are shifted by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.session import ensure_checkpoint_dir

LETTERS = "A-Za-zÀ-ÿ"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Words that are compared with each other at once; a larger group is cut into blocks.
BLOCK = 2048
_NONE = np.uint64(0)


def letter_runs(text: Column, least: int = 1) -> Column:
    """The longest runs of Latin letters in a text with ``least`` letters or more, A to Z in lower case; null for null."""
    runs = F.regexp_extract_all(text, F.lit(f"([{LETTERS}]{{{least},}})"), F.lit(1))
    return F.transform(runs, lambda run: F.translate(run, _UPPER, _UPPER.lower()))


def near_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All ordered pairs (places in ``words``) of words with exactly one letter put in, left out or replaced."""
    lengths = np.array([len(word) for word in words], dtype=np.int64)
    order = np.argsort(-lengths, kind="stable")
    lengths = lengths[order]
    count, longest = len(words), int(lengths[0])
    codes = np.zeros((count, longest), dtype=np.uint32)
    codes[np.arange(longest) < lengths[:, None]] = np.frombuffer("".join(words[k] for k in order).encode("utf-32-le"), dtype=np.uint32)
    letters, codes = np.unique(codes, return_inverse=True)
    codes = codes.reshape(count, longest)
    blanks = int(letters[0] == 0)

    def bits(members: np.ndarray) -> np.ndarray:
        """Rows of truth values as bitsets of 64-bit numbers."""
        packed = np.packbits(members, axis=-1, bitorder="little")
        padded = np.zeros((*packed.shape[:-1], -(-count // 64) * 8), dtype=np.uint8)
        padded[..., :packed.shape[-1]] = packed
        return padded.view("<u8")

    has = bits(codes.T[:, None, :] == np.arange(len(letters))[None, :, None])
    if blanks:
        has[:, 0] = _NONE
    nothing = np.zeros_like(has[0])
    of_length = {size: bits(lengths == size) for size in {*lengths.tolist(), *(lengths - 1).tolist(), *(lengths + 1).tolist()}}

    width = has.shape[-1]
    same = np.repeat(bits(np.ones(count, dtype=bool))[None, :], count, axis=0)
    swapped, shorter, longer = (np.zeros((count, width), dtype=np.uint64) for _ in range(3))
    near = np.zeros((count, width), dtype=np.uint64)
    # Words are sorted by length, so those that still have a letter here come first.
    reading = np.searchsorted(-lengths, -np.arange(longest + 1), side="left")
    for at in range(longest):
        live = reading[at]
        letter = codes[:live, at]
        here = has[at][letter]
        before = (has[at - 1] if at else nothing)[letter]
        behind = (has[at + 1] if at + 1 < longest else nothing)[letter]
        equal = same[:live]
        swapped[:live] = swapped[:live] & here | equal & ~here
        shorter[:live] = shorter[:live] & before | equal
        longer[:live] = (longer[:live] | equal) & behind
        same[:live] = equal & here
        ended = slice(reading[at + 1], live)
        size = at + 1
        if ended.start < ended.stop:
            near[ended] = (swapped[ended] & of_length[size] | shorter[ended] & of_length[size - 1]
                           | (longer[ended] | same[ended]) & of_length[size + 1])
    rows, places = np.nonzero(near)
    found = np.unpackbits(near[rows, places].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    which, bit = np.nonzero(found)
    return order[rows[which]], order[places[which] * 64 + bit]


def _pairs(bucket: pa.Table) -> pa.Table:
    """Near words within a bucket, each with the count of the second."""
    bucket = bucket.select(["word", "n"]).group_by("word").aggregate([("n", "max")])
    left, right = near_words(bucket["word"].to_pylist())
    return pa.table({"word": bucket["word"].take(left), "near": bucket["word"].take(right), "near_n": bucket["n_max"].take(right)})


def _buckets(counts: DataFrame) -> DataFrame:
    """The words (word, n) dealt to buckets in which any two near words meet."""
    size = F.length("word")

    def halves(shorter: Column) -> Column:
        """Groups of words with ``shorter`` letters or one more that begin or end alike."""
        first = F.floor(shorter / 2).cast("int")
        return F.array(F.xxhash64(shorter, F.lit("begin"), F.substring("word", F.lit(1), first)),
                       F.xxhash64(shorter, F.lit("end"), F.right("word", shorter - first)))

    keyed = counts.select("word", "n", F.explode(F.concat(halves(size - 1), halves(size))).alias("key"))
    # A word alone in its group has no near word there.
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1").checkpoint()
    total = sizes.agg(F.sum("size")).first()[0] or 0
    blocks = F.ceil(F.col("size") / BLOCK)
    own = F.pmod(F.xxhash64("word"), blocks)
    meeting = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: F.struct(F.least(own, other), F.greatest(own, other)))
    return keyed.join(sizes, "key").select("word", "n", "key", F.explode(meeting).alias("cell")).select(
        "word", "n", F.pmod(F.xxhash64("key", "cell"), F.lit(total // BLOCK + 1)).alias("bucket"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``form`` from each word ends.  Steps double, so few are needed."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")).checkpoint()
        if roots.where("moved").isEmpty():
            return roots.drop("moved")
        roots = roots.drop("moved")


def spelling_variants(words: DataFrame, min_letters: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Group the words of a corpus by spelling.  ``words`` has one row per occurrence in its column ``word``.

    Returns (word, form, root, n, n_near, form_n) for each word of ``min_letters`` letters that occurs ``min_count``
    times: its near words differ by exactly one letter put in, left out or replaced; its form is the most frequent of them
    (of equals, the first by code points) if that occurs at least ``ratio`` times as often, else null; its root is
    where following forms ends, the word itself without one.  Null words are left out.
    """
    if ratio <= 1:
        raise ValueError("a form must be more frequent than its variants: ratio > 1")
    ensure_checkpoint_dir(words.sparkSession)
    counts = (words.where(F.length("word") >= max(1, min_letters)).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") >= min_count).checkpoint())
    pairs = _buckets(counts).groupBy("bucket").applyInArrow(_pairs, "word string, near string, near_n long")
    # Words may meet in several buckets.
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form")))
    near = pairs.distinct().groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = -F.col("best.rank") >= F.col("n") * ratio
    found = counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.form")).alias("form"), F.when(usual, -F.col("best.rank")).alias("form_n")).checkpoint()
    roots = _last_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
