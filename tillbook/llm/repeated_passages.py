"""Passages that several documents share, by a sparse suffix array.

Only suffixes that begin at a minimiser are kept: the run of words with the least hash in each
window.  Equal passages have equal minimisers, so every shared passage of
``passage_words`` words holds at least one suffix of each document.  Suffixes whose first words
stand in one document only are dropped.  The rest are sorted, each is compared with its
neighbours, and the match is extended from the minimiser to the right and to the left.
Matches of neighbouring minimisers overlap and are merged, whatever the passage's length.

Where many documents share the first words, a partner may stand further off than the neighbours that are
compared.  Suffixes that may share further words with such a partner are therefore looked up exactly: each
passage around their minimiser is hashed and counted over all documents that have the minimiser.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.words import run_hashes, word_hashes
from tillbook.session import ensure_checkpoint_dir

GRAM_WORDS = 16
# Suffixes of other documents on either side that each suffix is compared with.
NEIGHBOURS = 4
# A suffix with the words known to be shared before and after its minimiser, and the smallest id found to share them.
# ``reach``: it may share other passages, with up to so many words from the minimiser on.  ``border``: one at the end of a partition.
SUFFIX = "id long, at long, right binary, left binary"
COMPARED = f"{SUFFIX}, before int, after int, other_id long, reach int, border boolean"
COMPARED_TYPES = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.bool_()]
_PLACE_BITS = np.uint64((1 << 28) - 1)


def minimisers(grams: np.ndarray, window: int) -> np.ndarray:
    """The places of the least gram (the first of equals) of each ``window`` neighbouring grams."""
    count = len(grams) - window + 1
    if count <= 0:
        return np.zeros(0, dtype=np.int64)
    packed = (grams & ~_PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
    blocks = np.concatenate([packed, np.full(-len(packed) % window, 2**64 - 1, dtype=np.uint64)]).reshape(-1, window)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:count], ahead[window - 1:window - 1 + count])
    return np.unique(least & _PLACE_BITS).astype(np.int64)


def _marked(text: str | None, passage_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = word_hashes((text or "").encode().lower())
    grams = run_hashes(words, list(range(GRAM_WORDS)))
    return words, grams, minimisers(grams, passage_words - GRAM_WORDS + 1)


def _grams(passage_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                _, grams, places = _marked(text.as_py(), passage_words)
                found.append(np.unique(grams[places]))
                ids.append(np.full(len(found[-1]), name, dtype=np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(ids))], names=["gram", "id"])

    return run


def _suffixes(passage_words: int):
    """The words from each shared minimiser on and those before it, nearest first, as 16-bit hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: dict[tuple[int, bytes, bytes], list[int]] = {}
            for name, text, shared in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                words, grams, places = _marked(text.as_py(), passage_words)
                short = (words >> np.uint64(48)).astype(">u2")
                for at in places[np.isin(grams[places], shared.values.to_numpy().view(np.uint64))].tolist():
                    right = short[at:at + passage_words].tobytes()
                    left = short[max(0, at - passage_words + GRAM_WORDS):at][::-1].tobytes()
                    rows.setdefault((name, right, left), []).append(at)
            flat = [(name, at, right, left) for (name, right, left), places in rows.items() for at in places]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in flat], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.binary(), pa.binary()))],
                                             names=["id", "at", "right", "left"])

    return run


def _common(one: bytes, other: bytes) -> int:
    """How many 16-bit words two beginnings share."""
    size = min(len(one), len(other))
    if one[:size] == other[:size]:
        return size // 2
    low, high = 0, size // 2
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if one[:2 * middle] == other[:2 * middle] else (low, middle)
    return low


@dataclass(slots=True)
class _Suffix:
    """A sorted suffix, the extent of its passages around the minimiser, and what suffixes not compared with it may share.

    No such suffix before it shares more than ``earlier`` words from the minimiser on, and none after it more than ``later``.
    """

    id: int
    at: int
    right: bytes
    left: bytes
    earlier: int
    later: int
    before: int = 0
    after: int = 0
    partner: int | None = None
    # It took the place of a suffix of the same document, which later ones aren't compared with.
    hides: bool = False

    def add(self, before: int, after: int, partner: int) -> None:
        self.before, self.after = max(self.before, before), max(self.after, after)
        self.partner = partner if self.partner is None else min(self.partner, partner)


    def row(self, passage_words: int, border: bool = False) -> tuple:
        reach = max(self.earlier, self.later)
        if reach <= self.after:
            # Only passages that begin before the stretch would add words.
            reach = min(reach, passage_words - self.before - 1)
        if border or reach + len(self.left) // 2 < passage_words:
            reach = None
        return self.id, self.at, self.right, self.left, self.before, self.after, self.partner, reach, border


def _compared(passage_words: int):
    """Sorted suffixes with the stretch around the minimiser that each shares with its neighbours.

    The first and the last suffixes of the partition, each of another document than the one before it, come a second time as its borders.
    """
    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        names = [field.split()[0] for field in COMPARED.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], kind) for k, kind in enumerate(COMPARED_TYPES)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near: deque[_Suffix] = deque()
        first: list[_Suffix] = []
        last: deque[_Suffix] = deque(maxlen=NEIGHBOURS)
        for batch in batches:
            done = []
            for name, at, right, left in zip(*(column.to_pylist() for column in batch.columns)):
                row = _Suffix(name, at, right, left, 0 if near else passage_words, passage_words)
                for place, other in enumerate(near):
                    # In sorted order, suffixes further off share no more than this.
                    other.later = after = _common(right, other.right)
                    if not place or other.hides:
                        row.earlier = max(row.earlier, after)
                    if other.id != name and after + len(left) // 2 >= passage_words:
                        before = _common(left, other.left)
                        if before + after >= passage_words:
                            row.add(before, after, other.id)
                            other.add(before, after, name)
                if not last or last[-1].id != name:
                    last.append(row)
                    if len(first) < NEIGHBOURS:
                        first.append(row)
                if near and near[-1].id == name:
                    done.append(near.pop())
                    row.hides = True
                near.append(row)
                if len(near) > NEIGHBOURS:
                    done.append(near.popleft())
            yield batch_of([row.row(passage_words) for row in done])
        yield batch_of([row.row(passage_words) for row in near] + [row.row(passage_words, border=True) for row in [*first, *last]])

    return run


def _looked_up(suffixes: DataFrame, passage_words: int) -> DataFrame:
    """Passages of exactly ``passage_words`` words around a minimiser that two documents have and that add to what is known of one.

    Where a suffix may share more, all suffixes with its first words count as its counterparts.  Passages with more words from
    the minimiser on than any of them may share are known already or stand in one document only.  Only those that reach
    beyond the known stretch of their own suffix are sent to be answered.
    """
    before, size = F.col("before_at"), F.lit(2 * passage_words)
    suffixes = suffixes.withColumn("gram", F.substring("right", 1, 2 * GRAM_WORDS))
    grams = suffixes.where("reach IS NOT NULL").groupBy("gram").agg(F.max("reach").alias("most_after"))
    least, most = (F.lit(passage_words) - F.col("most_after")).cast("int"), (F.length("left") / 2).cast("int")
    beyond = F.col("other_id").isNull() | (before > F.col("before")) | (passage_words - before > F.col("after"))
    around = (suffixes.join(grams, "gram").where(least <= most).withColumn("before_at", F.explode(F.sequence(least, most)))
              .where(F.length("right") >= size - 2 * before)
              .select("id", (F.col("at") - before).alias("start"), beyond.alias("beyond"), F.xxhash64(
                  before, F.substring("left", F.lit(1), 2 * before), F.substring("right", F.lit(1), size - 2 * before)).alias("passage")))
    shared = (around.groupBy("passage").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.bool_or("beyond").alias("asked"))
              .where("asked AND low < high").drop("asked"))
    return around.where("beyond").join(shared, "passage").select(
        "id", "start", (F.col("start") + passage_words).alias("stop"), F.when(F.col("low") < F.col("id"), F.col("low")).otherwise(F.col("high")).alias("other_id"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, passage_words: int = 50) -> DataFrame:
    """(id, start, stop, n_words, other_id) for each passage that a document shares with others.

    Places are counted in words, ``stop`` exclusive; words are separated by ASCII white
    space and compared in lower case.  A passage has ``passage_words`` words or more, and
    ``other_id`` is the smallest id found to share a part of it.  Repetitions within one
    document don't count.  Null, empty and shorter texts have no passages; rows
    without an id are left out, and rows that repeat an id count as one document.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    grams = texts.mapInArrow(_grams(passage_words), "gram long, id long").checkpoint()
    shared = grams.groupBy("gram").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("gram")
    wanted = grams.join(shared, "gram").groupBy("id").agg(F.collect_set("gram").alias("grams"))
    order = ["right", "left", "id", "at"]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    suffixes = texts.join(wanted, "id").select("id", "text", "grams").mapInArrow(_suffixes(passage_words), SUFFIX).checkpoint()
    compared = (suffixes.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                .mapInArrow(_compared(passage_words), COMPARED).checkpoint())
    # Neighbours on two sides of a border between partitions meet in a second, small table.
    borders = compared.where("border").select("id", "at", "right", "left").coalesce(1).sortWithinPartitions(*order)
    across = borders.mapInArrow(_compared(passage_words), COMPARED)
    stretch = ["id", (F.col("at") - F.col("before")).alias("start"), (F.col("at") + F.col("after")).alias("stop"), "other_id"]
    inside = compared.where("NOT border")
    found = inside.unionAll(across).where("other_id IS NOT NULL AND NOT border").select(*stretch)
    found = found.unionAll(_looked_up(inside, passage_words))
    return _merged(found)


def _merged(found: DataFrame) -> DataFrame:
    """Join the matches of a document that overlap or touch."""
    by_place = Window.partitionBy("id").orderBy("start", "stop")
    reached = F.max("stop").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("start") <= reached, 0).otherwise(1)
    numbered = found.withColumn("begins", begins).withColumn("passage", F.sum("begins").over(by_place.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy("id", "passage").agg(F.min("start").alias("start"), F.max("stop").alias("stop"), F.min("other_id").alias("other_id"))
            .select("id", "start", "stop", (F.col("stop") - F.col("start")).alias("n_words"), "other_id"))
