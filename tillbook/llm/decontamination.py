"""Benchmark passages in training documents, found by spaced seeds.

A seed is a fixed mask over up to 13 words that ignores some of them, so a passage is found even
where words were replaced.  Seed hashes of the benchmark and of the documents are joined, and
around each hit the benchmark item is laid over the document: the overlap is the longest
stretch in which at least four of five words agree.

A bit filter of fixed size, sent to all tasks, holds the benchmark's seeds.  Documents
drop the seeds that it lacks before the join, which decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.words import SPACES_AND_MARKS, run_hashes, word_hashes
from tillbook.session import ensure_checkpoint_dir

# Wherever up to one in five of 13 to 25 words are replaced, one of these still fits.  A longer stretch holds such a one.
MASKS = ("1111011", "110100010011", "1001010010011", "111111")
SEEDS = [[at for at, bit in enumerate(mask) if bit == "1"] for mask in MASKS]
FILTER_BITS = 27
# Words kept on both sides of a hit; hits nearer than that share their surroundings.
REACH = 64
# Each replaced word takes away what this many equal words give: a balance of 0 means that four of five agree.
MISMATCH = 4


def _words(text: str | None) -> np.ndarray:
    """Words without regard to case, white space and ASCII punctuation."""
    return word_hashes((text or "").lower().encode(), SPACES_AND_MARKS)


def _seeds(words: np.ndarray) -> list[np.ndarray]:
    return [run_hashes(words, offsets) ^ np.uint64(k) for k, offsets in enumerate(SEEDS)]


def _bits(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return hashes >> np.uint64(64 - FILTER_BITS), hashes & np.uint64((1 << FILTER_BITS) - 1)


def _longs(rows: list[np.ndarray]) -> pa.ListArray:
    values = np.concatenate(rows or [np.zeros(0, dtype=np.uint64)]).astype(np.uint64).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()), pa.array(values, pa.int64()))


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [_words(text.as_py()) for text in batch.column(1)]
        seeds = [np.concatenate(_seeds(w)) for w in words]
        places = [np.concatenate([np.arange(len(s)) for s in _seeds(w)]).astype(np.uint64) for w in words]
        yield pa.RecordBatch.from_arrays([batch.column(0), _longs(words), _longs(seeds), _longs(places)],
                                         names=["item_id", "item_words", "seeds", "places"])


def _filter_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = np.concatenate(_bits(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)))
        yield pa.RecordBatch.from_arrays([pa.array((bits >> np.uint64(6)).astype(np.int64)),
                                          pa.array((np.uint64(1) << (bits & np.uint64(63))).view(np.int64))], names=["slot", "bits"])


def _surroundings(shared):
    """Stretches of documents with seeds that the benchmark may have, and these seeds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = shared.value
        has = lambda bits: (bitmap[bits >> np.uint64(6)] >> (bits & np.uint64(63))) & np.uint64(1) == 1
        for batch in batches:
            ids, starts, words, seeds, places = [], [], [], [], []
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = _words(text.as_py())
                at, hits = [], []
                for hashes in _seeds(own):
                    one, other = _bits(hashes)
                    maybe = np.flatnonzero(has(one))
                    maybe = maybe[has(other[maybe])]
                    at.append(maybe)
                    hits.append(hashes[maybe])
                at, hits = np.concatenate(at), np.concatenate(hits)
                if not len(at):
                    continue
                order = np.argsort(at, kind="stable")
                at, hits = at[order], hits[order]
                for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(at) > REACH) + 1):
                    first = max(0, int(at[part[0]]) - REACH)
                    ids.append(name)
                    starts.append(first)
                    words.append(own[first:int(at[part[-1]]) + max(map(len, MASKS)) + REACH])
                    seeds.append(hits[part])
                    places.append((at[part] - first).astype(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.column(0).type), pa.array(starts, pa.int64()), _longs(words), _longs(seeds), _longs(places)],
                                             names=["id", "start", "words", "seeds", "places"])

    return run


def _longest_stretch(same: np.ndarray, least_words: int, whole: bool) -> tuple[int, int, int]:
    """Start, end and number of equal words of the longest stretch between equal words in which four of five agree.

    If it is too short, a ``whole`` item may still count with replaced words at its ends.
    """
    if not same.any():
        return 0, 0, 0
    total = np.concatenate([[0], np.cumsum(np.where(same, 1, -MISMATCH))])
    lowest = np.minimum.accumulate(np.where(same, total[:-1], len(same) + 1))
    ends = np.flatnonzero(same) + 1
    starts = np.searchsorted(-lowest, -total[ends])
    longest = int((ends - starts).argmax())
    start, end = int(starts[longest]), int(ends[longest])
    if end - start < least_words and whole and total[-1] >= 0:
        start, end = 0, len(same)
    return start, end, int(same[start:end].sum())


def _overlaps(least_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, starts, lengths, equal = [], [], [], []
            for row, (start, words, item, shift) in enumerate(zip(*(batch.column(k) for k in (2, 3, 4, 5)))):
                words, item, shift = words.values.to_numpy(), item.values.to_numpy(), shift.as_py()
                low, high = max(0, -shift), min(len(item), len(words) - shift)
                begin, end, same = _longest_stretch(item[low:high] == words[low + shift:high + shift], least_words, high - low == len(item))
                if end - begin >= least_words:
                    keep.append(row)
                    starts.append(start.as_py() + low + shift + begin)
                    lengths.append(end - begin)
                    equal.append(same)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(keep, pa.int32())), batch.column(1).take(pa.array(keep, pa.int32())),
                                              *(pa.array(x, pa.int64()) for x in (starts, lengths, equal))], names=["id", "item_id", "start", "n_words", "n_equal"])

    return run


def benchmark_overlaps(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text", *, least_words: int = 13) -> DataFrame:
    """(id, item_id, start, n_words, n_equal): the longest overlap of each document and item that have one.

    ``start`` counts the document's words before the overlap, ``n_words`` is its length and
    ``n_equal`` the number of equal words in it.  An overlap has ``least_words`` words or more;
    shorter items, null and empty texts have none.  Rows without an id are left out.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    items = (items.where(F.col(item_id_col).isNotNull()).select(F.col(item_id_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text"))
             .mapInArrow(_item_words, "item_id long, item_words array<long>, seeds array<long>, places array<long>").checkpoint())
    bitmap = np.zeros(1 << (FILTER_BITS - 6), dtype=np.int64)
    slots = (items.select(F.explode("seeds").alias("seed")).distinct().mapInArrow(_filter_words, "slot long, bits long")
             .groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow())
    bitmap[slots["slot"].to_numpy()] = slots["bits"].to_numpy()
    shared = spark.sparkContext.broadcast(bitmap.view(np.uint64))
    near = (docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(_surroundings(shared), "id long, start long, words array<long>, seeds array<long>, places array<long>")
            .withColumn("place", F.xxhash64("id", "start", "words")).dropDuplicates(["place"]).checkpoint())
    pairs = lambda table, *keys: table.select(*keys, F.explode(F.arrays_zip("seeds", "places")).alias("s"))
    test = pairs(items, "item_id").select("item_id", F.col("s.seeds").alias("seed"), F.col("s.places").alias("item_at"))
    hits = pairs(near, "place").select("place", F.col("s.seeds").alias("seed"), F.col("s.places").alias("at"))
    laid = hits.join(test, "seed").select("place", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    found = (laid.join(near.select("place", "id", "start", "words"), "place").join(items.select("item_id", "item_words"), "item_id")
             .select("id", "item_id", "start", "words", "item_words", "shift")
             .mapInArrow(_overlaps(least_words), "id long, item_id long, start long, n_words long, n_equal long"))
    longest = found.groupBy("id", "item_id").agg(F.max(F.struct("n_words", "n_equal", (-F.col("start")).alias("before"))).alias("best"))
    return longest.select("id", "item_id", (-F.col("best.before")).alias("start"), "best.n_words", "best.n_equal")
