"""Near-duplicate documents by MinHash with tensored tables.

Each document is a set of word shingles.  Ordinary banding with L tables of k
minimum hashes needs L*k of them.  Here two collections of ``halves`` short
keys each are computed, and every pair of one key from either collection forms
the key of a table: ``halves**2`` tables for the price of ``2*halves`` keys.
Two documents of similarity s meet in a table with probability
``(1 - (1 - s**rows)**halves)**2``; the defaults give 0.9994 at s = 0.8.

Equal sets are merged first.  The documents that meet in a table are compared on
their full shingle sets, and never as all pairs of a bucket: each member is compared
with the bucket's centre, the one that meets most others.  A centre and all that
met it form a cell.  Members that are not linked to the centre are then compared
with their whole cell, block by block.  So no link between documents that
share a table is missed, and a bucket of thousands of copies costs one comparison each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.components import connected
from tillbook.llm.words import mix, shingle_set, word_hashes
from tillbook.session import ensure_checkpoint_dir

SET_SCHEMA = "id long, n_shingles long, print_a long, print_b long, left_keys array<long>, right_keys array<long>"
BLOCK = 1 << 14
# Sets of a cell that are compared at once in one task.
CELL_BLOCK = 256


def _document_set(text: str | None, size: int) -> np.ndarray:
    return shingle_set(word_hashes((text or "").encode().lower()), size)


def _signatures(size: int, halves: int, rows: int):
    factors = np.random.default_rng(7).integers(1, 2**63, 2 * halves * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, prints, keys = [], [], []
            for text in batch.column(1):
                shingles = _document_set(text.as_py(), size)
                lowest = np.full(len(factors), 2**64 - 1, dtype=np.uint64)
                for at in range(0, len(shingles), BLOCK):
                    lowest = np.minimum(lowest, (shingles[at:at + BLOCK, None] * factors).min(axis=0))
                counts.append(len(shingles))
                prints.append((mix(shingles).sum(dtype=np.uint64), mix(shingles ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64)))
                keys.append(mix(lowest.reshape(2 * halves, rows) * factors[:rows]).sum(axis=1, dtype=np.uint64))
            both = np.array(keys, dtype=np.uint64).reshape(-1, 2, halves).view(np.int64)
            sums = np.array(prints, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            offsets = pa.array(np.arange(len(counts) + 1) * halves, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(sums[:, 0]), pa.array(sums[:, 1]),
                 *(pa.ListArray.from_arrays(offsets, pa.array(both[:, side].ravel())) for side in (0, 1))],
                names=["id", "n_shingles", "print_a", "print_b", "left_keys", "right_keys"])

    return run


def _shingles(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [_document_set(text.as_py(), size).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["node", "shingles"])

    return run


def _linked(similarity_percent: int):
    """Whether the two sets of a row reach the similarity, counted on the whole sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = [bool(_similar_sets(one, [other], similarity_percent)[0]) for one, other in
                      zip(_arrays(batch.column(2)), _arrays(batch.column(3)))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(linked, pa.bool_())],
                                             names=["centre", "node", "linked"])

    return run


def _arrays(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in column]


def _similar_sets(one: np.ndarray, others: list[np.ndarray], similarity_percent: int) -> np.ndarray:
    """For each of ``others`` (none empty), whether it reaches the similarity to ``one``."""
    joined = np.concatenate(others)
    found = one[np.minimum(np.searchsorted(one, joined), len(one) - 1)] == joined
    sizes = np.array([len(x) for x in others])
    shared = np.add.reduceat(found, np.cumsum(sizes) - sizes, dtype=np.int64)
    return 100 * shared >= similarity_percent * (len(one) + sizes - shared)


def _block_links(similarity_percent: int):
    """Links between the unlinked members and the members in one pair of blocks of a cell."""
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        src, dst = [], []
        if left.num_rows and right.num_rows:
            nodes, sets = right["node"].to_numpy(), _arrays(right["shingles"])
            for node, one in zip(left["node"].to_pylist(), _arrays(left["shingles"])):
                hits = nodes[_similar_sets(one, sets, similarity_percent)]
                hits = hits[hits != node]
                src.append(np.full(len(hits), node, dtype=np.int64))
                dst.append(hits)
        join = lambda parts: pa.array(np.concatenate(parts) if parts else np.zeros(0, dtype=np.int64), pa.int64())
        return pa.table({"src": join(src), "dst": join(dst)})

    return run


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                           shingle_words: int = 5, similarity_percent: int = 80,
                           halves: int = 8, rows: int = 2) -> DataFrame:
    """One row per document: ``id``, ``n_shingles``, ``component_id`` and ``kept``.

    Words are what ASCII white space separates, A-Z in lower case.  A document's
    set holds its distinct runs of ``shingle_words`` words; a shorter document is one
    run.  Documents are linked when ``100 * intersection >= similarity_percent *
    union``; ``component_id`` is the smallest id reachable over links and ``kept``
    marks the document that has it.

    Null and empty texts, and texts of white space, have no shingles and stand
    alone.  Repeated ids keep a row each.  A null id keeps its row, stands alone
    and has a null component and ``kept`` true.  Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    marked = texts.mapInArrow(_signatures(shingle_words, halves, rows), SET_SCHEMA).checkpoint()
    linkable = marked.where("n_shingles > 0 and id is not null")
    classes = linkable.groupBy("print_a", "print_b").agg(F.min("id").alias("node"))
    met = _cells(marked, classes).checkpoint()
    shared = met.select("node").unionAll(met.select("centre")).distinct()
    sets = (texts.join(shared, texts["id"] == shared["node"], "left_semi")
            .mapInArrow(_shingles(shingle_words), "node long, shingles binary")
            .dropDuplicates(["node"]).checkpoint())
    stars = (met.join(sets.withColumnRenamed("shingles", "one"), "node")
             .join(sets.select(F.col("node").alias("centre"), F.col("shingles").alias("other")), "centre")
             .select("centre", "node", "one", "other")
             .mapInArrow(_linked(similarity_percent), "centre long, node long, linked boolean").checkpoint())
    links = (stars.where("linked").select(F.col("node").alias("src"), F.col("centre").alias("dst"))
             .unionAll(_links_in_cells(stars, sets, similarity_percent)))
    roots = connected(links)
    named = (classes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    lowest = named.groupBy("root").agg(F.min("node").alias("component_id"))
    labels = named.join(lowest, "root").select("print_a", "print_b", "component_id")
    joined = (linkable.select("id", "n_shingles", "print_a", "print_b").join(labels, ["print_a", "print_b"])
              .select("id", "n_shingles", "component_id"))
    alone = marked.where("n_shingles = 0 or id is null").select("id", "n_shingles", F.col("id").alias("component_id"))
    return joined.unionAll(alone).withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))


def _cells(marked: DataFrame, classes: DataFrame) -> DataFrame:
    """(centre, node) for each node that shares a table key with the centre of its bucket.

    A node's weight is the number of members that it meets over all tables.  In a
    group of edited copies it is greatest for those nearest to the original,
    and as it is the same in all tables, a group has few centres.
    """
    nodes = marked.join(classes.select("node"), marked["id"] == classes["node"]).select("node", "left_keys", "right_keys")
    table_keys = F.flatten(F.transform("left_keys", lambda a, i: F.transform("right_keys", lambda b, j: F.xxhash64(i, j, a, b))))
    keys = nodes.select("node", F.explode(table_keys).alias("key"))
    # A node has each key once, so a key that occurs twice has two nodes.
    shared = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = keys.join(shared, "key").checkpoint()
    weights = members.groupBy("node").agg(F.sum("size").alias("weight"))
    weighed = members.select("key", "node").join(weights, "node")
    centres = weighed.groupBy("key").agg(F.max(F.struct("weight", "node")).alias("top"))
    return (members.join(centres, "key").select(F.col("top.node").alias("centre"), "node")
            .where("centre != node").distinct())


def _links_in_cells(stars: DataFrame, sets: DataFrame, similarity_percent: int) -> DataFrame:
    """Links of the members that are not linked to their centre, to any member of the cell."""
    blocks = lambda count: F.ceil(count / CELL_BLOCK).cast("int")
    cells = (stars.groupBy("centre").agg(F.count("*").alias("n"), F.count_if(~F.col("linked")).alias("open"))
             .where("n > 1 and open > 0").select("centre", blocks(F.col("n")).alias("parts"), blocks(F.col("open")).alias("open_parts")))
    members = stars.join(cells, "centre").join(sets, "node")
    block = lambda count: F.pmod(F.xxhash64("node"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    left = members.where("not linked").select("centre", "node", "shingles", block("open_parts").alias("i"), every("parts").alias("j"))
    right = members.select("centre", "node", "shingles", every("open_parts").alias("i"), block("parts").alias("j"))
    right = right.toDF(*right.columns)  # columns of its own, as both sides come from one table
    return (left.groupBy("centre", "i", "j").cogroup(right.groupBy("centre", "i", "j"))
            .applyInArrow(_block_links(similarity_percent), "src long, dst long"))
