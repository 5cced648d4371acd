"""Approximate nearest neighbours over balanced posting lists.

A bounded sample gives the centroids.  Every vector goes to the list of its nearest
centroid, and also to those that are nearly as near, so vectors on a border are found
from both sides.  A query reads the lists whose centroids are not much further off than its nearest one, and
vectors in them are compared exactly.  Both kinds of lists are found by walking a neighbour graph of the centroids in
memory.  How much further a query must look depends on the table's size and clusters, so it is measured: some queries are
first compared with all vectors.  Long lists are split into blocks for several tasks.

Equal vectors are indexed once, with the smallest ids that a result can hold, so a
vector that fills a third of the table makes no long list.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.session import ensure_checkpoint_dir

LIST_SIZE, MOST_LISTS, BLOCK = 256, 16_384, 2048
# Links of a centroid in the graph, and the centroids that a walk for a stored vector holds at once.
GRAPH_LINKS, BEAM = 24, 96
# How far, against the nearest centroid, a vector's lists may be, and how many there may be.
STORE_RATIO, STORE_LISTS = 1.08, 4
# The queries that tell how far one must look.
PROBES = 256
# Similarities that fitting holds at once.
COMPARED = 1 << 22


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


@dataclass
class Centroids:
    """Unit vectors of the lists, each linked with its nearest others."""

    points: np.ndarray
    links: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, rounds: int = 8) -> Centroids:
        """Spherical k-means, in which a centroid of an empty or tiny list moves into the largest one."""
        sample = _unit(sample)
        lists = max(1, min(lists, len(sample)))
        random = np.random.default_rng(11)
        points = sample[random.choice(len(sample), lists, replace=False)]
        # So many rows are compared with all centroids at once that this takes at most 32 MB.
        step = max(1, min(1024, COMPARED // lists))
        for _ in range(rounds):
            nearest = np.concatenate([(sample[at:at + step] @ points.T).argmax(axis=1) for at in range(0, len(sample), step)])
            sums = np.zeros_like(points)
            np.add.at(sums, nearest, sample)
            sizes = np.bincount(nearest, minlength=lists)
            for small in np.flatnonzero(sizes * 8 < sizes.mean()):
                large = int(sizes.argmax())
                sums[small] = sample[random.choice(np.flatnonzero(nearest == large))]
                sizes[small] = sizes[large] = sizes[large] // 2
            points = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
        most = min(GRAPH_LINKS, lists - 1)
        near = np.empty((lists, most + 1), dtype=np.int64)
        step = min(512, step)
        for at in range(0, lists, step):
            # Copied into place, since a slice would keep the order of all centroids in memory.
            near[at:at + step] = np.argsort(-(points[at:at + step] @ points.T), axis=1)[:, :most + 1]
        # A few random links keep the graph connected.
        return cls(points, np.hstack([near, random.integers(0, lists, (lists, 4))]))

    def search(self, rows: np.ndarray, width: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
        """About ``width`` nearest centroids of each row, nearest first, and their distances, by walking the graph."""
        width = min(width, len(self.points))
        spread = max(8, width // 4)
        beam = np.tile(np.linspace(0, len(self.points) - 1, width).astype(np.int64), (len(rows), 1))
        best = np.einsum("nd,nkd->nk", rows, self.points[beam])
        beam = np.take_along_axis(beam, np.argsort(-best, axis=1), axis=1)
        while True:
            seen = np.sort(np.hstack([beam, self.links[beam[:, :spread]].reshape(len(rows), -1)]), axis=1)
            near = np.einsum("nd,nkd->nk", rows, self.points[seen])
            near[:, 1:][seen[:, 1:] == seen[:, :-1]] = -2
            order = np.argsort(-near, axis=1, kind="stable")[:, :width]
            beam, values = np.take_along_axis(seen, order, axis=1), np.take_along_axis(near, order, axis=1)
            if values.sum() <= best.sum() + 1e-9:
                return beam, np.sqrt(np.maximum(0, 2 - 2 * values))
            best = values


@dataclass
class Reach:
    """How far a query looks: lists up to ``ratio`` times as far as the nearest one, of about ``width`` that it finds.

    A query may lie on a centroid, so the nearest one counts as at least ``usual`` away.
    """

    ratio: float
    usual: float
    width: int

    def within(self, far: np.ndarray) -> np.ndarray:
        return far <= self.ratio * np.maximum(far.min(axis=1, keepdims=True), self.usual) + 1e-9


def _stored_in(shared):
    """(list, node, vector) for each list that a vector is stored in."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                lists, far = shared.value.search(_unit(_matrix(part.column(1))))
                row, column = np.nonzero((far <= far[:, :1] * STORE_RATIO + 1e-12)[:, :STORE_LISTS])
                yield pa.RecordBatch.from_arrays([pa.array(lists[row, column], pa.int64()), *part.take(pa.array(row)).columns], names=["list", "node", "vector"])

    return run


def _searched_in(shared, reach: Reach):
    """(list, node, vector) for each list that a query reads."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                part = batch.slice(at, 128)
                lists, far = shared.value.search(_unit(_matrix(part.column(1))), reach.width)
                row, column = np.nonzero(reach.within(far))
                yield pa.RecordBatch.from_arrays([pa.array(lists[row, column], pa.int64()), *part.take(pa.array(row)).columns], names=["list", "node", "vector"])

    return run


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _nearest_in_block(most: int):
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and vectors.num_rows:
            rows, nodes = _matrix(vectors["vector"].combine_chunks()), vectors["node"].to_numpy()
            units = _unit(rows)
            norms = np.sqrt((rows * rows).sum(axis=1))
            for at in range(0, queries.num_rows, 256):
                part = queries.slice(at, 256)
                near = _unit(_matrix(part["vector"].combine_chunks())) @ units.T
                top = np.argpartition(-near, min(2 * most, len(rows)) - 1, axis=1)[:, :2 * most]
                for name, query, chosen in zip(part["node"].to_pylist(), _matrix(part["vector"].combine_chunks()), top):
                    # The exact score, summed alike wherever a vector stands.
                    scores = (rows[chosen] * query).sum(axis=1) / (norms[chosen] * np.sqrt((query * query).sum()))
                    order = np.lexsort([nodes[chosen], -scores])[:most]
                    found += zip([name] * len(order), nodes[chosen][order].tolist(), scores[order].tolist())
        return pa.table({name: pa.array([f[k] for f in found], kind) for k, (name, kind) in
                         enumerate((("query", pa.int64()), ("node", pa.int64()), ("score", pa.float64())))})

    return run


def _measured_reach(points: DataFrame, stored: DataFrame, asking: DataFrame, centroids: Centroids, neighbours: int, recall: float) -> Reach:
    """How far queries must look to find the share ``recall`` of their true neighbours, measured on some of them."""
    probes = asking.select("node", "vector").dropDuplicates(["node"]).orderBy(F.xxhash64("node")).limit(PROBES).toArrow()
    compare = _nearest_in_block(neighbours + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from compare(probes, pa.Table.from_batches([batch])).to_batches()

    by_query = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    true = (points.mapInArrow(run, "query long, node long, score double").where("query != node")
            .withColumn("n", F.row_number().over(by_query)).where(F.col("n") <= neighbours))
    held = true.join(stored.select("node", "list"), "node").groupBy("query", "node").agg(F.collect_list("list").alias("lists")).toArrow()
    if not held.num_rows:
        return Reach(1.0, 0.0, BEAM)
    far = np.sqrt(np.maximum(0, 2 - 2 * _unit(_matrix(probes["vector"].combine_chunks())) @ centroids.points.T))
    usual = float(np.median(far.min(axis=1)))
    nearest = np.maximum(far.min(axis=1), usual)
    row = dict(zip(probes["node"].to_pylist(), range(len(far))))
    needed = [far[row[query], lists].min() / max(nearest[row[query]], 1e-12) for query, lists in zip(held["query"].to_pylist(), held["lists"].to_pylist())]
    reach = Reach(float(np.quantile(needed, recall, method="higher")), usual, BEAM)
    return Reach(reach.ratio, usual, max(BEAM, int(reach.within(far).sum(axis=1).max())))


def nearest_neighbours(vectors: DataFrame, is_query: str, id_col: str = "vec_id", vector_col: str = "embedding", *,
                       neighbours: int = 5, sample_rows: int = 40_000, recall: float = 0.99) -> DataFrame:
    """(query_id, rank, ``id_col``, score): the nearest other rows of each row for which ``is_query`` holds.

    Nearness is the cosine in double precision, ties go to the smaller id.  All rows are
    indexed; centroids are fitted on about ``sample_rows`` different vectors.  About the share ``recall`` of the
    true neighbours is found, whatever the table's size.  Vectors that are null or zero, or
    hold a null or non-finite number, take no part, nor do those of another length than most have.  A query has
    fewer results if there are fewer candidates; rows that repeat an id count once.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    vector = F.col(vector_col).cast("array<double>")
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.where(F.col(id_col).isNotNull() & F.coalesce(fine, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.expr(is_query).alias("asks"))
    size = rows.select(F.mode(F.size("vector"), True)).first()[0]
    rows = rows.where(F.size("vector") == size).dropDuplicates(["id"]).checkpoint()
    # A result needs no more than the smallest ids of equal vectors, one more for the query itself.
    same = Window.partitionBy("vector").orderBy("id")
    first = (rows.select("id", "vector", F.row_number().over(same).alias("n")).where(F.col("n") <= neighbours + 1)
             .withColumn("node", F.min("id").over(Window.partitionBy("vector"))).checkpoint())
    points = first.where("n = 1").select("node", "vector")
    count = points.count()
    if not count:
        return spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    share = min(1.0, sample_rows / count)
    sample = points.where(F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < F.lit(int(share * 1_000_000))).select("vector").toArrow()
    matrix = _matrix(sample["vector"].combine_chunks()) if sample.num_rows else _matrix(points.select("vector").limit(1).toArrow()["vector"].combine_chunks())
    centroids = Centroids.fit(matrix, min(count // LIST_SIZE + 1, MOST_LISTS))
    shared = spark.sparkContext.broadcast(centroids)

    kind = f"list long, node long, vector {dict(points.dtypes)['vector']}"
    asking = rows.where("asks").select("id", "vector").join(points, "vector").select("id", "node", "vector").checkpoint()
    stored = points.mapInArrow(_stored_in(shared), kind).checkpoint()
    reach = _measured_reach(points, stored, asking, centroids, neighbours, recall)
    asked = asking.select("node", "vector").dropDuplicates(["node"]).mapInArrow(_searched_in(shared, reach), kind)
    blocks = stored.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    stored = stored.join(blocks, "list").select("list", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"), "node", "vector")
    asked = asked.join(blocks, "list").select("list", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "node", "vector")
    found = (asked.groupBy("list", "block").cogroup(stored.groupBy("list", "block"))
             .applyInArrow(_nearest_in_block(neighbours + 1), "query long, node long, score double").distinct())
    by_query = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    found = found.withColumn("n", F.row_number().over(by_query)).where(F.col("n") <= neighbours + 1).select("query", "node", "score")
    results = (asking.select(F.col("id").alias("query_id"), F.col("node").alias("query")).join(found, "query")
               .join(first.select("node", F.col("id").alias(id_col)), "node").where(F.col("query_id") != F.col(id_col)))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), id_col))
    return results.select("query_id", rank.alias("rank"), id_col, "score").where(F.col("rank") <= neighbours)
