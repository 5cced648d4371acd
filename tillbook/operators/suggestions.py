"""Products that a customer may like, by what is bought together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.retail import basket_pairs
from tillbook.session import ensure_checkpoint_dir
from tillbook.sources.retail import current_orders, in_parts, part_count

# Up to so many products, a table of all pairs (128 MB) is sent to every task.
MOST_PRODUCTS = 4000
SUGGESTION = "customer_id long, rank int, product_id string, score long"


def product_suggestions(shop_orders: DataFrame, order_lines: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """(customer_id, rank, product_id, score): the ``k`` catalog products most often in one order with what a customer has bought.

    The score adds up, over all products that the customer has bought, the orders that hold both.  Products already bought
    and those never bought together with one of them are left out; ties go to the smaller product_id.
    """
    ensure_checkpoint_dir(shop_orders.sparkSession)
    parts = part_count(order_lines)
    versions = in_parts(shop_orders.select("order_id", "customer_id", "updated_at"), parts, "order_id")
    owners = current_orders(versions, ["customer_id"]).where("customer_id IS NOT NULL").select("order_id", "customer_id")
    bought = (in_parts(order_lines.where("product_id IS NOT NULL").select("order_id", "product_id"), parts, "order_id").join(owners, "order_id")
              .select("customer_id", "product_id").distinct())
    pairs = basket_pairs(order_lines).checkpoint()
    paired = pairs.select(F.explode(F.array("product_a", "product_b")).alias("product_id")).distinct()
    if paired.count() <= MOST_PRODUCTS:
        return _scored_by_table(bought, pairs, paired, products, k)
    return _scored_by_join(bought, pairs, products, k)


def _scored_by_table(bought: DataFrame, pairs: DataFrame, paired: DataFrame, products: DataFrame, k: int) -> DataFrame:
    """Add up rows of the table of pairs for each customer."""
    ids = sorted(row[0] for row in paired.collect())
    catalog = {row[0] for row in paired.join(products, "product_id", "left_semi").collect()}
    counts = pairs.toArrow()
    first, second = (pc.index_in(counts[name], value_set=pa.array(ids, pa.string())).to_numpy() for name in ("product_a", "product_b"))
    table = np.zeros((len(ids), len(ids)), dtype=np.int64)
    table[first, second] = table[second, first] = counts["n_orders"].to_numpy()
    table[:, [name not in catalog for name in ids]] = 0
    shared = bought.sparkSession.sparkContext.broadcast((ids, table))

    def suggest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, table = shared.value
        place = {name: at for at, name in enumerate(ids)}
        for batch in batches:
            rows = []
            for customer, names in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                had = [place[name] for name in names if name in place]
                scores = table[had].sum(axis=0)
                scores[had] = 0
                # Ties go to the smaller id, which stands first.
                best = [at for at in np.argsort(-scores, kind="stable")[:k].tolist() if scores[at]]
                rows += [(customer, rank, ids[at], int(scores[at])) for rank, at in enumerate(best, 1)]
            kinds = (pa.int64(), pa.int32(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([row[c] for row in rows], kind) for c, kind in enumerate(kinds)],
                                             names=["customer_id", "rank", "product_id", "score"])

    return bought.groupBy("customer_id").agg(F.collect_set("product_id")).mapInArrow(suggest, SUGGESTION)


def _scored_by_join(bought: DataFrame, pairs: DataFrame, products: DataFrame, k: int) -> DataFrame:
    """Join each customer's products with their pairs, for catalogs of any size."""
    both = pairs.unionAll(pairs.select("product_b", "product_a", "n_orders")).toDF("with", "product_id", "n")
    both = both.join(products.select("product_id"), "product_id", "left_semi")
    scores = (bought.withColumnRenamed("product_id", "with").join(both, "with").groupBy("customer_id", "product_id").agg(F.sum("n").alias("score"))
              .join(bought, ["customer_id", "product_id"], "left_anti"))
    order = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("customer_id", "rank", "product_id", "score")
