"""Bounded-memory estimates: distinct buyers, quantiles and heavy-hitter products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start
from tillbook.sources.retail import current_orders, distinct_lines


def approx_monthly_buyers(shop_orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Orders (exact) and distinct buying customers (HyperLogLog++) per month."""
    return (current_orders(shop_orders, ["customer_id", "order_date"])
            .groupBy(month_start("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.approx_count_distinct("customer_id", rsd).alias("buyers")))


def approx_order_value_quantiles(shop_orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of stored order totals per month."""
    cur = (current_orders(shop_orders, ["order_date", "total_amount"])
           .filter(F.col("total_amount").isNotNull()))
    return (cur.groupBy(month_start("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("total_amount", [0.5, 0.9], accuracy).alias("_p"))
            .select("month", "n", F.col("_p")[0].cast("decimal(12,2)").alias("p50"),
                    F.col("_p")[1].cast("decimal(12,2)").alias("p90")))


def heavy_hitter_products(order_lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all units sold, with their exact units.

    Each task sums the units of its own lines first, and sums that exceed its
    memory spill to disk, so memory stays bounded whatever the number of products.
    """
    per_product = (distinct_lines(order_lines)
                   .filter(F.col("product_id").isNotNull() & (F.col("quantity") > 0))
                   .groupBy("product_id").agg(F.sum("quantity").alias("est_units")))
    total = per_product.agg(F.sum("est_units").alias("total"))
    # One row, so this join adds a constant.
    return (per_product.join(F.broadcast(total), F.col("est_units") >= F.col("total") * share)
            .select("product_id", "est_units"))
