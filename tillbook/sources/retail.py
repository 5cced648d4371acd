"""Retail feeds: order lines with repeats removed, current order versions.

``order_lines`` may deliver a line more than once (identical copies share
``order_id, line_no``) and ``shop_orders`` is a change feed holding every
version of an order.  These helpers give the views every retail report starts
from.  Orders are aggregated with map-side combining.  Lines hardly repeat, so of a
large table they are shuffled first and de-duplicated in parts of bounded size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import strip_ws

LINE_COLUMNS = ["order_id", "line_no", "product_id", "quantity", "unit_price"]
ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "payment_status", "total_amount",
                 "updated_at"]


# Tables of fewer lines are aggregated as they are read.
FEW_LINES = 4_000_000
# Lines of a partition, and the most it may hold once there are DIRECT partitions: a shuffle
# into more of them keeps the rows of a task in memory (spark.shuffle.sort.bypassMergeThreshold).
PART_LINES, MOST_LINES, DIRECT = 500_000, 2_000_000, 200
# The most where only repeats are dropped, which takes less memory than to build orders.
MOST_DISTINCT = 8_000_000


def part_count(lines: DataFrame, most: int = MOST_LINES) -> int:
    """Into how many partitions to shuffle lines before they are aggregated; 0 if they are few.

    A file of lines is so well compressed that one read task may get tens of
    millions of them, too many to aggregate in its memory.
    """
    count = lines.count()
    return 0 if count <= FEW_LINES else max(1, min(count // PART_LINES, DIRECT), count // most)


def in_parts(rows: DataFrame, parts: int, *keys: str) -> DataFrame:
    """Rows with equal ``keys`` in one of so many partitions; as they are for 0."""
    return rows.repartition(parts, *keys) if parts else rows


def distinct_lines(order_lines: DataFrame) -> DataFrame:
    """One row per ``(order_id, line_no)``; repeated deliveries are copies.

    Copies agree in every column, so a plain ``distinct`` is the same as
    de-duplicating on the key, and it keeps all columns as grouping keys of a
    hash aggregation (no sort).
    """
    parts = part_count(order_lines, MOST_DISTINCT)
    return in_parts(order_lines.select(*LINE_COLUMNS), parts, "order_id", "line_no").distinct()


def line_amount(quantity="quantity", unit_price="unit_price"):
    """Exact ``quantity x unit_price`` as decimal(18,2)."""
    return (F.col(quantity).cast("decimal(18,0)") * F.col(unit_price)).cast("decimal(18,2)")


def retail_scan(order_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split order lines into (priced lines, quarantine).

    Priced lines carry ``line_amount``; lines lacking a product, quantity or
    price go to the quarantine with the first missing column's name.  Unknown
    products and orders stay: they are reported by the referential checks.
    """
    lines = distinct_lines(order_lines)
    problem = (F.when(F.col("product_id").isNull(), "product_id")
               .when(F.col("quantity").isNull(), "quantity")
               .when(F.col("unit_price").isNull(), "unit_price"))
    tagged = lines.withColumn("_problem", problem)
    clean = (tagged.filter(F.col("_problem").isNull())
             .select(*LINE_COLUMNS, line_amount().alias("line_amount")))
    quarantine = (tagged.filter(F.col("_problem").isNotNull())
                  .select("order_id", "line_no", F.col("_problem").alias("missing_column")))
    return clean, quarantine


def current_orders(shop_orders: DataFrame, columns=None, with_versions: bool = False) -> DataFrame:
    """The current version of every order: its row with the greatest ``updated_at``.

    ``columns`` names the columns to carry (default: all) or maps output names
    to expressions over the raw rows, e.g. ``{"pending": is_pending()}``.
    Rows equal in ``(order_id, updated_at)`` are copies, so the winner is
    unambiguous.  Each column is its own ``max_by(value, updated_at)``: only
    the named columns are scanned, and fixed-width values keep the hash
    aggregation with map-side combining.
    """
    if columns is None:
        columns = [c for c in ORDER_COLUMNS if c not in ("order_id", "updated_at")]
    exprs = columns.items() if isinstance(columns, dict) else [(c, F.col(c)) for c in columns]
    aggs = [F.max("updated_at").alias("updated_at")]
    aggs += [F.max_by(e, "updated_at").alias(name) for name, e in exprs if name != "updated_at"]
    if with_versions:
        aggs.append(F.count_distinct("updated_at").alias("n_versions"))
    out = shop_orders.groupBy("order_id").agg(*aggs)
    names = [name for name, _ in exprs if name != "updated_at"]
    ordered = [c for c in ORDER_COLUMNS if c in names or c in ("order_id", "updated_at")]
    ordered += [n for n in names if n not in ordered]
    if with_versions:
        ordered.append("n_versions")
    return out.select(*ordered)


def normalized_status(c="payment_status"):
    """Payment status trimmed and upper-cased ('pending ' -> 'PENDING')."""
    return F.upper(strip_ws(F.col(c)))


def is_pending(c="payment_status"):
    return F.coalesce(normalized_status(c) == "PENDING", F.lit(False))


def order_span_days(shop_orders: DataFrame):
    """Scalar subquery: days from the earliest to the latest order date, inclusive."""
    return (shop_orders
            .select((F.datediff(F.max("order_date"), F.min("order_date")) + 1).alias("span_days"))
            .scalar())


def known_order_ids(shop_orders: DataFrame) -> DataFrame:
    return shop_orders.select("order_id").distinct()
