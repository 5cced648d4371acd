"""Papers that the shop sends out: invoices for orders and purchase orders for suppliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.retail import stock_with_units
from tillbook.sources.retail import LINE_COLUMNS, current_orders, in_parts, is_pending, line_amount, part_count

MONEY18 = "decimal(18,2)"


def order_invoices(shop_orders: DataFrame, order_lines: DataFrame, products: DataFrame, shop_customers: DataFrame) -> DataFrame:
    """One invoice per order with a priced line: billing details, a text of tab-separated items, total and amount due."""
    names = products.select("product_id", F.col("name").alias("product"))
    # Lines and orders are shuffled by order once; only finished invoices move again, to their customers.
    parts = part_count(order_lines)
    lines = in_parts(order_lines.select(*LINE_COLUMNS), parts, "order_id").distinct().join(names, "product_id", "left").withColumn("amount", line_amount())
    described = F.coalesce("product", "product_id", F.lit(""))
    text = F.concat_ws("\t", F.col("line_no").cast("string"), described, *[F.col(c).cast("string") for c in ("quantity", "unit_price", "amount")])
    bills = (lines.groupBy("order_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("amount").isNotNull(), F.struct("line_no", text.alias("text"))))).alias("items"),
        F.count_if(F.col("amount").isNull()).alias("n_unpriced"), F.sum("amount").cast(MONEY18).alias("total")).where("total IS NOT NULL"))
    versions = shop_orders.select("order_id", "customer_id", "order_date", is_pending().alias("pending"), "updated_at")
    orders = current_orders(in_parts(versions, parts, "order_id"), ["customer_id", "order_date", "pending"])
    customers = shop_customers.select("customer_id", F.col("name").alias("bill_to"), F.col("shipping_address").alias("ship_to"))
    return bills.join(orders, "order_id").join(customers, "customer_id", "left").select(
        "order_id", "order_date", "customer_id", "bill_to", "ship_to",
        F.array_join(F.transform("items", lambda item: item["text"]), "\n").alias("items"), "n_unpriced", "total",
        F.when(F.col("pending"), F.col("total")).otherwise(0).cast(MONEY18).alias("amount_due"))


def purchase_orders(stock_levels: DataFrame, order_lines: DataFrame, shop_orders: DataFrame, products: DataFrame, horizon_days: int = 7) -> DataFrame:
    """One purchase order per supplier: (supplier, items, supplier_total) for the products that are due.

    Of each product, just as much is ordered as keeps it above its reorder point over the horizon.
    """
    stock = stock_with_units(stock_levels, order_lines, shop_orders)
    above, sold = F.col("quantity_in_stock") - F.col("reorder_point"), F.lit(horizon_days) * F.col("units")
    # What is sold over the horizon, in whole units, rounded down also when returns exceed sales.
    needed = F.expr(f"({horizon_days} * units - pmod({horizon_days} * units, span_days)) div span_days")
    due = stock.where(above * F.col("span_days") <= sold).select("product_id", (needed + 1 - above).cast("long").alias("order_quantity"))
    cost = (F.col("order_quantity").cast("decimal(20,0)") * F.col("unit_cost")).cast(MONEY18)
    items = due.join(products.select("product_id", "supplier", "unit_cost"), "product_id", "left").withColumn("order_cost", cost)
    return items.groupBy("supplier").agg(
        F.array_sort(F.collect_list(F.struct("product_id", "order_quantity", "unit_cost", "order_cost"))).alias("items"),
        F.coalesce(F.sum("order_cost"), F.lit(0)).cast(MONEY18).alias("supplier_total"))


def purchase_order_items(orders: DataFrame) -> DataFrame:
    """The products of all purchase orders, one row each."""
    return orders.select("supplier", "supplier_total", F.inline("items")).select(
        "product_id", "supplier", "order_quantity", "unit_cost", "order_cost", "supplier_total")
