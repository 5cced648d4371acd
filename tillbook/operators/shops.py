"""The three standing questions of a shop, answered for many shops from their raw exports at once.

A shop is a folder with its exports.  Ids repeat from shop to shop, so every key includes the shop.  Sums are
taken per shop and product before any join, which also spreads a shop that is far larger than the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.sources.retail import is_pending, line_amount
from tillbook.sources.sheets import NOT_UTF8, typed_records

# The files of an export and the tables that they hold.
EXPORTS = {"products.csv": "products", "inventory.csv": "stock_levels", "customers.csv": "shop_customers",
           "orders.csv": "shop_orders", "order_items.csv": "order_lines"}
# What each question needs: products to reorder, most profitable products, customers with pending payments.
NEEDS = {1: ["inventory.csv", "orders.csv", "order_items.csv"], 2: ["products.csv", "order_items.csv"], 3: ["customers.csv", "orders.csv"]}


def folder_of(path: str) -> Column:
    return F.regexp_replace(path, r"/?[^/]*\z", "")


def file_name(path: str) -> Column:
    return F.substring_index(path, "/", -1)


def _export(records: DataFrame, name: str) -> DataFrame:
    rows = typed_records(records.where(file_name("path") == name), EXPORTS[name])
    return rows.withColumn("shop", folder_of("path"))


def _last_of_each(rows: DataFrame, key: str, *columns: str) -> DataFrame:
    """The last record of each key of a shop."""
    last = F.max_by(F.struct(*columns), "record_no").alias("last")
    return rows.groupBy("shop", key).agg(last).select("shop", key, "last.*")


def products_to_reorder(stock: DataFrame, orders: DataFrame, items: DataFrame, horizon_days: int = 7) -> DataFrame:
    """(shop, product_id) of stock that reaches its reorder point within the horizon at the shop's sales rate.

    Stock at or below the reorder point is always due, also without a dated order to take a rate from.
    """
    spans = orders.groupBy("shop").agg((F.datediff(F.max("order_date"), F.min("order_date")) + 1).cast("long").alias("days"))
    sold = (items.where("product_id != '' AND quantity IS NOT NULL").join(orders.select("shop", "order_id"), ["shop", "order_id"], "left_semi")
            .groupBy("shop", "product_id").agg(F.sum("quantity").alias("units")))
    above = F.col("quantity_in_stock") - F.col("reorder_point")
    due = (above <= 0) | (above * F.col("days") <= horizon_days * F.col("units"))
    return stock.join(sold, ["shop", "product_id"], "left").join(spans, "shop", "left").where(due).select("shop", "product_id")


def most_profitable(products: DataFrame, items: DataFrame, k: int = 3) -> DataFrame:
    """(shop, rank, product_id) of the ``k`` products that earned a shop most; ties by product_id."""
    sums = (items.where("product_id != '' AND quantity IS NOT NULL AND unit_price IS NOT NULL").groupBy("shop", "product_id")
            .agg(F.sum("quantity").cast("decimal(20,0)").alias("units"), F.sum(line_amount()).alias("revenue")))
    profit = F.col("revenue") - F.col("units") * F.col("unit_cost")
    earned = sums.join(products, ["shop", "product_id"]).select("shop", "product_id", profit.alias("profit")).where("profit IS NOT NULL")
    order = Window.partitionBy("shop").orderBy(F.desc("profit"), "product_id")
    return earned.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("shop", "rank", "product_id")


def customers_with_pending(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """(shop, name, customer_id) of customers with an order that awaits payment."""
    pending = orders.where(is_pending()).select("shop", "customer_id")
    return customers.join(pending, ["shop", "customer_id"], "left_semi").select("shop", "name", "customer_id")


def shop_answers(files: DataFrame, records: DataFrame) -> DataFrame:
    """Three rows for each folder with an orders.csv: shop, question_no, answer, n_items.

    ``files`` lists the paths; ``records`` are the split records of all export files.  An answer is a
    list joined with ', ', '' if nothing applies, and null if a file that it needs is missing or unreadable.
    """
    orders = _export(records, "orders.csv").where("order_id IS NOT NULL")
    items = _export(records, "order_items.csv")
    products = _last_of_each(_export(records, "products.csv").where("product_id != ''"), "product_id", "unit_cost")
    stock = _last_of_each(_export(records, "inventory.csv").where("product_id != ''"), "product_id", "quantity_in_stock", "reorder_point")
    customers = _last_of_each(_export(records, "customers.csv").where("customer_id IS NOT NULL"), "customer_id", "name")

    def listed(rows: DataFrame, question: int, order: list[str], shown: str) -> DataFrame:
        items = F.array_sort(F.collect_list(F.struct(*order)))
        return rows.groupBy("shop").agg(F.transform(items, lambda item: item[shown]).alias("items")).withColumn("question_no", F.lit(question))

    answers = (listed(products_to_reorder(stock, orders, items), 1, ["product_id"], "product_id")
               .unionByName(listed(most_profitable(products, items), 2, ["rank", "product_id"], "product_id"))
               .unionByName(listed(customers_with_pending(customers, orders), 3, ["name", "customer_id"], "name")))

    unreadable = records.where(F.col("problem") == NOT_UTF8).select("path", F.lit(True).alias("unreadable"))
    listing = files.select("path").where(file_name("path").isin(*EXPORTS)).join(unreadable, "path", "left")
    shops = listing.groupBy(folder_of("path").alias("shop")).agg(
        F.collect_set(file_name("path")).alias("delivered"), F.collect_set(F.when(F.col("unreadable").isNull(), file_name("path"))).alias("usable"))
    needs = F.create_map(*[x for question, names in NEEDS.items() for x in (F.lit(question), F.array(*map(F.lit, names)))])
    asked = (shops.where(F.array_contains("delivered", "orders.csv")).select("shop", "usable", F.explode(needs).alias("question_no", "needed")))
    known = F.size(F.array_except("needed", "usable")) == 0
    found = F.coalesce("items", F.array())
    return asked.join(answers, ["shop", "question_no"], "left").select(
        "shop", "question_no", F.when(known, F.array_join(found, ", ")).alias("answer"), F.when(known, F.size(found)).cast("long").alias("n_items"))
