"""Incremental jobs run to completion over a folder of tables.

Each function starts its streaming loader on the table files of ``base_dir``
with an ``availableNow`` trigger (everything present is processed, then the
query stops), waits for it and returns the table read from what was taken in.  State and
output go to a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.session import fresh_location
from tillbook.sources.tables import table_path
from tillbook.streaming import loaders


def _source(spark: SparkSession, base_dir: str, table: str) -> loaders.StreamSource:
    """Stream a table stored as a folder of part files, or as one file beside the others."""
    location = spark._jvm.org.apache.hadoop.fs.Path(table_path(base_dir, table))
    files = location.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getFileStatus(location).isDirectory():
        return loaders.StreamSource(table_path(base_dir, table))
    return loaders.StreamSource(base_dir, file_glob=f"{table}.parquet")


def order_feed_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current orders (newest version per order, with version counts) from the order feed."""
    location = fresh_location(spark, "order-feed")
    loaders.start_orders(spark, _source(spark, base_dir, "shop_orders"), location).awaitTermination()
    return loaders.merged_orders(spark, location)


def pending_balance_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open pending-payment count and amount per customer, kept from the order feed."""
    location = fresh_location(spark, "pending-balance")
    loaders.start_orders(spark, _source(spark, base_dir, "shop_orders"), location).awaitTermination()
    return loaders.balances(spark, location)


def daily_product_units_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units and lines per order day and product, from the line and order streams."""
    location = fresh_location(spark, "daily-units")
    running = [loaders.start_lines(spark, _source(spark, base_dir, "order_lines"), location),
               loaders.start_orders(spark, _source(spark, base_dir, "shop_orders"), location)]
    for query in running:
        query.awaitTermination()
    return loaders.daily_units(spark, location)


def attendance_stream_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean attendance table, loaded file by file."""
    location = fresh_location(spark, "attendance-load")
    loaders.start_attendance(spark, _source(spark, base_dir, "punches"), location).awaitTermination()
    return loaders.attendance(spark, location)


def attendance_daily_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Presence, lateness and missing clock-outs per day, each day closing three days after it."""
    location = fresh_location(spark, "attendance-daily")
    loaders.start_presence(spark, _source(spark, base_dir, "punches"), location).awaitTermination()
    return loaders.presence(spark, location)


def i9_form_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    """The forms table kept equal to a full form run as sheet batches arrive."""
    location = fresh_location(spark, "form-incremental")
    loaders.start_forms(spark, _source(spark, base_dir, "personnel"), location).awaitTermination()
    return loaders.forms(spark, location)


def employee_master_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employee master keyed by normalized email, newest record winning."""
    location = fresh_location(spark, "employee-master")
    loaders.start_master(spark, _source(spark, base_dir, "personnel"), location).awaitTermination()
    return loaders.master(spark, location)
