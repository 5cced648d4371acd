"""Incremental loaders: many small arrivals, replays and restarts end where a batch run ends.

Input files are cut from the shared tables into a landing folder made for
the test; the loaders process one file per micro-batch.
"""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import compare_rows
from tillbook.operators import personnel_checks, forms as form_ops, retail
from tillbook.sources.attendance import attendance_scan
from tillbook.sources.retail import current_orders, is_pending
from tillbook.sources.tables import Tables
from tillbook.streaming import loaders


def land(src_dir, table, dest, parts, order_by=None, replay=None):
    """Split a table into ``parts`` files in ``dest`` (optionally re-sent file index ``replay``)."""
    t = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    if order_by:
        t = t.sort_by(order_by)
    os.makedirs(dest, exist_ok=True)
    n = t.num_rows
    step = (n + parts - 1) // parts
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), os.path.join(dest, f"{table}-{i:04d}.parquet"))
    if replay is not None:
        pq.write_table(t.slice(replay * step, step), os.path.join(dest, f"{table}-replay.parquet"))


def run(start, *args):
    start(*args).awaitTermination()


def same(df_a, df_b):
    return compare_rows(df_a.columns, df_a.collect(), df_b.columns, df_b.collect())


def source(folder):
    return loaders.StreamSource(folder, max_files_per_trigger=1)


def test_order_feed_in_batches_with_restart(spark, sf001, scratch):
    landing, location = os.path.join(scratch, "landing"), os.path.join(scratch, "shop")
    later = os.path.join(scratch, "later")
    land(sf001, "shop_orders", later, 6, replay=2)
    os.makedirs(landing)
    files = sorted(os.listdir(later))
    # First run sees only part of the files, the restart picks up the rest.
    for part in (files[:3], files[3:]):
        for name in part:
            os.replace(os.path.join(later, name), os.path.join(landing, name))
        run(loaders.start_orders, spark, source(landing), location)
    orders = Tables(spark, sf001).shop_orders
    assert same(loaders.merged_orders(spark, location), current_orders(orders, with_versions=True)) is None
    expected = (current_orders(orders).filter(is_pending() & F.col("customer_id").isNotNull())
                .groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_pending"),
                                            F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(18,2)").alias("pending_amount")))
    assert same(loaders.balances(spark, location), expected) is None


def test_a_batch_that_runs_again_changes_nothing(spark, sf001, scratch):
    landing, location = os.path.join(scratch, "landing"), os.path.join(scratch, "shop")
    land(sf001, "shop_orders", landing, 3)
    run(loaders.start_orders, spark, source(landing), location)
    before = loaders.merged_orders(spark, location).collect()
    # Without its commit mark, the last micro-batch counts as failed and is run again.
    commits = os.path.join(location, "_progress", "orders", "commits")
    for name in ("2", ".2.crc"):
        os.remove(os.path.join(commits, name))
    run(loaders.start_orders, spark, source(landing), location)
    assert sorted(loaders.merged_orders(spark, location).collect()) == sorted(before)
    assert sorted(name for name in os.listdir(os.path.join(location, "orders"))) == ["batch=-1", "batch=0", "batch=1", "batch=2"]


def test_daily_units_lines_before_orders(spark, sf001, scratch):
    # Lines land first, in several files; their orders arrive afterwards, newest first.
    land(sf001, "order_lines", os.path.join(scratch, "a"), 3, replay=1)
    land(sf001, "shop_orders", os.path.join(scratch, "b"), 3, order_by=[("updated_at", "descending")])
    location = os.path.join(scratch, "shop")
    os.makedirs(os.path.join(scratch, "none"))
    run(loaders.start_lines, spark, source(os.path.join(scratch, "a")), location)
    run(loaders.start_orders, spark, source(os.path.join(scratch, "none")), location)
    assert loaders.daily_units(spark, location).count() == 0
    run(loaders.start_orders, spark, source(os.path.join(scratch, "b")), os.path.join(scratch, "shop"))
    t = Tables(spark, sf001)
    assert same(loaders.daily_units(spark, location), retail.daily_product_units(t.order_lines, t.shop_orders)) is None


def test_attendance_load_and_master_replays(spark, sf001, scratch):
    land(sf001, "punches", os.path.join(scratch, "p"), 5, replay=1)
    location = os.path.join(scratch, "people")
    run(loaders.start_attendance, spark, source(os.path.join(scratch, "p")), location)
    clean, quarantine = attendance_scan(Tables(spark, sf001).punches)
    assert same(loaders.attendance(spark, location), clean) is None
    found = spark.read.parquet(f"{location}/quarantine").drop("batch").distinct()
    assert same(found, quarantine.distinct()) is None

    land(sf001, "personnel", os.path.join(scratch, "m"), 4, order_by=[("record_no", "descending")], replay=0)
    run(loaders.start_master, spark, source(os.path.join(scratch, "m")), location)
    assert same(loaders.master(spark, location), personnel_checks.employee_master(Tables(spark, sf001).personnel)) is None


def test_forms_incremental_equals_full_run(spark, sf001, scratch):
    land(sf001, "personnel", os.path.join(scratch, "in"), 4, order_by=[("record_no", "ascending")], replay=1)
    location = os.path.join(scratch, "people")
    run(loaders.start_forms, spark, source(os.path.join(scratch, "in")), location)
    personnel = Tables(spark, sf001).personnel
    assert same(loaders.forms(spark, location), form_ops.form_run(personnel)) is None
    assert same(spark.read.parquet(f"{location}/outcomes").drop("batch"), form_ops.form_outcomes(personnel)) is None


def test_daily_presence_closes_days(spark, scratch):
    # Made-up punches: a correction inside the closing window counts, a late
    # backfill after it does not, and a repeated file changes nothing.
    import datetime as dt
    from tillbook.sources.tables import SCHEMAS
    ts = dt.datetime.fromisoformat
    batches = [
        [("Ann", "2024-03-04", "08:50", "17:40", "d1.csv", ts("2024-03-05 06:00:00")),
         ("Bo", "2024-03-04", "09:10", None, "d1.csv", ts("2024-03-05 06:00:00"))],
        [("Ann", "2024-03-04", "09:30", "17:40", "fix.csv", ts("2024-03-06 23:59:59"))],
        [("Cy", "2024-03-04", "09:00", "17:30", "late.csv", ts("2024-03-07 00:00:00")),
         ("Bo", "2024-03-05", "08:00", "17:00", "d2.csv", ts("2024-03-06 06:00:00"))],
        [("Ann", "2024-03-04", "08:50", "17:40", "d1.csv", ts("2024-03-05 06:00:00"))],
    ]
    landing = os.path.join(scratch, "landing")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMAS["punches"]).coalesce(1).write.parquet(
            os.path.join(landing, f"punches-{i}"))
    loc = os.path.join(scratch, "state")
    run(loaders.start_presence, spark, source(landing), loc)
    got = {r.work_date.isoformat(): (r.present, r.late, r.missing_out)
           for r in loaders.presence(spark, loc).collect()}
    assert got == {"2024-03-04": (2, 2, 1), "2024-03-05": (1, 0, 0)}
