import datetime as dt
from decimal import Decimal

import pytest

import builders
from tillbook.operators import retail, workforce
from tillbook.sources import share
from tillbook.sources.tables import SCHEMAS
from tillbook.streaming import jobs


def test_churn_is_strict_and_needs_two_buying_days(spark):
    day = lambda n: (dt.date(2025, 1, 1) + dt.timedelta(days=n)).isoformat()
    rows = [(1, 1, day(0)), (2, 1, day(10)), (3, 2, day(0)), (4, 2, day(9)), (5, 3, day(0)), (6, None, day(40))]
    orders = builders.orders(spark, [(o, c, d, "PAID", "1.00", f"{d}T10:00:00") for o, c, d in rows])
    got = retail.customer_churn_flags(orders).collect()
    # Customer 1 has been away 30 days with a gap of 10: exactly three times, so not flagged.
    assert [(r.customer_id, r.days_since_last, r.mean_gap_days) for r in got] == [(2, 31, 9.0)]


def test_supplier_margin_sets_unknown_costs_apart(spark):
    lines = spark.createDataFrame([(1, 1, "A", 2, Decimal("5.00")), (1, 2, "B", 1, Decimal("3.00")), (2, 1, "C", 1, Decimal("4.00"))], SCHEMAS["order_lines"])
    money = lambda x: None if x is None else Decimal(x)
    products = spark.createDataFrame([(p, p, "c", Decimal("9.00"), money(cost), s) for p, cost, s in (("A", "2.00", "x"), ("B", None, "x"), ("C", None, None), ("D", "1.00", "y"))], SCHEMAS["products"])
    got = {r.supplier: tuple(r)[1:] for r in retail.supplier_margin(lines, products).collect()}
    assert got == {"x": (1, Decimal("10.00"), Decimal("4.00"), Decimal("6.00"), 0.6, 1, Decimal("3.00")),
                   None: (0, Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), None, 1, Decimal("4.00"))}


def test_coverage_by_hour_crosses_midnight(spark):
    monday = dt.date(2025, 1, 6)
    rows = [("a", monday, "22:30", "01:00"), ("b", monday, "22:00", "23:00"), ("c", monday, "09:00", "09:00"), ("d", monday, None, "10:00")]
    attendance = spark.createDataFrame(rows, "name string, work_date date, clock_in string, clock_out string")
    got = {(r.weekday, r.hour): (r.n_days, r.person_days, r.avg_people) for r in workforce.shift_coverage_by_hour(attendance).collect()}
    assert len(got) == 168
    assert got["Mon", 22] == (1, 2, 2.0) and got["Mon", 23] == (1, 1, 1.0) and got["Tue", 0] == (1, 1, 1.0)
    assert got["Tue", 1] == (1, 0, 0.0) and got["Mon", 9] == (1, 0, 0.0) and got["Wed", 0] == (0, 0, None)


def test_late_streaks_keep_people_who_are_never_late(spark):
    # Ann: two late runs of two days; Bo: always early; Cy: no time at all.
    days = [("Ann", n, "11:00" if n in (2, 3, 5, 6) else "06:00") for n in range(1, 8)] + [("Bo", 1, "06:00"), ("Cy", 1, None)]
    rows = [(name, dt.date(2025, 1, day), clock_in, "17:00") for name, day, clock_in in days]
    attendance = spark.createDataFrame(rows, "name string, work_date date, clock_in string, clock_out string")
    got = {r.name: (r.longest_streak, r.streak_start) for r in workforce.late_streaks(attendance).collect()}
    assert got == {"Ann": (2, dt.date(2025, 1, 2)), "Bo": (0, None), "Cy": (0, None)}


def test_boards_with_odd_fields_stay_and_invalid_json_goes(spark):
    # Made-up whiteboards, some deliberately broken.
    texts = {
        "fraction": '{"space": {"created_at": "2025-01-09T00:00:58.144123Z"}, "artifacts": [{"x": 1}]}',
        "type": '{"artifacts": [{"x": "wide", "mime": "m"}]}',
        "quotes": "{'artifacts': []}",
        "trailing": '{"artifacts": []} more',
        "none": '{"artifacts": 3}',
    }
    files = spark.createDataFrame([(f"a\nb/{name}.whiteboard", dt.datetime(2025, 1, 1), text.encode()) for name, text in texts.items()], SCHEMAS["share_files"])
    rows, bad = share.board_scan(files)
    assert {r.path[4:-11]: r.created_at for r in rows.collect()} == {"fraction": dt.datetime(2025, 1, 9, 0, 0, 58, 144123), "type": None}
    assert {r.path[4:-11] for r in bad.collect()} == {"quotes", "trailing", "none"}
    assert {r.folder for r in share.document_scan(files).collect()} == {"a\nb"}


@pytest.mark.parametrize("job, table", [
    ("order_feed_merge", "shop_orders"), ("pending_balance_stream", "shop_orders"), ("daily_product_units_stream", "order_lines"),
    ("attendance_stream_load", "punches"), ("attendance_daily_stream", "punches"), ("i9_form_incremental", "personnel"), ("employee_master_upsert", "personnel")])
def test_streams_read_tables_stored_as_folders(spark, data_root, scratch, job, table):
    smallest = f"{data_root}/sf0.001"
    for name in {table, "shop_orders"}:
        spark.read.parquet(f"{smallest}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    run = getattr(jobs, job)
    rows = lambda folder: sorted(map(str, run(spark, folder).collect()))
    found = rows(scratch)
    assert found
    if job not in ("i9_form_incremental", "employee_master_upsert", "attendance_stream_load"):
        assert found == rows(smallest)
