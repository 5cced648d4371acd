"""Reports over time and across sources, on small made-up tables with results worked out by hand or by a plain fit."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

import builders
from tillbook.operators import suggestions
from tillbook.operators.directory import employee_directory
from tillbook.operators.forecasts import forecast_backtest
from tillbook.operators.personnel_checks import form_completeness_check
from tillbook.operators.receivables import receivables_history, refund_reconcile
from tillbook.operators.schedules import schedule_adherence
from tillbook.operators.suggestions import product_suggestions
from tillbook.sources.tables import SCHEMAS

D = dt.date


def test_later_versions_do_not_change_earlier_months(spark):
    orders = builders.orders(spark, [
        (1, 1, "2025-01-05", " pending", "10.00", "2025-01-06T10:00:00"),
        (1, 1, "2025-01-05", " pending", "10.00", "2025-01-06T10:00:00"),
        (1, 1, "2025-01-05", "PENDING", "12.00", "2025-01-31T23:59:59"),
        (1, 1, "2025-01-05", "PAID", "12.00", "2025-03-01T00:00:00"),
        (2, 1, "2024-12-01", "PENDING", None, "2025-02-28T10:00:00"),
        (2, 1, "2024-12-01", "PAID", None, "2025-02-28T11:00:00"),
        (3, 1, "2025-01-02", "PENDING", None, "2025-05-02T11:00:00")])
    rows = [tuple(r) for r in receivables_history(orders).orderBy("month").collect()]
    assert rows == [(D(2025, 1, 1), 1, Decimal("12.00"), D(2025, 1, 5)), (D(2025, 2, 1), 1, Decimal("12.00"), D(2025, 1, 5)),
                    (D(2025, 3, 1), 0, Decimal("0.00"), None), (D(2025, 4, 1), 0, Decimal("0.00"), None), (D(2025, 5, 1), 1, Decimal("0.00"), D(2025, 1, 2))]
    assert receivables_history(orders.limit(0)).count() == 0


def test_each_verdict_on_refunds(spark):
    lines = builders.lines(spark, [(1, 1, "A", 2, "5.00"), (1, 1, "A", 2, "5.00"), (1, 2, "A", 2, "5.00"), (1, 3, "A", 2, "5.00"), (1, 4, "A", 2, None), (1, 5, "A", 9, "1.00")])
    at = dt.datetime(2025, 1, 1)
    money = lambda x: None if x is None else Decimal(x)
    refunds = [(1, 1, 1, 1, "5.00"), (1, 1, 1, 1, "5.00"), (2, 1, 1, 1, "5.00"), (3, 1, 2, 1, "6.00"), (4, 1, 2, None, "4.01"), (5, 1, 3, 3, None), (6, 1, 4, 1, "1.00"), (7, 9, 1, 1, "1.00")]
    table = spark.createDataFrame([(i, o, n, q, money(a), at) for i, o, n, q, a in refunds], SCHEMAS["order_refunds"])
    rows = {(r.order_id, r.line_no): tuple(r)[2:] for r in refund_reconcile(table, lines).collect()}
    assert rows == {(1, 1): (2, 2, Decimal("10.00"), 2, Decimal("10.00"), "ok"), (1, 2): (2, 1, Decimal("10.01"), 2, Decimal("10.00"), "over amount"),
                    (1, 3): (1, 3, Decimal("0.00"), 2, Decimal("10.00"), "over quantity"), (1, 4): (1, 1, Decimal("1.00"), 2, None, "unpriced line"),
                    (9, 1): (1, 1, Decimal("1.00"), None, None, "unknown line")}


def test_backtest_equals_plain_fits_on_past_days(spark):
    pick = np.random.default_rng(7)
    first, last = D(2025, 1, 1), 40
    units = {"A": pick.integers(0, 9, last + 1), "B": np.where(np.arange(last + 1) > 20, 3, 0), "late": np.where(np.arange(last + 1) > 36, 1, 0)}
    orders = builders.orders(spark, [(t, 1, first + dt.timedelta(days=t), "PAID", None, dt.datetime(2025, 3, 1)) for t in range(last + 1)])
    lines = builders.lines(spark, [(t, n, p, int(u[t]), "1.00") for n, (p, u) in enumerate(units.items()) for t in range(last + 1) if u[t]])
    rows = {r.product_id: r for r in forecast_backtest(lines, orders).collect()}
    assert rows.keys() == {"A", "B"}  # the third product sold nothing before the last forecast
    for product, row in rows.items():
        u = units[product]
        cuts = [s for s in range(last - 7, -1, -7)[:8] if s >= 6 and u[:s + 1].any()]
        slope, start = np.array([np.polyfit(np.arange(s + 1), u[:s + 1], 1) for s in cuts]).T
        actual = [u[s + 1:s + 8].sum() for s in cuts]
        trend = [np.maximum(0, a + b * np.arange(s + 1, s + 8)).sum() for s, a, b in zip(cuts, start, slope)]
        assert (row.n_weeks, row.actual_units) == (len(cuts), sum(actual))
        assert row.average_error == pytest.approx(np.mean([abs(7 * u[:s + 1].mean() - x) for s, x in zip(cuts, actual)]))
        assert row.trend_error == pytest.approx(np.mean(np.abs(np.array(trend) - actual)))


def test_attendance_against_the_plan_of_the_day(spark):
    monday = D(2025, 1, 6)
    day = lambda n: monday + dt.timedelta(days=n)
    plans = spark.createDataFrame([
        (1, "ANN  Lee", day(0), [("Mon", "09:00", "17:00"), ("Mon", "06:00", "07:00"), ("Wed", "08:00", None)]),
        (2, "ann lee", day(7), [("Mon", "10:00", "18:00")]),
        (3, "Ann Lee", day(7), [("Mon", "22:00", "06:00")]),  # the greater number counts
        (4, "Ben", day(9), [("Mon", "09:00", "17:00"), ("Tue", "09:00", "17:00")]), (5, "Cy", day(0), [])], SCHEMAS["shift_plans"])
    attendance = spark.createDataFrame([
        ("ann lee", day(0), "09:05", "16:30"), ("ann lee", day(1), "09:00", "17:00"), ("ann lee", day(7), "21:50", "05:45"),
        ("ben", day(7), "09:00", None), ("ben", day(14), None, "17:10"), ("cy", day(2), "08:00", "09:00")], "name string, work_date date, clock_in string, clock_out string")
    rows = {(r.name, (r.work_date - monday).days): tuple(r)[2:] for r in schedule_adherence(plans, attendance).collect()}
    assert rows == {
        ("ann lee", 0): ("worked", "09:00", "17:00", 5, 30), ("ann lee", 1): ("unplanned", None, None, None, None),
        ("ann lee", 2): ("absent", "08:00", None, None, None), ("ann lee", 7): ("worked", "22:00", "06:00", 0, 15),
        ("ann lee", 14): ("absent", "22:00", "06:00", None, None), ("ben", 7): ("unplanned", None, None, None, None),
        ("ben", 14): ("worked", "09:00", "17:00", None, 0), ("cy", 2): ("unplanned", None, None, None, None)}


def test_directory_leaves_shared_names_open(spark):
    pay = spark.createDataFrame([("Ann Lee", "Cook", Decimal("10.00"), "ANN@x "), ("Ben", "Chef", Decimal("20.00"), "ben@x"), (" ben", "Host", Decimal("30.00"), "ben2@x"), ("Gone", "x", None, "gone@x")], SCHEMAS["salary_sheet"])
    people = builders.personnel(spark, [dict(record_no=1, email="ann@x", name="Old", phone="1"), dict(record_no=2, email="Ann@x", name="Other", phone="2"),
                                        dict(record_no=3, email="cy@x", name="Cy", role="Buyer", phone="3"), dict(record_no=4, email=" ", name="Nobody"), dict(record_no=5, email="none@x", name="")])
    attendance = spark.createDataFrame([("ann lee", D(2025, 1, 6)), ("ann lee", D(2025, 1, 7)), ("ben", D(2025, 1, 6))], "name string, work_date date")
    roster = spark.createDataFrame([("a", "Ann Lee", "Tue"), ("b", "ann  lee", "Mon"), ("b", "Ann Lee", "Tue"), ("b", "", "Fri")], "source_file string, name string, weekday string")
    rows = {r.email_key: tuple(r)[1:] for r in employee_directory(pay, people, attendance, roster).collect()}
    assert rows == {
        "ann@x": ("Ann Lee", "Cook", Decimal("10.00"), "2", False, 2, D(2025, 1, 7), "Mon, Tue"),
        "ben@x": ("Ben", "Chef", Decimal("20.00"), None, True, None, None, None), "ben2@x": (" ben", "Host", Decimal("30.00"), None, True, None, None, None),
        "cy@x": ("Cy", "Buyer", None, "3", False, 0, None, ""), "none@x": ("", None, None, None, False, 0, None, "")}


def test_missing_entries_by_status(spark):
    resident, worker = "A lawful permanent resident", "A noncitizen authorized to work"
    full = lambda number, status, **cells: builders.filled(number, status, first_name=f"f{number}", **cells)
    people = builders.personnel(spark, [
        full(1, "A citizen of the United States", a_number=""), full(2, "unknown", city=" ", signature=None), full(3, resident, a_number=" "), full(4, resident),
        full(5, worker, a_number="", i94_number="", country=""), full(6, worker, a_number="", i94_number=""), full(7, worker, a_number=None, i94_number="1", passport=""),
        dict(full(8, "", city=""), n_cells=24), dict(full(9, resident, a_number=""), first_name="f4")])
    rows = {r.row_id: (r.file_name, r.status_code, r.n_missing, r.missing) for r in form_completeness_check(people).collect()}
    assert rows == {2: ("i-9_f2_v2_last_name.pdf", "CB_1", 3, "city, status, signature"), 3: ("i-9_f3_v3_last_name.pdf", "CB_3", 1, "a_number"),
                    5: ("i-9_f5_v5_last_name.pdf", "CB_4", 1, "document"), 9: ("i-9_f4_v9_last_name.pdf", "CB_3", 1, "a_number")}


def test_suggestions_by_table_and_by_join_agree(spark, monkeypatch):
    baskets = ["AB", "AB", "ABC", "ABC", "ACD", "ACD", "BDX", "BDX", "E", "AX", "AX"]
    lines = builders.lines(spark, [(order, n, product, 1, "1.00") for order, basket in enumerate(baskets) for n, product in enumerate(basket)])
    owners = [1, None, 2, 3, 4, 4, 5, 5, 6, 1, 1]
    orders = builders.orders(spark, [(order, owner, "2025-01-01", "PAID", "1.00", "2025-01-01T10:00:00") for order, owner in enumerate(owners)])
    products = spark.createDataFrame([(p, p, "c", None, None, None) for p in "ABCDE"], SCHEMAS["products"])
    expected = {(1, 1, "C", 6), (1, 2, "D", 6), (2, 1, "D", 6), (3, 1, "D", 6), (4, 1, "B", 8), (5, 1, "A", 8), (5, 2, "C", 4)}
    assert {tuple(r) for r in product_suggestions(orders, lines, products).collect()} == expected
    monkeypatch.setattr(suggestions, "MOST_PRODUCTS", 0)
    assert {tuple(r) for r in product_suggestions(orders, lines, products).collect()} == expected
