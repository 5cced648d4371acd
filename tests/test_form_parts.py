"""Scans, sinks and status-dependent form fields on small made-up tables, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import builders
from tillbook.operators import forms
from tillbook.plans.forms import run_form_job, write_forms
from tillbook.plans.retail import run_line_job
from tillbook.plans.workforce import run_attendance_job
from tillbook.sources.tables import SCHEMAS

RESIDENT, WORKER = "a LAWFUL permanent resident", "A noncitizen authorized to work until"


def people(spark):
    return builders.personnel(spark, [
        builders.filled(1, RESIDENT, a_number="A1"), builders.filled(2, WORKER, a_number="A2", i94_number=None, passport="P2", country="Peru", expiry_date="1/2/2030"),
        builders.filled(3, WORKER, a_number="", i94_number="I3", passport="", country="Peru", expiry_date="2030-01-02"),
        builders.filled(4, "A citizen of the United States", a_number="A4", passport="P4"), dict(builders.filled(5, WORKER), n_cells=26)])


def test_immigration_fields_depend_on_the_status(spark):
    table = people(spark)
    assert {tuple(r) for r in forms.resident_fields(table).collect()} == {(1, "A1"), (2, ""), (3, ""), (4, "")}
    assert {tuple(r) for r in forms.authorized_fields(table).collect()} == {(1, "", "", ""), (2, "A2", "", "01022030"), (3, "", "I3", "2030-01-02"), (4, "", "", "")}
    assert {tuple(r) for r in forms.passport_field(table).collect()} == {(1, ""), (2, "P2, Peru"), (3, ""), (4, "")}


def test_the_last_record_keeps_a_file_name(spark):
    same = dict(first_name="Ann Lee", last_name="O Hara")
    table = builders.personnel(spark, [builders.filled(7, RESIDENT, **same), builders.filled(3, RESIDENT, **same), dict(builders.filled(9, RESIDENT, **same), n_cells=24),
                                       builders.filled(4, RESIDENT, first_name="Bo", last_name=None)])
    assert {tuple(r) for r in forms.form_latest_per_file(table).collect()} == {("i-9_Ann_Lee_O_Hara.pdf", 7, 2), ("i-9_Bo_.pdf", 4, 1)}


def test_a_second_run_replaces_the_forms_of_the_first(spark, scratch):
    form = lambda *names: spark.createDataFrame([(name, "payload") for name in names], "file_name string, payload string")
    assert write_forms(form("a.pdf", "b.pdf"), f"{scratch}/forms").count() == 2
    assert [r.file_name for r in write_forms(form("../c.pdf"), f"{scratch}/forms").collect()] == ["../c.pdf"]
    people(spark).write.parquet(f"{scratch}/personnel.parquet")
    for _ in range(2):
        assert run_form_job(spark, scratch, f"{scratch}/run").count() == 4
    assert spark.read.parquet(f"{scratch}/run/outcomes").count() == 5
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/run/quarantine").collect()] == [(5, "long row")]


def test_written_order_lines_and_quarantine(spark, scratch):
    builders.lines(spark, [(1, 1, "A", 2, "2.50"), (1, 1, "A", 2, "2.50"), (1, 2, "A", -1, "2.50"), (1, 3, None, 1, None), (2, 1, "B", None, None), (2, 2, "B", 1, None)]).write.parquet(f"{scratch}/order_lines.parquet")
    for _ in range(2):
        lines = run_line_job(spark, scratch, f"{scratch}/out")
    assert {tuple(r) for r in lines.collect()} == {(1, 1, "A", 2, Decimal("2.50"), Decimal("5.00")), (1, 2, "A", -1, Decimal("2.50"), Decimal("-2.50"))} and lines.count() == 2
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()} == {(1, 3, "product_id"), (2, 1, "quantity"), (2, 2, "unit_price")}


def test_written_attendance_and_quarantine(spark, scratch):
    first, later = dt.datetime(2024, 3, 5, 6), dt.datetime(2024, 4, 1, 6)
    rows = [("ANN  Lee", " 2024-03-04", "09:00", "17:00", "a.csv", first), ("Ann Lee", "2024-03-04", "9:5", None, "b.csv", later), ("Bo", "2024-02-30", "09:00", "17:00", "a.csv", first)]
    spark.createDataFrame(rows, SCHEMAS["punches"]).write.parquet(f"{scratch}/punches.parquet")
    found = [tuple(r) for r in run_attendance_job(spark, scratch, f"{scratch}/out").collect()]
    assert found == [("ann lee", dt.date(2024, 3, 4), None, None, "b.csv", later)]
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()] == [("a.csv", "2024-02-30", "bo", "impossible date")]
