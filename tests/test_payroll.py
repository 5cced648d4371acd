"""Payroll jobs on sheets built here (invented people and salaries)."""

from decimal import Decimal

from tillbook.operators import payroll
from tillbook.sources.tables import SCHEMAS


def sheet(spark, rows):
    return spark.createDataFrame([(n, t, None if s is None else Decimal(s), e) for n, t, s, e in rows],
                                 SCHEMAS["salary_sheet"])


def raises(spark, rows):
    return spark.createDataFrame(
        [(n, t, None if s is None else Decimal(s), None if p is None else Decimal(p),
          None if ns is None else Decimal(ns), e) for n, t, s, p, ns, e in rows], SCHEMAS["raise_sheet"])


def test_scan_quarantines_missing_and_conflicting_rows(spark):
    s = sheet(spark, [("Ann", "Barista", "50000", "ann@x.example"),
                      ("Ann", "Barista", "50000", "ann@x.example"),
                      ("Bo", "Lead", "60000", "BO@x.example "),
                      ("Bob", "Lead", "61000", "bo@x.example"),
                      ("Cy", "Cook", None, "cy@x.example"),
                      ("Di", "Cook", "40000", "  ")])
    clean, bad = payroll.salary_scan(s)
    assert [(r.email_key, float(r.salary)) for r in clean.collect()] == [("ann@x.example", 50000.0)]
    assert sorted(r.reason for r in bad.collect()) == ["conflict", "conflict", "missing email",
                                                       "missing salary"]


def test_raise_rounding_unmatched_and_disagreeing(spark):
    s = sheet(spark, [("Ann", "Barista", "95000", "ann@x.example"),
                      ("Bo", "Lead", "33333.33", "bo@x.example"),
                      ("Cy", "Cook", "40000", "cy@x.example"),
                      ("Di", "Cook", "41000", "di@x.example"),
                      ("Ed", "Cook", "42000", "ed@x.example")])
    r = raises(spark, [("Ann", "Barista", "95000", "11", "104500", " Ann@x.example"),
                       ("Bo", "Lead", "33333.33", "2.5", "34166.66", "bo@x.example"),
                       ("Di", "Cook", "41000", "3", "42230", "di@x.example"),
                       ("Di", "Cook", "41000", "4", "42640", "di@x.example"),
                       ("Ed", "Cook", "42000", None, None, "ed@x.example")])
    got = {x.email_key: x for x in payroll.salary_raise(s, r).collect()}
    assert got["ann@x.example"].computed_salary == Decimal("105450.00")
    assert got["bo@x.example"].computed_salary == Decimal("34166.66")   # 34166.66325 rounds down
    assert got["cy@x.example"].pct == 0 and got["cy@x.example"].computed_salary == Decimal("40000.00")
    assert got["di@x.example"].pct == 0                                  # disagreeing rows: no raise
    assert got["ed@x.example"].pct is None and got["ed@x.example"].computed_salary is None
    audit = {x.email: x.delta for x in payroll.salary_raise_audit(r).collect()}
    assert audit[" Ann@x.example"] == Decimal("-950.00")
    assert "ed@x.example" not in audit                                   # both null count as equal
    run = {x.email_key: x for x in payroll.payroll_raise(s, r).collect()}
    assert run["ann@x.example"].audit_ok is False and run["cy@x.example"].audit_ok is None


def test_median_even_and_odd(spark):
    s = sheet(spark, [(f"P{i}", "Barista" if i < 4 else " Cook", str(v), f"p{i}@x.example")
                      for i, v in enumerate([10, 30, 20, 40, 7, 9, 8])])
    got = {r.job_title: r.median_salary for r in payroll.salary_band_stats(s).collect()}
    assert got == {"Barista": 25.0, "Cook": 8.0}
