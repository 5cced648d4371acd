"""Column functions on small rows built here, including odd ones."""

import pytest

from tillbook.functions.dates import hhmm, iso_date, us_date
from tillbook.functions.status import status_code, status_matched
from tillbook.functions.text import compact_date, fdf_escape, form_file_name, phone_digits, strip_hyphens


def one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr("x")).collect()]


def test_phone_digits(spark):
    got = one(spark, ["202.555.0101", "+1-202-555-0102", "(202)555-0103 x7", "+1+2", "1+2", " +12",
                      "a٣²b", "", None], phone_digits)
    assert got == ["2025550101", "+12025550102", "20255501037", "+1+2", "12", "12", "٣²", "", None]


def test_strip_hyphens(spark):
    assert one(spark, ["000-12-3456", "000 12 3456"], strip_hyphens) == ["000123456", "000 12 3456"]


def test_compact_date(spark):
    got = one(spark, ["3/9/1990", "123/4/90", "//", "-/1/2000", "1/2", "1/2/3/4", "1990-03-09", "",
                      "13/45/1990", "+/1/2"], compact_date)
    assert got == ["03091990", "1230490", "0000", "-0012000", "1/2", "1/2/3/4", "1990-03-09", "",
                   "13451990", "+0012"]


def test_compact_date_matches_python_rule(spark):
    def rule(x):
        parts = x.split("/")
        if "/" in x and len(parts) == 3:
            return parts[0].zfill(2) + parts[1].zfill(2) + parts[2]
        return x
    values = ["1/1/1", "12/31/1999", "-1/-2/3", "+/+/+", "a/b/c", "///", "0/00/000", "1234/5/6"]
    assert one(spark, values, compact_date) == [rule(v) for v in values]


def test_fdf_escape_round_trip(spark):
    values = ["a(b)\\c", "((", "\\\\", "plain", ""]
    got = one(spark, values, fdf_escape)
    assert got[0] == "a\\(b\\)\\\\c"
    import re
    assert [re.sub(r"\\([\\()])", r"\1", g) for g in got] == values


def test_status_rules(spark):
    texts = ["A citizen of the United States", "A noncitizen national of the United States",
             "A lawful permanent resident", "A noncitizen authorized to work", "unknown", "",
             None, "noncitizen of the United States", "NOT AUTHORIZED TO WORK",
             "Lawful Permanent Resident (LPR)"]
    assert one(spark, texts, status_code) == ["CB_1", "CB_2", "CB_3", "CB_4", "CB_1", "CB_1", "CB_1",
                                              "CB_1", "CB_4", "CB_3"]
    assert one(spark, texts, status_matched) == [True, True, True, True, False, False, False, True,
                                                 True, True]


def test_form_file_name(spark):
    df = spark.createDataFrame([("Mary Jo", "Doe"), ("Mary", "Jo Doe"), (None, "A/B"), ("É", "z")],
                               "first_name string, last_name string")
    got = [r[0] for r in df.select(form_file_name()).collect()]
    assert got == ["i-9_Mary_Jo_Doe.pdf", "i-9_Mary_Jo_Doe.pdf", "i-9__A/B.pdf", "i-9_É_z.pdf"]


@pytest.mark.parametrize("fn,values,expected", [
    (us_date, ["2/3/2024", "02/03/2024", " 2/3/2024 ", "2/30/2024", "2024-02-03", "2/3/24", ""],
     ["2024-02-03", "2024-02-03", "2024-02-03", None, None, None, None]),
    (iso_date, ["2024-02-03", " 2024-02-03", "2024-02-30", "2024-2-3", "x"],
     ["2024-02-03", "2024-02-03", None, None, None]),
])
def test_strict_dates(spark, fn, values, expected):
    got = one(spark, values, fn)
    assert [None if g is None else g.isoformat() for g in got] == expected


def test_hhmm(spark):
    assert one(spark, [" 08:55", "9:5", "24:10", "--", "08h55", "", "23:59", None], hhmm) == \
        ["08:55", None, None, None, None, None, "23:59", None]
