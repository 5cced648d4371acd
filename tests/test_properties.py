"""Properties over generated text, each batch checked in one DataFrame."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from builders import personnel
from compare import compare_rows
from tillbook.functions.text import compact_date, fdf_escape, phone_digits, strip_hyphens
from tillbook.operators import forms

ALPHABET = st.sampled_from(list("0123456789/+-() \\abcX٣²"))
TEXTS = st.lists(st.text(ALPHABET, max_size=12), min_size=1, max_size=40)


@settings(max_examples=5, deadline=None)
@given(TEXTS)
def test_normalizers_are_idempotent_and_escape_reverses(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    once = df.select(phone_digits("x").alias("p"), strip_hyphens("x").alias("s"),
                     compact_date("x").alias("d"), fdf_escape("x").alias("e"), "x")
    rows = once.select("p", phone_digits("p").alias("p2"), "s", strip_hyphens("s").alias("s2"),
                       "d", compact_date("d").alias("d2"), "e", "x").collect()
    for r in rows:
        assert r.p == r.p2 and r.s == r.s2 and r.d == r.d2
        assert re.sub(r"\\([\\()])", r"\1", r.e) == r.x


STATUSES = st.sampled_from(["A citizen of the United States", "noncitizen national", "unknown", "",
                            "A lawful permanent resident", "Not authorized to work", "LAWFUL"])


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(STATUSES, st.sampled_from(["Ann", "Bo", "Mary Jo"]),
                          st.sampled_from(["Lee", "Jo Lee"])), min_size=1, max_size=30))
def test_one_checkbox_and_partition_independence(spark, people):
    recs = [{"record_no": i + 1, "status": s, "first_name": f, "last_name": l, "passport": "X"}
            for i, (s, f, l) in enumerate(people)]
    df = personnel(spark, recs)
    boxes = forms.status_checkbox(df).collect()
    assert all([r.cb_1, r.cb_2, r.cb_3, r.cb_4].count("On") == 1 for r in boxes)
    a = forms.form_run(df.coalesce(1))
    b = forms.form_run(df.repartition(7, F.rand(1)))
    assert compare_rows(a.columns, a.collect(), b.columns, b.collect()) is None
