"""Employment-form jobs on records built here (invented people)."""


from builders import filled, personnel
from tillbook.operators import forms


def test_field_counts_by_status(spark):
    df = personnel(spark, [filled(1, "A citizen of the United States"),
                           filled(2, "A noncitizen national of the United States"),
                           filled(3, "A lawful permanent resident"),
                           filled(4, "A noncitizen authorized to work"),
                           {"record_no": 5}])
    counts = {r[0]: r[1] for r in forms.form_field_rows(df).groupBy("record_no").count().collect()}
    assert counts == {1: 16, 2: 16, 3: 17, 4: 20, 5: 1}
    empty = forms.form_field_rows(df).filter("record_no = 5").collect()[0]
    assert (empty.pos, empty.field, empty.value) == (16, "CB_1", "On")


def test_passport_without_country_and_kept_values(spark):
    df = personnel(spark, [filled(1, "authorized to work", country="", apt="0", city=" "),
                           filled(2, "authorized to work", passport="", country="Utopia")])
    rows = {(r.record_no, r.pos): r.value for r in forms.form_field_rows(df).collect()}
    assert rows[(1, 20)] == "X1, "
    assert (2, 20) not in rows
    assert rows[(1, 6)] == "0" and rows[(1, 7)] == " "
    assert rows[(1, 21)] == "01022030" and rows[(1, 13)] == "+12025550101"


def test_payload_framing_and_escaping(spark):
    df = personnel(spark, [{"record_no": 7, "last_name": "O(Brien)\\", "status": "unknown"}])
    payload = forms.form_payloads(df).collect()[0].payload
    assert payload.startswith("%FDF-1.2\n1 0 obj\n<<\n/FDF\n<<\n/Fields [\n")
    assert payload.endswith("]\n>>\n>>\nendobj\ntrailer\n\n<<\n/Root 1 0 R\n>>\n%%EOF")
    assert "<< /T (Last Name (Family Name)) /V (O\\(Brien\\)\\\\) >>\n" in payload
    assert "<< /T (CB_1) /V (On) >>\n" in payload


def test_collisions_rejects_and_summary(spark):
    df = personnel(spark, [
        {"record_no": 1, "first_name": "Mary Jo", "last_name": "Doe"},
        {"record_no": 2, "first_name": "Mary", "last_name": "Jo Doe"},
        {"record_no": 3, "first_name": "Ann", "last_name": "Lee", "n_cells": 24},
        {"record_no": 4, "first_name": "Ann", "last_name": "Lee", "n_cells": 27},
        {"record_no": 5, "first_name": "mary jo", "last_name": "Doe"},
    ])
    run = {r.file_name: r for r in forms.form_run(df).collect()}
    assert run["i-9_Mary_Jo_Doe.pdf"].row_id == 2 and run["i-9_Mary_Jo_Doe.pdf"].n_records == 2
    assert "i-9_mary_jo_Doe.pdf" in run and "i-9_Ann_Lee.pdf" not in run
    s = forms.form_run_summary(df).collect()[0]
    assert (s.records, s.rejected, s.forms) == (5, 2, 2)
    out = {r.record_no: (r.ok, r.reason) for r in forms.form_outcomes(df).collect()}
    assert out[3] == (False, "short row") and out[4] == (False, "long row") and out[1] == (True, None)


def test_manifest_positions_follow_code_points(spark):
    df = personnel(spark, [{"record_no": i, "first_name": f, "last_name": "x"}
                           for i, f in enumerate(["b", "A", "é", "a", "Z", "a"], start=1)])
    got = [r.file_name for r in forms.form_manifest(df).orderBy("pos").collect()]
    assert got == sorted(set(got)) and len(got) == 5


def test_no_python_evaluation_in_form_plans(spark):
    df = personnel(spark, [filled(1, "A lawful permanent resident")])
    for plan_df in (forms.form_payloads(df), forms.form_field_rows(df), forms.form_run(df)):
        plan = plan_df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan
