"""Personnel checks on records built here (invented people)."""

from builders import personnel
from tillbook.operators import personnel_checks as pc


def brute_clusters(records):
    parent = {r["record_no"]: r["record_no"] for r in records}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    def key_ssn(s):
        d = "".join(ch for ch in (s or "") if ch.isdigit())
        return d if len(d) == 9 and d.isascii() else None

    by = {}
    for r in records:
        for k in (("e", (r.get("email") or "").strip().lower() or None), ("s", key_ssn(r.get("ssn")))):
            if k[1] is None:
                continue
            if k in by:
                a, b = find(by[k]), find(r["record_no"])
                parent[max(a, b)] = min(a, b)
            else:
                by[k] = r["record_no"]
    comp = {}
    for r in records:
        comp.setdefault(find(r["record_no"]), []).append(r["record_no"])
    return {n: (min(m), len(m)) for m in comp.values() for n in m}


def test_identity_clusters_match_union_find(spark):
    # A chain linked alternately by email and SSN, a hub email, loners and an odd SSN.
    recs = [
        {"record_no": 1, "email": "a@x.example", "ssn": "111-11-1111"},
        {"record_no": 2, "email": " A@X.example ", "ssn": "222-22-2222"},
        {"record_no": 3, "email": "b@x.example", "ssn": "222222222"},
        {"record_no": 4, "email": "b@x.example", "ssn": ""},
        {"record_no": 5, "email": "c@x.example", "ssn": "12-34"},
        {"record_no": 6, "email": "", "ssn": "12-34"},
        {"record_no": 7, "email": "hub@x.example", "ssn": None},
        {"record_no": 8, "email": "HUB@x.example", "ssn": "333 33 3333"},
        {"record_no": 9, "email": "d@x.example", "ssn": "333333333"},
        {"record_no": 10, "email": None, "ssn": None},
    ]
    got = {r.record_no: (r.cluster_id, r.cluster_size)
           for r in pc.employee_identity_clusters(personnel(spark, recs)).collect()}
    assert got == brute_clusters(recs)


def test_age_mismatch_leap_day(spark):
    recs = [{"record_no": 1, "age": "25", "birth_date": "2/29/2000", "signed_date": "2/28/2025"},
            {"record_no": 2, "age": "25", "birth_date": "2/29/2000", "signed_date": "3/1/2025"},
            {"record_no": 3, "age": " 30 ", "birth_date": "5/5/1995", "signed_date": "5/5/2025"},
            {"record_no": 4, "age": "x", "birth_date": "5/5/1995", "signed_date": "5/5/2025"}]
    got = {r.record_no: r.computed_age for r in pc.age_birth_mismatch(personnel(spark, recs)).collect()}
    assert got == {1: 24}


def test_quality_report_counts(spark):
    recs = [{"record_no": 1, "name": "A"}, {"record_no": 2, "name": " "},
            {"record_no": 3, "name": ""}, {"record_no": 4, "name": "A", "n_cells": 3}]
    rows = {r.column_name: r for r in pc.personnel_quality_report(personnel(spark, recs)).collect()}
    r = rows["name"]
    assert (r.n_rows, r.n_missing, r.n_blank, r.n_distinct) == (4, 1, 1, 2)
    assert rows["gender"].n_missing == 4 and len(rows) == 25


def test_identity_clusters_on_a_long_chain(spark):
    # Made-up records linked in a chain that alternates shared emails and SSNs.
    recs = []
    for i in range(1, 41):
        recs.append({"record_no": i,
                     "email": f"p{(i + 1) // 2}@x.example",
                     "ssn": f"{100000000 + i // 2:09d}"})
    recs.append({"record_no": 99, "email": "alone@x.example", "ssn": ""})
    got = {r.record_no: (r.cluster_id, r.cluster_size)
           for r in pc.employee_identity_clusters(personnel(spark, recs)).collect()}
    assert got == brute_clusters(recs)
    assert got[40] == (1, 40) and got[99] == (99, 1)
