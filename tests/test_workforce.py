"""Attendance, roster and shared-folder jobs on rows built here (invented people and files)."""

import datetime as dt
import json

from tillbook.operators import share as share_ops
from tillbook.operators import workforce as ops
from tillbook.sources import share as share_src
from tillbook.sources.attendance import attendance_scan, roster_scan
from tillbook.sources.tables import SCHEMAS


def punches(spark, rows):
    return spark.createDataFrame(
        [(n, d, i, o, f, dt.datetime.fromisoformat(t)) for n, d, i, o, f, t in rows], SCHEMAS["punches"])


def test_attendance_cleaning_and_winners(spark):
    p = punches(spark, [
        ("Ann  Lee", " 2024-03-04", " 08:52", " 17:38", "a.csv", "2024-03-05 06:00:00"),
        ("ANN LEE", "2024-03-04", "09:10", "17:00", "fix.csv", "2024-10-07 06:00:00"),
        ("Bo", "2024-02-30", "09:00", "17:00", "a.csv", "2024-03-05 06:00:00"),
        ("Bo", "2024-03-04", "22:00", "06:00", "a.csv", "2024-03-05 06:00:00"),
        ("Bo", "2024-03-05", "9:5", "", "b.csv", "2024-03-06 06:00:00"),
        ("Bo", "2024-03-05", "9:5", "", "b.csv", "2024-03-06 06:00:00"),
    ])
    clean, bad = attendance_scan(p)
    rows = {(r.name, r.work_date.isoformat()): r for r in clean.collect()}
    assert rows[("ann lee", "2024-03-04")].clock_in == "09:10"
    assert rows[("bo", "2024-03-05")].clock_in is None and bad.count() == 1
    mins = {(r.name, r.work_date.isoformat()): r.minutes for r in ops.shift_minutes(clean).collect()}
    assert mins[("bo", "2024-03-04")] == 480 and mins[("bo", "2024-03-05")] is None
    flags = {(r.name, r.work_date.isoformat()): (r.late, r.left_early)
             for r in ops.punctuality_flags(clean).collect()}
    assert flags[("bo", "2024-03-04")] == (True, True) and flags[("bo", "2024-03-05")] == (None, None)
    absent = {(r.name, r.work_date.isoformat()) for r in ops.attendance_absences(clean).collect()}
    assert absent == {("ann lee", "2024-03-05")}


def test_roster_scan_quarantine(spark):
    lines = spark.createDataFrame([("r.txt", 1, "Ann: Mon, thursday, Mon\r"), ("r.txt", 2, ""),
                                   ("r.txt", 3, "no colon here"), ("r.txt", 4, " Bo :  Fri , Funday ")],
                                  SCHEMAS["roster_lines"])
    clean, bad = roster_scan(lines)
    assert sorted((r.name, r.weekday) for r in clean.collect()) == [("Ann", "Mon"), ("Ann", "Thu"), ("Bo", "Fri")]
    assert sorted((r.line_no, r.reason) for r in bad.collect()) == [(2, "empty line"), (3, "no colon"), (4, "unknown day")]
    cov = {r.weekday: (r.n_people, r.people) for r in ops.oncall_coverage(clean).collect()}
    assert cov["Mon"] == (1, "Ann") and cov["Sun"] == (0, "") and len(cov) == 7


def test_boards_and_documents(spark):
    good = json.dumps({"space": {"_id": "s1", "name": "Board", "created_at": "2025-01-09T00:00:58.144Z"},
                       "artifacts": [{"_id": "a", "w": 2, "h": 3, "locked": True, "shape": "line",
                                      "control_points": [{"dx": 1, "dy": 2}]},
                                     {"_id": "b", "w": None, "h": 3}]}).encode()
    empty_board = json.dumps({"space": {"_id": "s2"}, "artifacts": []}).encode()
    files = spark.createDataFrame([
        ("site/a.whiteboard", dt.datetime(2025, 1, 1), good),
        ("site/b.whiteboard", dt.datetime(2025, 1, 2), empty_board),
        ("site/c.whiteboard", dt.datetime(2025, 1, 3), good[:40]),
        ("site/d.whiteboard", dt.datetime(2025, 1, 3), b"\xff\xfe{}"),
        ("site/e.whiteboard", dt.datetime(2025, 1, 3), b'{"space": {}}'),
        ("site/x/notes.MD", dt.datetime(2025, 1, 4), b"line1\nline2\n"),
        ("top.txt", dt.datetime(2025, 1, 5), b""),
        ("site/copy.md", dt.datetime(2025, 1, 6), b"line1\nline2\n"),
    ], SCHEMAS["share_files"])
    arts, bad = share_src.board_scan(files)
    assert sorted((r.path, r.pos, r.n_control_points) for r in arts.collect()) == \
        [("site/a.whiteboard", 0, 1), ("site/a.whiteboard", 1, 0)]
    assert {r.path for r in bad.collect()} == {"site/c.whiteboard", "site/d.whiteboard", "site/e.whiteboard"}
    summ = {r.path: r for r in share_ops.board_artifact_summary(files).collect()}
    assert summ["site/a.whiteboard"].total_area == 6.0 and summ["site/b.whiteboard"].n_artifacts == 0
    docs = {r.path: r for r in share_src.document_scan(files).collect()}
    assert docs["site/x/notes.MD"].extension == "md" and docs["site/x/notes.MD"].n_lines == 2
    assert docs["site/d.whiteboard"].valid_utf8 is False and docs["site/d.whiteboard"].text is None
    assert docs["top.txt"].folder == "" and docs["top.txt"].size == 0
    dup = {r.path: r.first_path for r in share_ops.share_duplicate_content(files).collect()}
    assert dup == {"site/x/notes.MD": "site/copy.md", "site/copy.md": "site/copy.md"}


def test_attendance_reports_on_counted_rows(spark):
    loaded = "2024-04-02 06:00:00"
    long_days = [("Ann", f"2024-03-{day:02d}", "08:00", "18:00", "a.csv", loaded) for day in (6, 7, 8)]
    clean, _ = attendance_scan(punches(spark, [
        ("Ann", "2024-03-04", "09:00", "19:00", "a.csv", loaded),  # on time to the minute
        ("Ann", "2024-03-05", "09:01", "17:29", "a.csv", loaded),  # late and early by a minute
        *long_days,
        ("Ann", "2024-03-31", "09:30", "", "a.csv", loaded),  # Sunday, no clock-out
        ("Ann", "2024-04-01", "22:00", "06:00", "a.csv", loaded),  # past midnight
        ("Bo", "2024-03-05", "08:00", None, "a.csv", loaded),
    ]))
    clean = clean.persist()
    months = {(r.name, r.month.isoformat()): tuple(r)[2:] for r in ops.attendance_summary(clean).collect()}
    assert months == {("ann", "2024-03-01"): (6, 2908, 2, 1), ("ann", "2024-04-01"): (1, 480, 1, 1), ("bo", "2024-03-01"): (1, 0, 0, 0)}
    weeks = {(r.name, r.week_start.isoformat()): tuple(r)[2:] for r in ops.weekly_overtime(clean).collect()}
    assert weeks == {("ann", "2024-03-04"): (5, 2908, 508), ("ann", "2024-03-25"): (1, 0, 0),
                     ("ann", "2024-04-01"): (1, 480, 0), ("bo", "2024-03-04"): (1, 0, 0)}
    shifts = ops.approx_shift_percentiles(clean).collect()
    assert [(r.name, r.n, r.p90) for r in shifts] == [("ann", 6, 600)] and shifts[0].p50 in (508, 600)
    roster = spark.createDataFrame([(" ANN", "Tue"), ("Ann", "Tue"), ("Ann", "Mon"), ("bo", "Mon"), ("Bo", "Fri"), ("Zed", "Mon")],
                                   "name string, weekday string")
    absent = sorted((r.name, r.work_date.isoformat(), r.weekday) for r in ops.oncall_absent_days(roster, clean).collect())
    assert absent == [("bo", "2024-03-04", "Mon"), ("bo", "2024-03-08", "Fri"), ("bo", "2024-04-01", "Mon")]
    clean.unpersist()


def test_file_audit_counts_repeats_and_unreadable_cells(spark):
    early, late = "2024-03-05 06:00:00", "2024-03-06 06:00:00"
    audit = ops.attendance_file_audit(punches(spark, [
        ("Ann  Lee", "2024-03-04", "09:00", "17:00", "f", early),
        ("Ann  Lee", "2024-03-04", "09:00", "17:00", "f", early),
        ("ann lee", " 2024-03-05 ", "9:00", "17:00", "f", late),
        ("Bo", "2024-02-30", "09:00", None, "f", late),
        ("Bo", None, "09:00", "17:00", "f", late),
    ])).select("source_file", "n_rows", "n_repeated", "bad_dates", "bad_times", "n_people", "first_loaded", "last_loaded").collect()
    assert [tuple(r) for r in audit] == [("f", 5, 1, 2, 2, 2, dt.datetime.fromisoformat(early), dt.datetime.fromisoformat(late))]
