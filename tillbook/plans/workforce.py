"""Attendance, roster and shared-folder jobs over a folder of tables."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import directory, schedules
from tillbook.operators import share as share_ops
from tillbook.operators import workforce as ops
from tillbook.session import build_session, fresh_location
from tillbook.sources import share as share_src
from tillbook.sources.attendance import attendance_scan as _scan
from tillbook.sources.attendance import roster_scan as _roster
from tillbook.sources.tables import Tables


def _attendance(spark, base_dir) -> DataFrame:
    return _scan(Tables(spark, base_dir).punches)[0]


def _roster_rows(spark, base_dir) -> DataFrame:
    return _roster(Tables(spark, base_dir).roster_lines)[0]


def attendance_scan(spark, base_dir):
    """The clean attendance table, written and read back."""
    return run_attendance_job(spark, base_dir, fresh_location(spark, "attendance"))


def attendance_quarantine(spark, base_dir):
    """Punches whose work date is not a real ISO date, with file and raw value."""
    return _scan(Tables(spark, base_dir).punches)[1]


def shift_minutes(spark, base_dir):
    return ops.shift_minutes(_attendance(spark, base_dir))


def punctuality_flags(spark, base_dir):
    return ops.punctuality_flags(_attendance(spark, base_dir))


def attendance_summary(spark, base_dir):
    return ops.attendance_summary(_attendance(spark, base_dir))


def attendance_absences(spark, base_dir):
    return ops.attendance_absences(_attendance(spark, base_dir))


def shift_coverage_by_hour(spark, base_dir):
    return ops.shift_coverage_by_hour(_attendance(spark, base_dir))


def late_streaks(spark, base_dir):
    return ops.late_streaks(_attendance(spark, base_dir))


def weekly_overtime(spark, base_dir):
    return ops.weekly_overtime(_attendance(spark, base_dir))


def approx_shift_percentiles(spark, base_dir):
    return ops.approx_shift_percentiles(_attendance(spark, base_dir))


def attendance_file_audit(spark, base_dir):
    return ops.attendance_file_audit(Tables(spark, base_dir).punches)


def roster_scan(spark, base_dir):
    return _roster_rows(spark, base_dir)


def roster_quarantine(spark, base_dir):
    """Roster lines that are empty, lack a colon or name an unknown day, with file and line."""
    return _roster(Tables(spark, base_dir).roster_lines)[1]


def oncall_coverage(spark, base_dir):
    return ops.oncall_coverage(_roster_rows(spark, base_dir))


def oncall_absent_days(spark, base_dir):
    return ops.oncall_absent_days(_roster_rows(spark, base_dir), _attendance(spark, base_dir))


def schedule_adherence(spark, base_dir):
    return schedules.schedule_adherence(Tables(spark, base_dir).shift_plans, _attendance(spark, base_dir))


def employee_directory(spark, base_dir):
    t = Tables(spark, base_dir)
    return directory.employee_directory(t.salary_sheet, t.personnel, _attendance(spark, base_dir), _roster_rows(spark, base_dir))


def document_scan(spark, base_dir):
    return share_src.document_scan(Tables(spark, base_dir).share_files)


def board_scan(spark, base_dir):
    return share_src.board_scan(Tables(spark, base_dir).share_files)[0]


def board_quarantine(spark, base_dir):
    """Whiteboard files that are not UTF-8 JSON with an artifacts array, with the reason."""
    return share_src.board_scan(Tables(spark, base_dir).share_files)[1]


def board_artifact_summary(spark, base_dir):
    return share_ops.board_artifact_summary(Tables(spark, base_dir).share_files)


def share_folder_inventory(spark, base_dir):
    return share_ops.share_folder_inventory(Tables(spark, base_dir).share_files)


def share_duplicate_content(spark, base_dir):
    return share_ops.share_duplicate_content(Tables(spark, base_dir).share_files)


def share_word_index(spark, base_dir):
    return share_ops.share_word_index(Tables(spark, base_dir).share_files)


def run_attendance_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Clean every attendance file: write the attendance table and the quarantine."""
    clean, quarantine = _scan(Tables(spark, input_dir).punches)
    quarantine.write.mode("overwrite").parquet(f"{output_dir}/quarantine")
    clean.write.mode("overwrite").parquet(f"{output_dir}/attendance")
    return spark.read.parquet(f"{output_dir}/attendance")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Load attendance files into the clean table.")
    parser.add_argument("--input", required=True, help="folder holding punches.parquet")
    parser.add_argument("--output", required=True, help="folder for attendance and quarantine")
    args = parser.parse_args(argv)
    run_attendance_job(build_session(), args.input, args.output)


if __name__ == "__main__":
    main()
