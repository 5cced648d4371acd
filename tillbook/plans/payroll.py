"""Payroll jobs over a folder of tables, and the submitted raise run."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import payroll as ops
from tillbook.session import build_session, fresh_location
from tillbook.sources.tables import Tables


def salary_scan(spark, base_dir):
    return ops.salary_scan(Tables(spark, base_dir).salary_sheet)[0]


def salary_quarantine(spark, base_dir):
    """Payroll rows without salary or email, and all rows of conflicting email keys."""
    return ops.salary_scan(Tables(spark, base_dir).salary_sheet)[1]


def salary_raise(spark, base_dir):
    t = Tables(spark, base_dir)
    return ops.salary_raise(t.salary_sheet, t.raise_sheet)


def salary_raise_audit(spark, base_dir):
    return ops.salary_raise_audit(Tables(spark, base_dir).raise_sheet)


def raise_stale_base(spark, base_dir):
    t = Tables(spark, base_dir)
    return ops.raise_stale_base(t.raise_sheet, t.salary_sheet)


def salary_band_stats(spark, base_dir):
    return ops.salary_band_stats(Tables(spark, base_dir).salary_sheet)


def raise_budget_by_title(spark, base_dir):
    t = Tables(spark, base_dir)
    return ops.raise_budget_by_title(t.salary_sheet, t.raise_sheet)


def run_raise_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Apply the raise sheet: write the new payroll, the audit exceptions and the quarantine."""
    t = Tables(spark, input_dir)
    _, quarantine = ops.salary_scan(t.salary_sheet)
    quarantine.write.mode("overwrite").parquet(f"{output_dir}/quarantine")
    new_payroll = ops.payroll_raise(t.salary_sheet, t.raise_sheet)
    new_payroll.write.mode("overwrite").parquet(f"{output_dir}/payroll")
    written = spark.read.parquet(f"{output_dir}/payroll")
    written.filter(F.col("audit_ok") == F.lit(False)).write.mode("overwrite").parquet(
        f"{output_dir}/audit_exceptions")
    return written


def payroll_raise_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the raise job into a fresh folder and return the new payroll table."""
    return run_raise_job(spark, base_dir, fresh_location(spark, "raise-run"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Apply the raise worksheet to the payroll sheet.")
    parser.add_argument("--input", required=True, help="folder holding salary_sheet and raise_sheet")
    parser.add_argument("--output", required=True, help="folder for the new payroll and audit")
    args = parser.parse_args(argv)
    run_raise_job(build_session(), args.input, args.output)


if __name__ == "__main__":
    main()
