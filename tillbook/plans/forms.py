"""Personnel and employment-form jobs over a folder of tables.

Every function takes a session and the folder holding the tables and returns
a DataFrame.  ``run_form_job`` is the submitted job: it writes the forms table,
per-record outcomes, the quarantine and the run summary to an output folder.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import forms as ops
from tillbook.operators import personnel_checks as checks
from tillbook.operators.payroll import payroll_personnel_reconcile as _reconcile
from tillbook.session import build_session, fresh_location
from tillbook.sources.files import read_personnel_csv
from tillbook.sources.personnel import personnel_scan as _scan
from tillbook.sources.personnel import well_formed, well_formed_stored
from tillbook.sources.tables import read_table


def _personnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "personnel")


def personnel_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    return _scan(_personnel(spark, base_dir))[0]


def personnel_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sheet rows with a wrong number of cells: record_no and reason."""
    return _scan(_personnel(spark, base_dir))[1]


def status_classify(spark, base_dir):
    return ops.status_classify(_personnel(spark, base_dir))


def personnel_contact_clean(spark, base_dir):
    return ops.personnel_contact_clean(_personnel(spark, base_dir))


def form_base_fields(spark, base_dir):
    return ops.form_base_fields(_personnel(spark, base_dir))


def form_status_fields(spark, base_dir):
    return ops.form_status_fields(_personnel(spark, base_dir))


def form_field_rows(spark, base_dir):
    return ops.form_field_rows(_personnel(spark, base_dir))


def form_payloads(spark, base_dir):
    return ops.form_payloads(_personnel(spark, base_dir))


def form_latest_per_file(spark, base_dir):
    return ops.form_latest_per_file(_personnel(spark, base_dir))


def form_outcomes(spark, base_dir):
    return ops.form_outcomes(_personnel(spark, base_dir))


def form_run_summary(spark, base_dir):
    return ops.form_run_summary(_personnel(spark, base_dir))


def form_manifest(spark, base_dir):
    return ops.form_manifest(_personnel(spark, base_dir))


def normalize_phones(spark, base_dir):
    recs = well_formed(_personnel(spark, base_dir)).select("record_no", "phone")
    return ops.normalize_phones(recs, ["phone"])


def normalize_ssns(spark, base_dir):
    recs = well_formed(_personnel(spark, base_dir)).select("record_no", "ssn")
    return ops.normalize_ssns(recs, ["ssn"])


def compact_dates(spark, base_dir):
    recs = well_formed(_personnel(spark, base_dir)).select(
        "record_no", "birth_date", "signed_date", "expiry_date")
    return ops.compact_dates(recs, ["birth_date", "signed_date", "expiry_date"])


def status_checkbox(spark, base_dir):
    return ops.status_checkbox(_personnel(spark, base_dir))


def resident_fields(spark, base_dir):
    return ops.resident_fields(_personnel(spark, base_dir))


def authorized_fields(spark, base_dir):
    return ops.authorized_fields(_personnel(spark, base_dir))


def passport_field(spark, base_dir):
    return ops.passport_field(_personnel(spark, base_dir))


def form_file_names(spark, base_dir):
    return ops.form_file_names(_personnel(spark, base_dir))


def form_pipeline(spark, base_dir):
    """The form run computed without writing: one payload per output file name."""
    return ops.form_run(_personnel(spark, base_dir))


def escape_field_values(spark, base_dir):
    return ops.escape_field_values(_personnel(spark, base_dir))


def work_authorization_expiry(spark, base_dir):
    return checks.work_authorization_expiry(_personnel(spark, base_dir))


def personnel_duplicate_ssn(spark, base_dir):
    return checks.personnel_duplicate_ssn(_personnel(spark, base_dir))


def age_birth_mismatch(spark, base_dir):
    return checks.age_birth_mismatch(_personnel(spark, base_dir))


def personnel_quality_report(spark, base_dir):
    return checks.personnel_quality_report(_personnel(spark, base_dir))


def form_completeness_check(spark, base_dir):
    return checks.form_completeness_check(_personnel(spark, base_dir))


def headcount_by_state_status(spark, base_dir):
    return checks.headcount_by_state_status(_personnel(spark, base_dir))


def employee_identity_clusters(spark, base_dir):
    return checks.employee_identity_clusters(_personnel(spark, base_dir))


def payroll_personnel_reconcile(spark, base_dir):
    return _reconcile(read_table(spark, base_dir, "salary_sheet"),
                      well_formed_stored(_personnel(spark, base_dir)))


# ---------------------------------------------------------------- the form run


FORMS_TABLE = "forms"
OUTCOMES_TABLE = "outcomes"
QUARANTINE_TABLE = "quarantine"
SUMMARY_TABLE = "summary"


def write_forms(forms: DataFrame, path: str) -> DataFrame:
    """Replace the forms table at ``path`` with ``forms`` and return it as read back.

    ``file_name`` is data, never part of a storage path.  Overwrite mode makes
    a rerun leave exactly the new contents.
    """
    forms.write.mode("overwrite").parquet(path)
    return forms.sparkSession.read.parquet(path)


def run_form_job(spark: SparkSession, input_dir: str, output_dir: str,
                 sheet_csv: str | None = None) -> DataFrame:
    """The whole form run: forms, outcomes, quarantine and summary under ``output_dir``.

    The sheet is the ``personnel`` table under ``input_dir``, or HR sheet CSV
    files at ``sheet_csv`` read by header name.
    """
    personnel = read_personnel_csv(spark, sheet_csv) if sheet_csv else _personnel(spark, input_dir)
    _, quarantine = _scan(personnel)
    quarantine.write.mode("overwrite").parquet(f"{output_dir}/{QUARANTINE_TABLE}")
    ops.form_outcomes(personnel).write.mode("overwrite").parquet(f"{output_dir}/{OUTCOMES_TABLE}")
    ops.form_run_summary(personnel).write.mode("overwrite").parquet(f"{output_dir}/{SUMMARY_TABLE}")
    return write_forms(ops.form_run(personnel), f"{output_dir}/{FORMS_TABLE}")


def i9_form_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the form job into a fresh folder under the shared folder; return the forms."""
    return run_form_job(spark, base_dir, fresh_location(spark, "form-run"))


def form_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Persist (file_name, payload) of the form run and read the table back."""
    forms = ops.form_run(_personnel(spark, base_dir)).select("file_name", "payload")
    return write_forms(forms, fresh_location(spark, "form-sink"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Fill employment-form payloads from the personnel sheet.")
    parser.add_argument("--input", help="folder holding personnel.parquet")
    parser.add_argument("--sheet-csv", help="HR sheet CSV file or folder, read instead of --input")
    parser.add_argument("--output", required=True, help="folder for forms, outcomes, summary")
    args = parser.parse_args(argv)
    if not (args.input or args.sheet_csv):
        parser.error("give --input or --sheet-csv")
    spark = build_session()
    run_form_job(spark, args.input, args.output, sheet_csv=args.sheet_csv)


if __name__ == "__main__":
    main()
