"""Jobs over the raw files that shops and teams deliver: import, quarantine and answers."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import personnel_checks as checks
from tillbook.operators.shops import EXPORTS, file_name, shop_answers
from tillbook.session import build_session, fresh_location
from tillbook.sources.sheets import personnel_records, quarantine, sheet_records
from tillbook.sources.tables import Tables


def _split(files: DataFrame, output_dir: str) -> DataFrame:
    """Split files once; write their records and the quarantine, and return the records as read back."""
    spark = files.sparkSession
    sheet_records(files).withColumn("file", file_name("path")).write.mode("overwrite").partitionBy("file").parquet(f"{output_dir}/records")
    records = spark.read.schema("path string, record_no long, names array<string>, cells array<string>, problem string, file string").parquet(f"{output_dir}/records")
    quarantine(records).write.mode("overwrite").parquet(f"{output_dir}/quarantine")
    return records


def run_personnel_import(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Import every personnel.csv: write the text records and a quarantine of damaged records and files."""
    files = Tables(spark, input_dir).sheet_files.where(file_name("path") == "personnel.csv")
    personnel_records(_split(files, output_dir)).write.mode("overwrite").parquet(f"{output_dir}/personnel")
    return spark.read.parquet(f"{output_dir}/personnel")


def run_shop_answers(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Answer the standing questions of every shop from its export files: write the answer sheets and a quarantine."""
    files = Tables(spark, input_dir).sheet_files.where(file_name("path").isin(*EXPORTS))
    shop_answers(files, _split(files, output_dir)).write.mode("overwrite").parquet(f"{output_dir}/answer_sheets")
    return spark.read.parquet(f"{output_dir}/answer_sheets")


def personnel_sheet_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text records of all personnel files, imported into a fresh folder."""
    return run_personnel_import(spark, base_dir, fresh_location(spark, "personnel-sheets"))


def shop_export_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The answers of all shops, written into a fresh folder."""
    return run_shop_answers(spark, base_dir, fresh_location(spark, "shop-answers"))


def personnel_sheet_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the personnel sheets of the teams add to, lack of or change in the central personnel table."""
    tables = Tables(spark, base_dir)
    files = tables.sheet_files.where(file_name("path") == "personnel.csv")
    return checks.personnel_sheet_changes(sheet_records(files), files, tables.personnel)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Import raw personnel files or answer the shops' standing questions.")
    parser.add_argument("job", choices=["personnel", "answers"])
    parser.add_argument("--input", required=True, help="folder holding sheet_files.parquet")
    parser.add_argument("--output", required=True, help="folder for the results and the quarantine")
    args = parser.parse_args(argv)
    run = {"personnel": run_personnel_import, "answers": run_shop_answers}[args.job]
    run(build_session(), args.input, args.output)


if __name__ == "__main__":
    main()
