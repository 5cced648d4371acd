"""Structured Streaming jobs that take in back-office files as they land.

Every loader follows one pattern.  ``readStream`` picks up each new Parquet file of a landing folder exactly
once; progress lives in the query's checkpoint.  Each micro-batch is cleaned, reduced to one row per key where
that loses nothing, and appended as plain Parquet under ``<location>/<table>/batch=<id>``.  A batch that
is run again after a failure replaces its own folder with the same rows.

The tables are read by the functions named like them.  They take the newest row per key with the aggregations
of the batch jobs, by the rows' own times and numbers.  So files may arrive in any order and more than
once, and no state grows in the stream.  A loader that starts again with the same location resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.dates import iso_date
from tillbook.functions.status import status_code, status_matched
from tillbook.functions.text import form_file_name
from tillbook.operators import personnel_checks
from tillbook.operators.forms import form_outcomes, payload_column, with_status
from tillbook.operators.receivables import pending_balances
from tillbook.operators.retail import daily_product_units
from tillbook.operators.workforce import daily_presence
from tillbook.sources.attendance import attendance_scan, latest_per_person_day
from tillbook.sources.personnel import well_formed
from tillbook.sources.retail import LINE_COLUMNS, current_orders
from tillbook.sources.tables import SCHEMAS, read_stream

# A day's attendance is closed so many days after it.
CLOSE_AFTER_DAYS = 3


@dataclass
class StreamSource:
    """Where a job's input lands: a folder, optionally narrowed to matching file names."""
    folder: str
    file_glob: str | None = None
    max_files_per_trigger: int | None = None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return read_stream(spark, self.folder, table, self.file_glob, self.max_files_per_trigger)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


_STRING, _LONG, _DATE = T.StringType(), T.LongType(), T.DateType()
ATTENDANCE = _schema(("name", _STRING), ("work_date", _DATE), ("clock_in", _STRING), ("clock_out", _STRING),
                     ("source_file", _STRING), ("loaded_at", T.TimestampType()))
FORMS = _schema(("file_name", _STRING), ("row_id", _LONG), ("n_records", _LONG), ("status_code", _STRING),
                ("status_matched", T.BooleanType()), ("payload", _STRING))
RECORDS = _schema(("record_no", _LONG), ("first_name", _STRING), ("last_name", _STRING), ("email", _STRING), ("status", _STRING), ("n_cells", T.IntegerType()))
OUTCOMES = _schema(("record_no", _LONG), ("ok", T.BooleanType()), ("reason", _STRING))


def _appended(spark: SparkSession, location: str, table: str, schema: T.StructType) -> DataFrame:
    """All rows appended to a table so far, with the ``batch`` that brought them."""
    return spark.read.schema(T.StructType([*schema.fields, T.StructField("batch", _LONG)])).parquet(f"{location}/{table}")


def _start(stream: DataFrame, location: str, name: str, tables: dict[str, T.StructType],
           rows_of: Callable[[DataFrame, int], dict[str, DataFrame]], available_now: bool) -> StreamingQuery:
    """Append what ``rows_of`` makes of each micro-batch to ``tables`` under ``location``."""
    for table, schema in tables.items():  # a table can be read before anything has landed
        stream.sparkSession.createDataFrame([], schema).write.mode("overwrite").parquet(f"{location}/{table}/batch=-1")

    def append(batch: DataFrame, batch_id: int) -> None:
        for table, rows in rows_of(batch, batch_id).items():
            rows.write.mode("overwrite").parquet(f"{location}/{table}/batch={batch_id}")

    writer = stream.writeStream.foreachBatch(append).option("checkpointLocation", f"{location}/_progress/{name}")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


# ---------------------------------------------------------------- orders and lines


def start_orders(spark: SparkSession, source: StreamSource, location: str, available_now: bool = True) -> StreamingQuery:
    """Take in the order change feed; exact repeats within a micro-batch are dropped."""
    return _start(source.read(spark, "shop_orders"), location, "orders", {"orders": SCHEMAS["shop_orders"]},
                  lambda batch, _: {"orders": batch.distinct()}, available_now)


def start_lines(spark: SparkSession, source: StreamSource, location: str, available_now: bool = True) -> StreamingQuery:
    """Take in order lines, which may arrive before their orders."""
    return _start(source.read(spark, "order_lines"), location, "lines", {"lines": SCHEMAS["order_lines"]},
                  lambda batch, _: {"lines": batch.select(*LINE_COLUMNS).distinct()}, available_now)


def merged_orders(spark: SparkSession, location: str) -> DataFrame:
    """The newest version of every order taken in, and how many versions there were."""
    return current_orders(_appended(spark, location, "orders", SCHEMAS["shop_orders"]), with_versions=True)


def balances(spark: SparkSession, location: str) -> DataFrame:
    """Open pending payments per customer, by the newest version of each order."""
    return pending_balances(_appended(spark, location, "orders", SCHEMAS["shop_orders"]))


def daily_units(spark: SparkSession, location: str) -> DataFrame:
    """Units and lines per order day and product; a line counts once its order is there."""
    return daily_product_units(_appended(spark, location, "lines", SCHEMAS["order_lines"]), _appended(spark, location, "orders", SCHEMAS["shop_orders"]))


# ---------------------------------------------------------------- attendance


def start_attendance(spark: SparkSession, source: StreamSource, location: str, available_now: bool = True) -> StreamingQuery:
    """Take in attendance files: one row per person and day of a micro-batch; impossible dates go to a quarantine."""
    quarantine = _schema(("source_file", _STRING), ("work_date", _STRING), ("name", _STRING), ("reason", _STRING))
    return _start(source.read(spark, "punches"), location, "attendance", {"attendance": ATTENDANCE, "quarantine": quarantine},
                  lambda batch, _: dict(zip(("attendance", "quarantine"), attendance_scan(batch))), available_now)


def attendance(spark: SparkSession, location: str) -> DataFrame:
    """The clean attendance table: late files and corrections replace earlier rows, whenever they arrive."""
    return latest_per_person_day(_appended(spark, location, "attendance", ATTENDANCE))


def start_presence(spark: SparkSession, source: StreamSource, location: str, available_now: bool = True) -> StreamingQuery:
    """Take in attendance rows that were loaded before their day closed, midnight UTC three days after it; others are dropped."""
    closes = F.timestamp_seconds((F.unix_date(iso_date("work_date")) + CLOSE_AFTER_DAYS).cast("long") * 86400)
    in_time = lambda batch, _: {"presence": attendance_scan(batch.where(F.col("loaded_at") < closes))[0]}
    return _start(source.read(spark, "punches"), location, "presence", {"presence": ATTENDANCE}, in_time, available_now)


def presence(spark: SparkSession, location: str) -> DataFrame:
    """People present, late and without clock-out on each day."""
    return daily_presence(latest_per_person_day(_appended(spark, location, "presence", ATTENDANCE)))


# ---------------------------------------------------------------- personnel


def start_forms(spark: SparkSession, source: StreamSource, location: str, available_now: bool = True) -> StreamingQuery:
    """Make employment forms of personnel records as they arrive, numbered above all earlier ones.

    Records up to the greatest number seen in earlier micro-batches have been handled and are skipped.  For each
    file name a micro-batch appends the form of its last record, and how many records had that name.
    """
    def rows_of(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        seen = _appended(spark, location, "outcomes", OUTCOMES).where(F.col("batch") < batch_id).agg(F.max("record_no")).first()[0]
        fresh = batch if seen is None else batch.where(F.col("record_no") > seen)
        records = well_formed(fresh).withColumn("file_name", form_file_name())
        names = records.groupBy("file_name").agg(F.max("record_no").alias("row_id"), F.count(F.lit(1)).alias("n_records"))
        last = records.withColumnRenamed("record_no", "row_id").join(names, ["file_name", "row_id"])
        forms = with_status(last).select("file_name", "row_id", "n_records", F.col("_code").alias("status_code"),
                                         status_matched("status").alias("status_matched"), payload_column().alias("payload"))
        return {"forms": forms, "outcomes": form_outcomes(fresh)}

    return _start(source.read(spark, "personnel"), location, "forms", {"forms": FORMS, "outcomes": OUTCOMES}, rows_of, available_now)


def forms(spark: SparkSession, location: str) -> DataFrame:
    """One form per file name, of its last record, with the number of records that had the name."""
    kept = [F.max_by(name, "row_id").alias(name) for name in ("status_code", "status_matched", "payload")]
    return (_appended(spark, location, "forms", FORMS).groupBy("file_name")
            .agg(F.max("row_id").alias("row_id"), F.sum("n_records").alias("n_records"), *kept))


def start_master(spark: SparkSession, source: StreamSource, location: str, available_now: bool = True) -> StreamingQuery:
    """Take in personnel records for the employee master, in any order."""
    return _start(source.read(spark, "personnel"), location, "master", {"records": RECORDS},
                  lambda batch, _: {"records": batch.select(*RECORDS.fieldNames())}, available_now)


def master(spark: SparkSession, location: str) -> DataFrame:
    """The employee master: the newest record of each email address, and how many there were."""
    return personnel_checks.employee_master(_appended(spark, location, "records", RECORDS).drop("batch").distinct())
