"""Declared schemas of the back-office tables and a reader that applies them.

Tables are stored as Parquet, one folder or file per table, under a common
base folder (``<base>/<table>.parquet``).  Reading with a declared schema keeps
identifiers with leading zeros as strings, money as exact decimals and binds
columns by name, so a reordered file reads the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DateType()
_TS = T.TimestampType()
MONEY = T.DecimalType(12, 2)
PCT = T.DecimalType(5, 2)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The 25 text cells of an employee sheet row, in sheet order.
PERSONNEL_TEXT_COLUMNS = [
    "name", "gender", "age", "role", "last_name", "first_name", "middle_initial",
    "other_last_names", "street", "apt", "city", "state", "zip", "birth_date", "ssn",
    "email", "phone", "status", "a_number", "i94_number", "passport", "country",
    "expiry_date", "signature", "signed_date",
]

SCHEMAS: dict[str, T.StructType] = {
    "products": _schema(("product_id", _S), ("name", _S), ("category", _S),
                        ("unit_price", MONEY), ("unit_cost", MONEY), ("supplier", _S)),
    "stock_levels": _schema(("product_id", _S), ("quantity_in_stock", _L),
                            ("reorder_point", _L), ("last_restocked", _D)),
    "shop_customers": _schema(("customer_id", _L), ("name", _S), ("email", _S),
                              ("shipping_address", _S)),
    "shop_orders": _schema(("order_id", _L), ("customer_id", _L), ("order_date", _D),
                           ("payment_status", _S), ("total_amount", MONEY), ("updated_at", _TS)),
    "order_lines": _schema(("order_id", _L), ("line_no", _I), ("product_id", _S),
                           ("quantity", _L), ("unit_price", MONEY)),
    "order_refunds": _schema(("refund_id", _L), ("order_id", _L), ("line_no", _I), ("quantity", _L),
                             ("amount", MONEY), ("refunded_at", _TS)),
    "personnel": _schema(("record_no", _L), *[(c, _S) for c in PERSONNEL_TEXT_COLUMNS],
                         ("n_cells", _I)),
    "salary_sheet": _schema(("name", _S), ("job_title", _S), ("salary", MONEY), ("email", _S)),
    "raise_sheet": _schema(("name", _S), ("job_title", _S), ("salary", MONEY), ("pct", PCT),
                           ("new_salary", MONEY), ("email", _S)),
    "punches": _schema(("name", _S), ("work_date", _S), ("clock_in", _S), ("clock_out", _S),
                       ("source_file", _S), ("loaded_at", _TS)),
    "shift_plans": _schema(("plan_id", _L), ("name", _S), ("valid_from", _D),
                           ("days", T.ArrayType(_schema(("weekday", _S), ("start_time", _S), ("end_time", _S))))),
    "roster_lines": _schema(("source_file", _S), ("line_no", _I), ("line", _S)),
    "share_files": _schema(("path", _S), ("modified_at", _TS), ("content", T.BinaryType())),
    "sheet_files": _schema(("path", _S), ("loaded_at", _TS), ("content", T.BinaryType())),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table under ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_stream(spark: SparkSession, source_dir: str, name: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Watch ``source_dir`` (recursively) for new Parquet files of table ``name``.

    Each new file is picked up exactly once; which files were taken is kept in
    the streaming query's checkpoint, so a restarted query resumes where it
    stopped.  ``file_glob`` narrows the files taken (for a folder that holds
    several tables, ``f"{name}.parquet"``).
    """
    reader = (spark.readStream.schema(SCHEMAS[name])
              .option("recursiveFileLookup", "true"))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


class Tables:
    """Lazy access to the tables of one base folder: ``Tables(spark, d).order_lines``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
