"""Raw comma-separated files held in a table, split into records and bound to columns.

A file is one row: its path and its bytes.  Files differ in line ends, in the order of their columns and
in how they quote, and some are damaged.  Each file's own header names its cells.  What cannot be
read is kept apart with its place and a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.functions.dates import iso_date
from tillbook.functions.text import strip_ws
from tillbook.sources.tables import PERSONNEL_TEXT_COLUMNS, SCHEMAS

# A quoted cell may hold commas and line breaks, and '""' for a quote; without its closing quote it runs
# to the end of the file.  Text after the closing quote belongs to the cell.  A carriage return
# ends a record only before a line feed.  No part gives back what it took, so long cells are safe.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+(?:"|\z)'
_PLAIN = r"[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+"
CELL = f"(?:{_QUOTED})?+{_PLAIN}"
RECORD = rf"({CELL}(?:,{CELL})*+)(?:\r?\n|\z)"
QUOTED_PARTS = r'(?s)\A"([^"]*+(?:""[^"]*+)*+)"?+(.*)\z'

NOT_UTF8 = "not UTF-8"


def split_records(text: Column) -> Column:
    """The records of a CSV text, as written; empty lines are none."""
    return F.filter(F.regexp_extract_all(text, F.lit(RECORD), F.lit(1)), lambda record: record != "")


def split_cells(record: Column) -> Column:
    """The cells of a CSV record, without their quotes and otherwise unchanged."""
    part = lambda cell, at: F.regexp_extract(cell, QUOTED_PARTS, at)
    unquoted = lambda cell: F.concat(F.replace(part(cell, 1), F.lit('""'), F.lit('"')), part(cell, 2))
    cells = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({CELL})"), F.lit(1))
    return F.transform(cells, lambda cell: F.when(cell.startswith('"'), unquoted(cell)).otherwise(cell))


def sheet_records(files: DataFrame) -> DataFrame:
    """Every record below the headers of ``files`` (path, content): path, record_no, names, cells, problem.

    ``record_no`` counts a file's records from 1, whether they can be used or not.  ``problem`` is null for a
    record with as many cells as the header, else 'short record' or 'long record'.  A file that is
    not UTF-8 gives a single row with that problem and no number.
    """
    text = F.col("content").cast("string")
    lines = files.select("path", F.when(F.is_valid_utf8(text), split_records(text)).otherwise(F.array(F.lit(None).cast("string"))).alias("lines"))
    records = (lines.select("path", split_cells(F.get("lines", F.lit(0))).alias("names"), F.posexplode("lines").alias("at", "line"))
               .where("at > 0 OR line IS NULL").withColumn("cells", split_cells(F.col("line"))))
    extra = F.size("cells") - F.size("names")
    problem = F.when(F.col("line").isNull(), NOT_UTF8).when(extra < 0, "short record").when(extra > 0, "long record")
    number = F.when(F.col("line").isNotNull(), F.col("at")).cast("long")
    return records.select("path", number.alias("record_no"), "names", "cells", problem.alias("problem"))


def quarantine(records: DataFrame) -> DataFrame:
    """Where and why records or whole files could not be used: path, record_no, reason."""
    return records.where("problem IS NOT NULL").select("path", "record_no", F.col("problem").alias("reason"))


def cell_named(name: str) -> Column:
    """The record's cell under the header ``name``; '' if the header lacks it."""
    at = F.array_position("names", F.lit(name)).cast("int")
    return F.when(at > 0, F.get("cells", at - 1)).otherwise(F.lit(""))


def typed_records(records: DataFrame, table: str) -> DataFrame:
    """Usable records with the columns of ``table``: texts as written, numbers and dates from trimmed text.

    A number or date that is empty or cannot be read is null.  Columns that no header names can be
    ignored by the caller.
    """
    def value(field: T.StructField) -> Column:
        cell = cell_named(field.name)
        if isinstance(field.dataType, T.StringType):
            return cell
        if isinstance(field.dataType, T.DateType):
            return iso_date(cell)
        return strip_ws(cell).try_cast(field.dataType)

    usable = records.where("problem IS NULL")
    return usable.select("path", "record_no", *[value(field).alias(field.name) for field in SCHEMAS[table]])


def personnel_records(records: DataFrame) -> DataFrame:
    """Usable personnel records as text: path, record_no and the 25 columns of the personnel sheet."""
    return records.where("problem IS NULL").select("path", "record_no", *[cell_named(name).alias(name) for name in PERSONNEL_TEXT_COLUMNS])
