"""Readers for the raw files the back office keeps, producing the package's table shapes.

* HR sheet CSV            -> ``personnel``   (cells bound by header name, cell count kept)
* retail CSV exports      -> ``products``, ``shop_customers``, ``shop_orders``,
                             ``order_lines``, ``stock_levels`` (typed, bound by header name)
* payroll text sheets     -> ``salary_sheet``, ``raise_sheet`` (bound by position: the
                             payroll header names fewer columns than its rows hold)
* attendance CSV folder   -> ``punches``     (one row per line, file and load time kept)
* on-call roster texts    -> ``roster_lines`` (file and line number kept)
* a shared folder tree    -> ``share_files`` (path relative to the root, bytes, mtime)

All readers are distributed Spark reads: line positions come from a
range-partitioned ordering and each file's header is joined to its lines, so
no file passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.text import strip_ws
from tillbook.operators.common import sorted_positions
from tillbook.sources.tables import SCHEMAS

# Column headers of the HR sheet, in sheet order, and the names used here.
PERSONNEL_HEADERS = {
    "Name": "name",
    "Gender": "gender",
    "Age": "age",
    "Role": "role",
    "Last Name (Family Name)": "last_name",
    "First Name (Given Name)": "first_name",
    "Middle Initial (if any)": "middle_initial",
    "Other Last Names Used (if any)": "other_last_names",
    "Address (Street Number and Name)": "street",
    "Apt. Number (if any)": "apt",
    "City or Town": "city",
    "State": "state",
    "ZIP Code": "zip",
    "Date of Birth (mm/dd/yyyy)": "birth_date",
    "U.S. Social Security Number": "ssn",
    "Employee's Email Address": "email",
    "Employee's Telephone Number": "phone",
    "Citizenship/Immigration Status": "status",
    "USCIS A-Number": "a_number",
    "Form I-94 Admission Number": "i94_number",
    "Foreign Passport Number": "passport",
    "Country of Issuance": "country",
    "Expiration Date (mm/dd/yyyy)": "expiry_date",
    "Signature of Employee": "signature",
    "Today's Date (mm/dd/yyyy)": "signed_date",
}

# One CSV cell after its comma: quoted, with doubled quotes inside, or plain.
CELL = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'


def numbered_lines(spark: SparkSession, path: str, drop_blank: bool = True) -> DataFrame:
    """Text lines with their file and 1-based line number within the file.

    Line endings (LF or CRLF) are removed.  Splits of one file are read in
    order, so (file, split start, position in the task) orders the lines;
    positions are taken from a range-partitioned sort.
    """
    raw = (spark.read.option("recursiveFileLookup", "true").text(path)
           .select(F.col("value").alias("line"),
                   F.col("_metadata.file_path").alias("file_path"),
                   F.col("_metadata.file_block_start").alias("_start"),
                   F.col("_metadata.file_modification_time").alias("file_modified"),
                   F.monotonically_increasing_id().alias("_mid")))
    pos = sorted_positions(raw, [F.col("file_path"), F.col("_start"), F.col("_mid")], "_pos")
    first = pos.groupBy("file_path").agg(F.min("_pos").alias("_first"))
    out = (pos.join(first, "file_path")
           .withColumn("line_no", (F.col("_pos") - F.col("_first") + 1).cast("int"))
           .drop("_start", "_mid", "_pos", "_first"))
    if drop_blank:
        out = out.filter(F.regexp_replace("line", r"[\r\n]+$", "") != "")
    return out


def csv_cells(record: Column) -> Column:
    """The cells of one CSV record as text, however many there are; an empty cell is ''."""
    cells = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(CELL), F.lit(1))
    return F.transform(cells, lambda c: F.when(
        c.startswith('"'), F.replace(F.substring(c, F.lit(2), F.length(c) - 2), F.lit('""'), F.lit('"'))).otherwise(c))


def csv_records(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """CSV records as (file_path, file_modified, at, cells), without blank lines.

    ``at`` orders the records of a file.  With ``line_breaks``, quoted cells may
    hold line breaks, and one task reads each file; without, large files are split.
    """
    # Against a single column, a record of several cells is malformed, and Spark hands over its raw text.
    raw = (spark.read.schema("only STRING, record STRING").option("columnNameOfCorruptRecord", "record")
           .option("multiLine", line_breaks).option("escape", '"').csv(path)
           .select("only", "record", F.col("_metadata.file_path").alias("file_path"),
                   F.col("_metadata.file_modification_time").alias("file_modified"),
                   F.struct(F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("row")).alias("at")))
    cells = F.when(F.col("record").isNull(), F.array(F.coalesce("only", F.lit("")))).otherwise(csv_cells(F.col("record")))
    return raw.select("file_path", "file_modified", "at", cells.alias("cells"))


def _below_headers(records: DataFrame) -> DataFrame:
    """Records after the first of each file, with that one's cells as ``header``."""
    headers = records.groupBy("file_path").agg(F.min(F.struct("at", "cells")).alias("first"))
    return (records.join(headers, "file_path").where(F.col("at") > F.col("first.at"))
            .withColumn("header", F.transform("first.cells", lambda name: F.trim(name))).drop("first"))


def read_personnel_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read HR sheet CSV files (UTF-8, one header record each) into the ``personnel`` shape.

    Cells are bound to columns by each file's own header names, so column
    order may differ between files.  ``n_cells`` is the number of cells of
    the record, so short and long ones can be quarantined; ``record_no``
    follows file order (files in path order).  Quoted cells may hold line breaks.
    """
    body = sorted_positions(_below_headers(csv_records(spark, path)), [F.col("file_path"), F.col("at")], "record_no")
    # A cell that is there but empty is '', a cell past the record's end is NULL.
    cells = [_cell_under(F.col("header"), header).alias(name) for header, name in PERSONNEL_HEADERS.items()]
    return body.select(F.col("record_no").cast("long").alias("record_no"), *cells, F.size("cells").alias("n_cells"))


def _cell_under(header: Column, name: str) -> Column:
    """The record's cell in the column that ``header`` calls ``name``; NULL without one."""
    at = F.array_position(header, F.lit(name)).cast("int")
    return F.get("cells", at - 1)


def read_retail_csv(spark: SparkSession, path: str, table: str, line_breaks: bool = True) -> DataFrame:
    """Read a retail CSV export (header record, quoted commas) into ``table``'s typed shape.

    Columns are bound by each file's own header names (case-insensitive); values are cast with
    ``try_cast`` so a bad cell becomes NULL instead of failing the job.  An
    export without ``updated_at`` (an order snapshot) takes the file's
    modification time; one without ``line_no`` numbers lines by file order
    within each order.  Pass ``line_breaks=False`` for large exports whose cells
    hold no line breaks, so that many tasks share a file.
    """
    rows = _below_headers(csv_records(spark, path, line_breaks)).withColumn("header", F.transform("header", F.lower))
    has = lambda name: F.array_contains("header", name)
    out = []
    for f in SCHEMAS[table].fields:
        cell = F.nullif(_cell_under(F.col("header"), f.name), F.lit("")).try_cast(f.dataType)
        if f.name == "updated_at":
            cell = F.when(has("updated_at"), cell).otherwise(F.col("file_modified"))
        elif f.name == "line_no":
            order = Window.partitionBy(_cell_under(F.col("header"), "order_id")).orderBy("file_path", "at")
            cell = F.when(has("line_no"), cell).otherwise(F.row_number().over(order))
        out.append(cell.alias(f.name))
    return rows.select(*out)


def read_payroll_text(spark: SparkSession, path: str, layout: str = "salary_sheet") -> DataFrame:
    """Read a payroll text sheet into ``salary_sheet`` or ``raise_sheet``, by position.

    The payroll sheet's header names fewer columns than its rows hold, so
    cells are bound by position.  A file's first record is its header if it begins
    with "Name"; blank lines are skipped.
    """
    records = csv_records(spark, path)
    first = records.groupBy("file_path").agg(F.min("at").alias("first"))
    is_header = (F.col("at") == F.col("first")) & (F.lower(strip_ws(F.get("cells", F.lit(0)))) == "name")
    rows = records.join(first, "file_path").where(~is_header)
    cell = lambda at: F.nullif(F.rtrim(F.get("cells", F.lit(at))), F.lit(""))
    return rows.select(*[cell(at).try_cast(f.dataType).alias(f.name) for at, f in enumerate(SCHEMAS[layout].fields)])


def read_attendance_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of daily attendance CSVs into the ``punches`` shape.

    Values are kept as written (a ``", "`` delimiter leaves a leading space);
    the attendance scan trims them.  ``loaded_at`` is the file's modification
    time and ``source_file`` its path.
    """
    lines = numbered_lines(spark, path)
    firsts = lines.groupBy("file_path").agg(F.min("line_no").alias("_hdr"))
    schema = "name STRING, work_date STRING, clock_in STRING, clock_out STRING"
    body = (lines.join(firsts, "file_path")
            .filter(F.col("line_no") > F.col("_hdr"))
            .select(F.from_csv(F.regexp_replace("line", r"[\r\n]+$", ""), F.lit(schema),
                               {"nullValue": "\u0001"}).alias("c"), "file_path", "file_modified"))
    return body.select(F.coalesce("c.name", F.lit("")).alias("name"),
                       F.coalesce("c.work_date", F.lit("")).alias("work_date"),
                       F.coalesce("c.clock_in", F.lit("")).alias("clock_in"),
                       F.col("c.clock_out").alias("clock_out"),
                       F.col("file_path").alias("source_file"),
                       F.col("file_modified").alias("loaded_at"))


def read_roster_text(spark: SparkSession, path: str) -> DataFrame:
    """Read on-call roster text files into ``roster_lines`` (file, line number, raw line)."""
    return numbered_lines(spark, path, drop_blank=False).select(
        F.col("file_path").alias("source_file"), "line_no", "line")


def read_share_tree(spark: SparkSession, root: str, file_glob: str | None = None) -> DataFrame:
    """Read the files under ``root`` into ``share_files`` with paths relative to ``root``.

    ``file_glob`` keeps only file names matching it (for example ``*.whiteboard``).
    """
    jvm = spark.sparkContext._jvm
    jroot = jvm.org.apache.hadoop.fs.Path(root.rstrip("/"))
    qualified = jroot.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()) \
        .makeQualified(jroot).toString()
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    files = reader.load(root)
    return files.select(F.substring(F.col("path"), len(qualified) + 2, 1 << 30).alias("path"),
                        F.col("modificationTime").alias("modified_at"), F.col("content"))
