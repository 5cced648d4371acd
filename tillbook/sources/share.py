"""Shared folder tree: files as a table, whiteboards flattened to artifacts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared nested schema of a whiteboard file (the keys the reports use).
BOARD_SCHEMA = T.StructType([
    T.StructField("space", T.StructType([
        T.StructField("_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("created_at", T.StringType()),
    ])),
    T.StructField("artifacts", T.ArrayType(T.StructType([
        T.StructField("_id", T.StringType()),
        T.StructField("mime", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("w", T.DoubleType()),
        T.StructField("h", T.DoubleType()),
        T.StructField("locked", T.BooleanType()),
        T.StructField("shape", T.StringType()),
        T.StructField("control_points", T.ArrayType(T.StructType([
            T.StructField("dx", T.DoubleType()),
            T.StructField("dy", T.DoubleType()),
        ]))),
    ]))),
    T.StructField("_corrupt", T.StringType()),
])


def folder_of(path="path"):
    """Path before the last '/' ('' for a top-level file)."""
    p = F.col(path)
    return F.when(p.contains("/"), F.regexp_extract(p, r"(?s)^(.*)/[^/]*$", 1)).otherwise(F.lit(""))


def document_scan(share_files: DataFrame) -> DataFrame:
    """One row per file: folder, name, extension, byte size and UTF-8 text when valid."""
    raw_text = F.col("content").cast("string")
    valid = F.is_valid_utf8(raw_text)
    name = F.substring_index(F.col("path"), "/", -1)
    text = F.when(valid, raw_text)
    return share_files.select(
        "path", folder_of().alias("folder"), name.alias("file_name"),
        F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1)))
        .otherwise(F.lit("")).alias("extension"),
        F.octet_length("content").cast("long").alias("size"),
        valid.alias("valid_utf8"),
        text.alias("text"),
        (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))).cast("long")
        .alias("n_lines"))


def _is_json(text):
    """Whether a text is one JSON value and nothing else.

    Parsers stop after the first value; within brackets they must read to the end.
    """
    listed = F.concat(F.lit("["), text, F.lit("]"))
    return F.coalesce(F.try_parse_json(listed).isNotNull() & (F.json_array_length(listed) == 1), F.lit(False))


def parsed_boards(share_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Whiteboard files parsed with the declared schema: (boards, quarantine).

    A board must be UTF-8 JSON whose top level holds an ``artifacts`` array;
    invalid UTF-8, malformed or truncated JSON and a missing array are
    quarantined with the path and a reason.  A field of another type than
    declared is null and its board stays.
    """
    boards = share_files.filter(F.col("path").endswith(".whiteboard"))
    raw_text = F.col("content").cast("string")
    parsed = boards.select(
        "path", F.is_valid_utf8(raw_text).alias("_utf8"),
        F.from_json(F.when(F.is_valid_utf8(raw_text), raw_text), BOARD_SCHEMA,
                    {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt",
                     "allowSingleQuotes": "false"}).alias("b"),
        _is_json(F.when(F.is_valid_utf8(raw_text), raw_text)).alias("_json"),
        F.json_array_length(F.get_json_object(F.when(F.is_valid_utf8(raw_text), raw_text),
                                              "$.artifacts")).alias("_n"))
    problem = (F.when(~F.col("_utf8"), "invalid utf-8")
               .when(~F.col("_json"), "malformed json")
               .when(F.col("b.artifacts").isNull() | F.col("_n").isNull(), "no artifacts array"))
    tagged = parsed.withColumn("_problem", problem)
    good = tagged.filter(F.col("_problem").isNull()).select("path", F.col("b.space").alias("space"),
                                                           F.col("b.artifacts").alias("artifacts"))
    bad = tagged.filter(F.col("_problem").isNotNull()).select("path",
                                                             F.col("_problem").alias("reason"))
    return good, bad


def board_scan(share_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per board artifact (position 0-based), plus quarantined boards."""
    good, bad = parsed_boards(share_files)
    rows = good.select("path", "space", F.posexplode("artifacts").alias("pos", "a"))
    out = rows.select(
        "path", F.col("pos").cast("int").alias("pos"),
        F.col("space._id").alias("space_id"), F.col("space.name").alias("space_name"),
        F.col("space.created_at").try_cast("timestamp").alias("created_at"),
        F.col("a._id").alias("artifact_id"), F.col("a.mime").alias("mime"),
        F.col("a.description").alias("description"),
        F.col("a.x").alias("x"), F.col("a.y").alias("y"), F.col("a.w").alias("w"),
        F.col("a.h").alias("h"), F.col("a.locked").alias("locked"), F.col("a.shape").alias("shape"),
        F.coalesce(F.size(F.col("a.control_points")), F.lit(0)).cast("int")
        .alias("n_control_points"))
    return out, bad
