"""Reports over the shared folder tree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.sources.share import board_scan, folder_of, parsed_boards


def board_artifact_summary(share_files: DataFrame) -> DataFrame:
    """Per parsed board: artifacts, locked ones, lines drawn and covered area.

    Computed with higher-order functions over each board's own array, so no
    explode and no shuffle are needed.
    """
    boards, _ = parsed_boards(share_files)
    a = F.col("artifacts")
    area = F.aggregate(
        F.filter(a, lambda x: x["w"].isNotNull() & x["h"].isNotNull()),
        F.lit(0.0), lambda acc, x: acc + x["w"] * x["h"])
    return boards.select(
        "path", F.size(a).cast("long").alias("n_artifacts"),
        F.size(F.filter(a, lambda x: F.coalesce(x["locked"], F.lit(False)))).cast("long")
        .alias("n_locked"),
        F.size(F.filter(a, lambda x: F.coalesce(x["shape"] == "line", F.lit(False)))).cast("long")
        .alias("n_lines"),
        area.cast("double").alias("total_area"))


def share_folder_inventory(share_files: DataFrame) -> DataFrame:
    """Files, bytes, empty files and last change per folder that directly holds files."""
    size = F.octet_length("content")
    return (share_files.groupBy(folder_of().alias("folder"))
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.sum(size).cast("long").alias("total_bytes"),
                 F.count_if(size == 0).alias("n_empty"),
                 F.max("modified_at").alias("latest_modified")))


def share_duplicate_content(share_files: DataFrame) -> DataFrame:
    """Files whose non-empty content is byte-identical to another file's.

    Files are grouped by (size, SHA-256 of the content) so only a fixed-size
    digest is shuffled, never the file bodies.
    """
    keyed = (share_files.filter(F.octet_length("content") > 0)
             .select("path", F.octet_length("content").cast("long").alias("size"),
                     F.sha2(F.col("content"), 256).alias("_digest")))
    groups = (keyed.groupBy("size", "_digest")
              .agg(F.count(F.lit(1)).alias("group_size"), F.min("path").alias("first_path"))
              .filter(F.col("group_size") >= 2))
    return keyed.join(groups, ["size", "_digest"]).select("path", "first_path", "group_size",
                                                          "size")


def share_word_index(share_files: DataFrame) -> DataFrame:
    """(word, path, n_occurrences, n_files) for every word of the readable files, in lower case.

    Of whiteboards, only what people wrote on them counts, without its markup.  Occurrences are added up by file before
    files are counted, so a frequent word is one row per file.
    """
    raw = F.col("content").cast("string")
    notes = share_files.where(~F.col("path").endswith(".whiteboard")).select("path", F.when(F.is_valid_utf8(raw), raw).alias("text"))
    written = board_scan(share_files)[0].select("path", F.regexp_replace("description", "<[^>]*>", " ").alias("text"))
    words = F.regexp_extract_all("text", F.lit(r"([\p{L}\p{M}\p{Nd}]+)"), F.lit(1))
    counts = (notes.unionAll(written).select("path", F.explode(words).alias("word"))
              .groupBy(F.lower("word").alias("word"), "path").agg(F.count(F.lit(1)).alias("n_occurrences")))
    files = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"))
    return counts.join(files, "word").select("word", "path", "n_occurrences", "n_files")
