"""Prepare a document table for training a language model.

The stages run in order.  Each reads what the one before it kept, and all but the last
return the columns of the document table.  ``run`` writes every stage's result
as Parquet under the session's shared folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import quality
from tillbook.llm.chunk_encoding import decode_ids, encode_text
from tillbook.llm.decontamination import benchmark_overlaps
from tillbook.llm.near_duplicates import near_duplicate_classes
from tillbook.llm.personal_data import mask_personal_data
from tillbook.llm.queries import GOOD_SCORE
from tillbook.session import fresh_location


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that resemble those labelled as bad."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    scored = quality.score_quality(docs, quality.train(docs, labels), out_col="_score")
    return scored.where(F.col("_score") >= GOOD_SCORE).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    dropped = near_duplicate_classes(docs).where("not kept").select(F.col("id").alias("doc_id"))
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark item."""
    found = benchmark_overlaps(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return docs.join(found.select(F.col("id").alias("doc_id")), "doc_id", "left_anti").select(*docs.columns)


def mask_identifiers(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind, and count the characters anew."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, with a mark whether they decode to its text."""
    encoded = docs.select("doc_id", "lang", "source", "text", encode_text(F.col("text")).alias("ids"))
    return encoded.select("doc_id", "lang", "source", "ids", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                          (decode_ids(F.col("ids")) == F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", mask_identifiers),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``tables_dir``; returns the last one's result."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_location(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
