"""The corpus operators over a folder of tables, one function per result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import language_id, quality, whitening
from tillbook.llm.chat_format import format_conversations, read_back
from tillbook.llm.chunk_encoding import decode_ids, encode_text
from tillbook.llm.decontamination import benchmark_overlaps
from tillbook.llm.language_id import identify_languages
from tillbook.llm.near_duplicates import near_duplicate_classes
from tillbook.llm.personal_data import KINDS, find_personal_data
from tillbook.llm.piece_encoding import decode_pieces, encode_pieces
from tillbook.llm.posting_lists import nearest_neighbours
from tillbook.llm.quality import score_quality
from tillbook.llm.repeated_passages import repeated_passages
from tillbook.llm.sampling import bucket_of
from tillbook.llm.sharding import ShardTree, assign_shards
from tillbook.llm.whitening import fixed_point, identity_error, whiten

# Documents below this score count as bad.
GOOD_SCORE = 0.3


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document, on pairs of words and a similarity of 0.8."""
    classes = near_duplicate_classes(_table(spark, tables_dir, "documents"), shingle_words=2)
    return classes.withColumnRenamed("id", "doc_id")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document: their number, and digests of the ids and of the text decoded from them."""
    encoded = _table(spark, tables_dir, "documents").select("doc_id", encode_text(F.col("text")).alias("ids"))
    return encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(decode_ids(F.col("ids")).cast("binary"), 256).alias("decoded_sha256"))


def piece_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, without special ones: their number, and digests of the ids in decimals and of the bytes decoded from them."""
    encoded = _table(spark, tables_dir, "documents").select("doc_id", encode_pieces(F.col("text")).alias("ids"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(decode_pieces(F.col("ids")), 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of them is held out from training."""
    docs = _table(spark, tables_dir, "documents").withColumn("held_out", bucket_of("doc_id", 4) == 2)
    model = language_id.train(docs.where(~F.col("held_out")))
    return identify_languages(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out from training."""
    docs = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels").where(bucket_of("doc_id", 5) != 0)
    scored = score_quality(docs.select("doc_id", "text"), quality.train(docs, labels))
    return scored.select("doc_id", (bucket_of("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard of every document in a tree of 5 regions, 2 racks and 4 shards, and its shard after one more is added."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = _table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    tree = ShardTree.even(regions=5, racks=2, shards=4)
    return assign_shards(rows, "doc_id", tree).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long"),
        tree.with_region().shard_of(F.col("doc_id")).alias("grown_shard"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and the spans of known and of learned form."""
    found = find_personal_data(_table(spark, tables_dir, "documents"))
    names = F.array(*[F.lit(kind) for kind in KINDS])
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["stop"])), ",")
    count = lambda rank: F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("long")
    return found.select("doc_id", *[count(rank).alias(f"n_{kind}") for rank, kind in enumerate(KINDS)],
                        F.sha2(written("base").cast("binary"), 256).alias("base_sha256"), written("spans").alias("spans"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents contain, with the place and length of the overlap."""
    found = benchmark_overlaps(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share with others."""
    found = repeated_passages(_table(spark, tables_dir, "documents"))
    return found.withColumnsRenamed({"id": "doc_id", "other_id": "other_doc_id"})


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    return nearest_neighbours(_table(spark, tables_dir, "embeddings"), "vec_id % 50 = 0")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding, in positive steps of 1/1024; one row for each component."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", fixed_point(F.col("embedding"), 1024, 100_000).alias("steps"))
    model = whitening.fit(vectors, "steps", components=8)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.array(*[F.lit(float(x / model.total_variance) if model.total_variance else None).cast("double") for x in model.variances])
    rows = vectors.where(F.size("steps") == len(model.base)).select("vec_id", whiten(F.col("steps"), model).alias("w"))
    return rows.select("vec_id", F.col("w.deviation").cast("long").alias("deviation"), F.posexplode("w.whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(identity_error(vectors, "steps", model)).alias("identity_error"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and give digests of their turns and of the text under the loss mask."""
    read = read_back(format_conversations(turns))
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), digest(written).alias("turns_sha256"),
                       F.length("loss_text").cast("long").alias("loss_chars"), digest(F.col("loss_text")).alias("loss_sha256"),
                       F.length("formatted_text").cast("long").alias("formatted_chars"))
