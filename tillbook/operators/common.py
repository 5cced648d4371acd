"""Distributed building blocks shared by several reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.session import ensure_checkpoint_dir


def sorted_positions(df: DataFrame, order: list[Column], pos_col: str = "pos",
                     num_partitions: int | None = None) -> DataFrame:
    """Attach the 1-based position of each row in a total order, without a single-task sort.

    ``row_number()`` over an un-partitioned window pulls every row into one
    task.  Instead the rows are range-partitioned and sorted by ``order`` and
    checkpointed once; each partition counts its rows (one small row per
    partition), running offsets are taken over those counts, and every row
    adds its partition's offset to its index inside the partition.  ``order`` must be a total
    order (break ties explicitly) for the positions to be deterministic.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    # monotonically_increasing_id packs the partition in the upper 31 bits and
    # the row index within the partition in the lower 33 bits.
    ranged = ranged.withColumn("_idx", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    # Range boundaries come from sampling, so two evaluations of ``ranged``
    # could split the rows differently; the per-partition counts and the rows
    # must come from one materialization.  A reliable checkpoint (in the
    # shared folder) also survives the loss of an executor.
    ensure_checkpoint_dir(df.sparkSession)
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    # One row per partition: bounded by the partition count, safe to broadcast.
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(pos_col, F.coalesce(F.col("_off"), F.lit(0)) + F.col("_idx") + 1)
            .drop("_pid", "_mid", "_idx", "_off"))


def running_totals(df: DataFrame, order: list[Column], weight: str, out_col: str = "cum",
                   num_partitions: int | None = None) -> DataFrame:
    """Attach the running sum of ``weight`` in a total order, without a single-task window.

    The rows are range-partitioned, sorted and checkpointed once.  A window
    over each Spark partition (one task's rows) gives the sum within the
    partition; the totals of earlier partitions (one row per partition) are
    added as an offset.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(df.sparkSession)
    ranged = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    local = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    totals = ranged.groupBy("_pid").agg(F.sum(weight).alias("_t"))
    offsets = totals.select(
        "_pid",
        F.sum("_t").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_off"))
    return (ranged.withColumn("_in", F.sum(weight).over(local))
            .join(F.broadcast(offsets), "_pid")
            .withColumn(out_col, F.coalesce(F.col("_off"), F.lit(0)) + F.col("_in"))
            .drop("_pid", "_mid", "_in", "_off"))


def ntile_of(pos: Column, total: Column, buckets: int) -> Column:
    """NTILE(buckets) from a 1-based position and the row count.

    Groups are consecutive, their sizes differ by at most one and the larger
    groups come first, exactly like SQL ``NTILE``.
    """
    q = F.floor(total / buckets)
    r = total - q * buckets
    big = r * (q + 1)
    return F.when(pos <= big, F.floor((pos - 1) / (q + 1)) + 1) \
        .otherwise(r + F.floor((pos - big - 1) / q) + 1).cast("int")
