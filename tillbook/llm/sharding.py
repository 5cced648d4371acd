"""Assign rows to shards by descending a weighted hash tree.

The tree has regions, racks and shards.  At each level a row draws a hash for every
child and takes the child with the least ``-ln(draw) / weight``: the chance of a
child is its share of the weight, and when one weight changes, rows move only into or
out of that child.  Movement is thus confined to the subtrees whose weights
change.  A shard added as a region of its own takes rows only into itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.session import ensure_checkpoint_dir

# Rows that one task numbers at once.
SLOT_BLOCK = 200_000


@dataclass(frozen=True)
class ShardTree:
    """``regions[r][k][s]`` is the weight of shard s in rack k of region r; shards are numbered in this order."""

    regions: tuple[tuple[tuple[float, ...], ...], ...]

    @classmethod
    def even(cls, regions: int, racks: int, shards: int) -> ShardTree:
        return cls((((1.0,) * shards,) * racks,) * regions)

    def with_region(self, weight: float = 1.0) -> ShardTree:
        """The tree with one more shard, in a region of its own."""
        return ShardTree((*self.regions, ((weight,),)))

    def shard_of(self, key: Column) -> Column:
        """The number of the shard that holds ``key``; a null key is a key like any other."""
        key = F.coalesce(key.cast("string"), F.lit(""))
        rack_numbers, first = [], 0
        for racks in self.regions:
            starts = []
            for shards in racks:
                starts.append(first)
                first += len(shards)
            rack_numbers.append(starts)
        region = _draw(key, F.lit("region"), [sum(map(sum, racks)) for racks in self.regions])
        chosen = F.lit(None).cast("int")
        for r, racks in enumerate(self.regions):
            rack = _draw(key, F.lit(f"rack {r}"), [sum(shards) for shards in racks])
            inner = F.lit(None).cast("int")
            for k, shards in enumerate(racks):
                leaf = _draw(key, F.lit(f"shard {r} {k}"), list(shards)) + rack_numbers[r][k]
                inner = leaf if len(racks) == 1 else F.when(rack == k, leaf).otherwise(inner)
            chosen = F.when(region == r, inner).otherwise(chosen)
        return chosen


def _draw(key: Column, place: Column, weights: list[float]) -> Column:
    """The child that wins the weighted draw of ``key`` at ``place``."""
    if len(weights) == 1:
        return F.lit(0)
    draws = []
    for child, weight in enumerate(weights):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, place, F.lit(child)), 11) + 1) / float(2**53 + 1)
        draws.append(F.struct((-F.log(uniform) / weight).alias("at"), F.lit(child).alias("child")))
    return F.array_min(F.array(*draws))["child"]


def assign_shards(rows: DataFrame, key: str, tree: ShardTree, *, shard_col: str = "shard", slot_col: str = "slot") -> DataFrame:
    """``rows`` with the shard of each row and its slot there, without gaps from 0.

    The key and the tree alone decide the shard.  Slots follow a hash of the
    whole row, so they are numbered in parallel: each shard is dealt into parts of about
    ``SLOT_BLOCK`` rows, and a part's slots begin after those of the parts before.
    Equal rows get slots of their own.  Columns of these two names are replaced.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    others = [c for c in rows.columns if c not in (shard_col, slot_col)]
    placed = rows.select(*others, tree.shard_of(F.col(key)).alias(shard_col), F.xxhash64(*others).alias("_order")).checkpoint()
    parts = placed.count() // SLOT_BLOCK + 1
    placed = placed.withColumn("_part", F.pmod("_order", F.lit(parts)))
    before = Window.partitionBy(shard_col).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(shard_col, "_part").agg(F.count("*").alias("_rows"))
              .select(shard_col, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    within = F.row_number().over(Window.partitionBy(shard_col, "_part").orderBy("_order"))
    return (placed.withColumn("_within", within).join(starts, [shard_col, "_part"])
            .select(*others, shard_col, (F.col("_start") + F.col("_within") - 1).alias(slot_col)))
