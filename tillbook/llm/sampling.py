"""Bounded, repeatable samples for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 1_000_000


def sample_per_label(rows: DataFrame, label: str, key: str, most: int) -> DataFrame:
    """About ``most`` rows of each value of ``label`` (all, if there are fewer).

    A hash of ``key`` decides, so the sample doesn't depend on order or partitions.
    """
    counts = {row[0]: row[1] for row in rows.groupBy(label).count().collect()}
    if not counts:
        return rows
    share = F.create_map(*[F.lit(x) for value, n in counts.items() for x in (value, min(1.0, most / n))])
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(_STEPS)) < share[F.col(label)] * _STEPS)


def bucket_of(key: str, buckets: int):
    """The bucket of a row by the CRC of its key as text, for splits into training and held-out rows."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(buckets))
