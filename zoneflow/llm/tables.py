"""Intermediate tables of the corpus jobs, written once and read again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.sources.storage import new_output_dir


MOST_BROADCAST = 10_000


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``df`` written as Parquet below the shared checkpoint folder, and read back.

    Cuts the lineage in a way that survives lost executors, and keeps steps
    that use a result twice from computing it twice.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hash_limit(rows: int, total: int) -> int:
    """The 64-bit hash up to which about ``rows`` of ``total`` rows lie."""
    return (min(rows, total) << 64) // max(total, 1) - (1 << 63) - 1


def sample_of(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, chosen by a hash of ``key``; all of them where there are fewer."""
    return df.where(F.xxhash64(F.lit("sample"), key) <= F.lit(max(hash_limit(rows, df.count()), -(1 << 63))))


def sample_by(df: DataFrame, group: str, key: str, rows: int) -> DataFrame:
    """Like :func:`sample_of`, with the same share of ``rows`` for each ``group``; all rows of those with fewer."""
    sizes = df.groupBy(group).agg(F.count("*").alias("_size"))
    groups = sizes.count()
    share = rows / max(groups, 1)
    if groups <= MOST_BROADCAST:  # spares the rows a shuffle by group
        sizes = F.broadcast(sizes)
    place = F.xxhash64(F.lit("sample"), key) / F.lit(2.0**64) + 0.5
    return df.join(sizes, group).where(place * F.col("_size") <= share).drop("_size")
