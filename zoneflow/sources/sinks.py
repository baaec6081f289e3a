"""Sinks: Parquet tables, the headed CSV export, and cached serving tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow import NEW_YORK
from zoneflow.sources.readers import read_csv_strings

# Timestamp text of the CSV export, rendered in the export's time zone.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing earlier output."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, tz: str = NEW_YORK, single_file: bool = False) -> None:
    """Write ``df`` as headed CSV at ``path``, replacing earlier output.

    Times are rendered in ``tz`` with their offset, such as
    ``2023-08-01T08:00:00.000-04:00``; NULL becomes an empty field. Text keeps
    its line breaks and outer spaces, and quotes within it are doubled. One part
    file per task by default; ``single_file`` funnels all rows through one
    task and is only meant for small exports.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .options(header=True, timeZone=tz, timestampFormat=CSV_TIMESTAMP_FORMAT, escape='"')
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(path)
    )


def verify_export(spark: SparkSession, path: str) -> DataFrame:
    """Re-read a CSV export as text; one row with its row count and column names."""
    back = read_csv_strings(spark, path)
    return back.agg(F.count(F.lit(1)).alias("row_count")).withColumn(
        "columns", F.array(*[F.lit(c) for c in back.columns])
    )


@dataclass
class CachedTables:
    """Serving tables kept in executor memory for repeated lookups."""

    tables: dict[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def unpersist(self) -> None:
        for df in self.tables.values():
            df.unpersist()


def cache_tables(tables: dict[str, DataFrame]) -> CachedTables:
    """Lazily cache the station, zone and panel tables for repeated queries."""
    return CachedTables({name: df.cache() for name, df in tables.items()})
