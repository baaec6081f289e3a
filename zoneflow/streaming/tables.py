"""A keyed Parquet table that is merged batch by batch, idempotently.

The table is kept in parts, one for each month of its time column. A merge
writes the parts that its batch touches to a new folder and then records the
batch, the folder and the parts in an append-only log; all other parts stay
where they are. Readers take each part from the newest logged folder that has
it. A batch that was already logged is skipped, and a batch that was written
but not logged (a failure in between) is simply written again, so replaying a
micro-batch or an incremental batch never counts anything twice. Batches build
on each other in the order of their merges, so a late month is as good as any.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zoneflow.functions.times import local_month

LOG_SCHEMA = "batch string, seq long, folder string, parts array<string>"


@dataclass
class KeyedTable:
    """``schema`` lists all columns; ``time`` names the instant whose month decides a row's part."""

    spark: SparkSession
    path: str
    schema: str
    keys: list[str]
    time: str | None = None

    @property
    def columns(self) -> list[str]:
        return T.StructType.fromDDL(self.schema).names

    @property
    def values(self) -> list[str]:
        return [c for c in self.columns if c not in self.keys]

    def _with_part(self, rows: DataFrame) -> DataFrame:
        month = local_month(self.time) if self.time else F.lit(None)
        return rows.withColumn("part", F.coalesce(month, F.lit("none")))

    def applied(self) -> DataFrame:
        """The log of applied batches: name, order, folder and parts."""
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.path}/applied")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def part_folders(self) -> dict[str, str]:
        """The folder that holds the current rows of each part."""
        parts = self.applied().select("seq", "folder", F.explode("parts").alias("part"))
        newest = parts.groupBy("part").agg(F.max_by("folder", "seq").alias("folder"))
        return {r["part"]: f"{r['folder']}/rows/part={r['part']}" for r in newest.collect()}

    def _rows(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        """The current rows of all parts; none before the first merge."""
        return self._rows(list(self.part_folders().values()))

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """The current rows whose keys are among ``keys``; only the parts of their months are read."""
        parts = [r["part"] for r in self._with_part(keys).select("part").distinct().collect()]
        stored = self.part_folders()
        return self._rows([stored[p] for p in parts if p in stored]).join(keys.select(*self.keys), self.keys, "left_semi")

    def _merge(self, updates: DataFrame, batch: str, combine: Callable[[DataFrame], DataFrame]) -> bool:
        log = self.applied()
        if not log.where(F.col("batch") == batch).isEmpty():
            return False
        seq = (log.agg(F.max("seq")).first()[0] or 0) + 1
        folder = f"{self.path}/merge-{seq:08d}-{uuid.uuid4().hex[:8]}"
        # Written first, so that a costly or stateful batch is computed once.
        self._with_part(updates.select(*self.columns)).write.partitionBy("part").parquet(f"{folder}/updates")
        new = self.spark.read.schema(f"{self.schema}, part string").parquet(f"{folder}/updates")
        parts = [r["part"] for r in new.select("part").distinct().collect()]
        stored = self.part_folders()
        old = self._with_part(self._rows([stored[p] for p in parts if p in stored]))
        both = old.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
        combine(both.groupBy("part", *self.keys)).write.partitionBy("part").parquet(f"{folder}/rows")
        entry = self.spark.createDataFrame([(batch, seq, folder, parts)], LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{self.path}/applied")
        return True

    def replace_keys(self, updates: DataFrame, batch: str) -> bool:
        """Replace the rows of the keys in ``updates``, one row per key; returns False when the batch was applied."""
        newest = lambda rows: rows.agg(F.max_by(F.struct(*self.values), "is_new").alias("v")).select("part", *self.keys, "v.*")
        return self._merge(updates, batch, newest)

    def add_counts(self, increments: DataFrame, batch: str) -> bool:
        """Add ``increments`` to the stored values of their keys; returns False when already applied."""
        return self._merge(increments, batch, lambda rows: rows.agg(*(F.sum(v).cast("long").alias(v) for v in self.values)))
