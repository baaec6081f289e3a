"""Exact duplicates by content sort: equal texts end up side by side and are compared whole."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.tables import stored

WHITE_SPACE = " \t\n\v\f\r"
SPLITTER_CHARS = 32


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number the runs of equal neighbouring texts within one sorted partition."""
    run = (TaskContext.get().partitionId() << 40) - 1
    last = None
    for batch in batches:
        runs = []
        for text in batch["content"]:
            if text != last:
                run, last = run + 1, text
            runs.append(run)
        yield batch.drop(columns="content").assign(run=runs)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are equal apart from ASCII white space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the row with the
    longest original text stays, then the smallest id), ``group_size``, ``kept``
    and ``text_sha256`` of the text without white space. NULL counts as empty,
    and all empty texts are one group. Of rows that repeat an id and a text,
    every copy of the kept id is marked as kept. Ids that are NULL stay only
    where their group has no other. Other columns are not read.

    Ranges are cut by the start of the text, its digest, and the id, so a text
    with very many copies spreads over many partitions; the pieces of its run
    are then put together by digest.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.length(text).cast("long").alias("n_chars"),
        F.translate(text, WHITE_SPACE, "").alias("content"),
    ).withColumn("text_sha256", F.sha2("content", 256))
    ranged = rows.repartitionByRange(F.substring("content", 1, SPLITTER_CHARS), "text_sha256", "doc_id")
    runs = stored(
        ranged.sortWithinPartitions("content").mapInPandas(_runs, "doc_id long, n_chars long, text_sha256 string, run long"),
        "exact-runs",
    )
    best = F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"), "doc_id")
    pieces = runs.groupBy("run", "text_sha256").agg(F.min(best).alias("best"), F.count("*").alias("size"))
    groups = pieces.groupBy("text_sha256").agg(F.min("best").alias("best"), F.sum("size").alias("group_size"))
    named = pieces.select("run", "text_sha256").join(groups, "text_sha256").select("run", F.col("best.doc_id").alias("keep_id"), "group_size")
    return runs.join(named, "run").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
