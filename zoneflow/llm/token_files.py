"""Token ids of a corpus as entropy-coded block files, and reading them back.

A folder of token files holds three tables. ``frequencies`` has the count of
every token id, the table that all blocks share. ``blocks`` has one row per
block of whole documents, coded on its own (see :mod:`zoneflow.llm.entropy`),
so any number of tasks can read a corpus, or parts of long blocks, at once.
``parts`` has the tokens of each sorted range. Spark writes all three, so a
task that fails or runs twice leaves no half-written block behind.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zoneflow.llm.entropy import FrequencyTable
from zoneflow.llm.tables import stored
from zoneflow.llm.tokens import word_encoder

BLOCK_TOKENS = 1 << 18
RANGE_ROWS = 100_000
CODED = "n_tokens long, words binary, states binary, places array<long>, checks array<long>"


def _token_blocks(docs: DataFrame, tokenizer_path: str, end_id: int, ranges: int) -> DataFrame:
    """Blocks of token ids in ascending order of ``doc_id``, each with its place in its sorted range (``part``)."""
    with open(tokenizer_path, "rb") as file:
        content = file.read()

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = word_encoder(content), end_id.to_bytes(4, "little")
        part, before, names, ids = TaskContext.get().partitionId(), 0, [], []

        def block() -> pd.DataFrame:
            lengths = [len(i) // 4 for i in ids]
            return pd.DataFrame({"part": [part], "before": [before], "doc_ids": [names], "lengths": [lengths], "ids": [b"".join(ids)]})

        size = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"]):
                names.append(None if pd.isna(doc_id) else int(doc_id))
                ids.append(encoder.ids(text) + end)
                size += len(ids[-1]) // 4
                if size >= BLOCK_TOKENS:
                    yield block()
                    before, names, ids, size = before + size, [], [], 0
        if ids:
            yield block()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = rows.repartitionByRange(ranges, "doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInPandas(gather, "part int, before long, doc_ids array<long>, lengths array<long>, ids binary")


def _token_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for ids in batch["ids"]:
            found = np.bincount(np.frombuffer(ids, "<u4"))
            longer, other = (found, total) if len(found) > len(total) else (total, found)
            longer[: len(other)] += other
            total = longer
    yield pd.DataFrame({"token": np.flatnonzero(total), "n": total[total > 0]})


def _frequency_table(counts: DataFrame) -> FrequencyTable:
    """The shared table on the driver; it has a row per token id of the vocabulary, whatever the corpus."""
    found = counts.toPandas()
    return FrequencyTable(found["token"].to_numpy(), found["n"].to_numpy())


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 2) -> None:
    """Write the token ids of ``docs`` to the new folder ``folder``, in ascending order of ``doc_id``.

    Each document's ids end in ``end_id``; a NULL or empty text is that id
    alone. Documents without an id come first, and those that share an id
    follow each other in any order. An empty table gives files without
    blocks. Only ``doc_id`` and ``text`` are read. A document always lies in
    one block, so a very long one makes a long block.
    """
    spark = docs.sparkSession
    ranges = max(docs.count() // RANGE_ROWS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    blocks = stored(_token_blocks(docs, tokenizer_path, end_id, ranges), "token-blocks", compression="zstd")
    counts = blocks.select("ids").mapInPandas(_token_counts, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    counts.coalesce(1).write.parquet(f"{folder}/frequencies")
    table = _frequency_table(spark.read.parquet(f"{folder}/frequencies"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids = np.frombuffer(row.ids, "<u4")
                coded = dict(zip(("words", "states", "places", "checks"), ([c] for c in table.encode(ids))))
                yield pd.DataFrame({"part": [row.part], "before": [row.before], "doc_ids": [row.doc_ids], "lengths": [row.lengths], "n_tokens": [len(ids)], **coded})

    coded = blocks.mapInPandas(encode, f"part int, before long, doc_ids array<long>, lengths array<long>, {CODED}")
    # Each range becomes one file again. A range partitioning would code all blocks twice, first to sample them.
    coded = coded.repartitionById(ranges, F.col("part")).sortWithinPartitions("before")
    coded.write.option("compression", "none").parquet(f"{folder}/blocks")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = spark.read.parquet(f"{folder}/blocks").groupBy("part").agg(F.sum("n_tokens").alias("n"))
    totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start")).write.parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder of token files: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before, and ``ids`` are
    little-endian unsigned 32-bit, the end id included. A damaged block
    raises an error that names the place.
    """
    table = _frequency_table(spark.read.parquet(f"{folder}/frequencies"))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids = table.decode(row.n_tokens, row.words, row.states, row.places, row.checks).astype("<u4").tobytes()
                ends = np.cumsum(row.lengths)
                starts = ends - row.lengths
                documents = pd.array([None if pd.isna(d) else int(d) for d in row.doc_ids], "Int64")
                parts = [ids[4 * a : 4 * b] for a, b in zip(starts, ends)]
                yield pd.DataFrame({"doc_id": documents, "start": row.start + starts, "n_tokens": row.lengths, "ids": parts})

    blocks = spark.read.parquet(f"{folder}/blocks").join(spark.read.parquet(f"{folder}/parts"), "part")
    rows = blocks.select((F.col("part_start") + F.col("before")).alias("start"), "doc_ids", "lengths", *(c.split()[0] for c in CODED.split(", ")))
    return rows.mapInPandas(decode, "doc_id long, start long, n_tokens long, ids binary")


def read_token_range(spark: SparkSession, folder: str, start: int, end: int) -> DataFrame:
    """Ids ``start`` to ``end`` of the whole corpus, as pieces with ``start`` and ``ids``.

    Only blocks that overlap the range are decoded, from the checkpoint
    before the range on. Places beyond the corpus give no rows.
    """
    table = _frequency_table(spark.read.parquet(f"{folder}/frequencies"))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                first = max(start - row.start, 0)
                ids = table.decode(row.n_tokens, row.words, row.states, row.places, row.checks, first, end - row.start)
                yield pd.DataFrame({"start": [row.start + first], "ids": [ids.astype("<u4").tobytes()]})

    blocks = spark.read.parquet(f"{folder}/blocks").join(spark.read.parquet(f"{folder}/parts"), "part")
    rows = blocks.withColumn("start", F.col("part_start") + F.col("before")).where((F.col("start") < end) & (F.col("start") + F.col("n_tokens") > start))
    return rows.select("start", *(c.split()[0] for c in CODED.split(", "))).mapInPandas(decode, "start long, ids binary")
