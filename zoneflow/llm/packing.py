"""Packing tokenised documents into sequences of fixed capacity, planned on a histogram of lengths.

Best fit, longest first, runs over counts of equal lengths and not over
documents, so the plan's size and time depend on the capacity alone. The
documents then take the planned places by their rank within their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.llm.tables import stored
from zoneflow.llm.tokens import word_encoder

BLOCK_ROWS = 20_000
FRAME_ROWS = 1000
PLAN_COLUMNS = "length long, first_rank long, end_rank long, per_sequence int, first_sequence long, first_offset int"


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenise ``docs`` and cut those longer than ``capacity``.

    Returns per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of its
    document before it), ``length`` and ``ids`` (little-endian unsigned 32-bit).
    Each document ends in ``end_id``; a NULL or empty text is that id alone.
    Repeated rows are packed once for each row. Other columns are not read.
    """
    with open(tokenizer_path, "rb") as file:
        content = file.read()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = word_encoder(content), end_id.to_bytes(4, "little")
        for batch in (b[at : at + FRAME_ROWS] for b in batches for at in range(0, len(b), FRAME_ROWS)):
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.ids(text) + end
                for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                    part = ids[4 * start : 4 * (start + capacity)]
                    rows.append((doc_id, piece, start, len(part) // 4, part))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])
            yield out.assign(doc_id=out["doc_id"].astype("Int64"))

    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return ids.mapInPandas(cut, "doc_id long, piece int, start long, length long, ids binary")


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit decreasing over ``counts`` (length -> pieces).

    Each entry places the pieces of one length with ranks from ``first_rank`` to
    ``end_rank``, ``per_sequence`` in a row, into consecutive sequences from
    ``first_sequence`` on, the first of each at ``first_offset``.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # free space -> (first sequence, number of sequences)
    plan, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            free = min((r for r in room if r >= length), default=None)
            if free is None:
                free, first = capacity, sequences
                number = -(-left // (capacity // length))
                sequences += number
            else:
                first, number = room[free].pop()
                if not room[free]:
                    del room[free]
            each = min(free // length, left)
            used = min(number, left // each)
            placed = used * each
            plan.append((length, rank, rank + placed, each, first, capacity - free))
            if free > each * length:
                room.setdefault(free - each * length, []).append((first, used))
            if number > used:
                room.setdefault(free, []).append((first + used, number - used))
            rank, left = rank + placed, left - placed
    return plan


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: the place of each in a sequence of ``capacity`` tokens.

    ``pieces`` has a column ``length`` from 1 to ``capacity``; all its other
    columns stay, apart from earlier ones of these two names. Every row gets a
    place, and places in a sequence leave no gap. No rows give no rows.

    Ranks are counted within the stored table's partitions and then shifted by
    the counts of the partitions before, so a length that a large part of the
    pieces share is still ranked in many tasks.
    """
    spark = pieces.sparkSession
    kept = pieces.drop("sequence_id", "offset", "_block", "_row")
    rows = stored(kept.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    rows = rows.withColumn("_block", F.expr(f"_row DIV {BLOCK_ROWS}"))
    blocks = rows.groupBy("length", "_block").count()
    before = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = blocks.select("length", "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    histogram = {r["length"]: r["n"] for r in blocks.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = spark.createDataFrame(plan_sequences(histogram, capacity), PLAN_COLUMNS)
    in_block = F.row_number().over(Window.partitionBy("length", "_block").orderBy("_row")) - 1
    ranked = rows.withColumn("_in_block", in_block).join(shifts, ["length", "_block"]).withColumn("_rank", F.col("_before") + F.col("_in_block"))
    placed = ranked.join(F.broadcast(plan.withColumnRenamed("length", "_length")), F.expr("length = _length AND _rank >= first_rank AND _rank < end_rank"))
    nth = F.col("_rank") - F.col("first_rank")
    return placed.select(
        *kept.columns,
        (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).cast("long").alias("sequence_id"),
        (F.col("first_offset") + nth % F.col("per_sequence") * F.col("length")).cast("long").alias("offset"),
    )
