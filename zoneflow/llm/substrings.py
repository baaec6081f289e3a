"""Repeated passages, found as compacted paths of a De Bruijn graph of words.

Every window of words is an edge. Windows that follow each other and share
their smallest short word sequence (the anchor) are one nonbranching path, so a
document is a few paths and not one row for each word. A path that occurs twice
is repeated as a whole. Only where an anchor has several different paths, the
ends of a shared passage, are the single windows of these paths compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.llm.tables import stored

ANCHOR_WORDS = 12
BATCH_ROWS = 100_000
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
KEY = ["key", "key2"]


class _Rolling:
    """Hashes of any word sequence of one text, from running sums modulo 2**64."""

    def __init__(self, words: list[bytes]):
        n = len(words)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, n)
        powers = np.full(n + 1, BASE, np.uint64)
        self.inverse = np.full(n + 1, INVERSE, np.uint64)
        powers[0] = self.inverse[0] = 1
        powers, self.inverse = np.multiply.accumulate(powers), np.multiply.accumulate(self.inverse)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.add.accumulate(hashes * powers[:n])])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        mixed = (self.sums[ends] - self.sums[starts]) * self.inverse[starts]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(BASE)
        return (mixed ^ (mixed >> np.uint64(29))).view(np.int64)


def _gathered(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The small frames of single texts, put together into larger ones."""
    held, rows = [], 0
    for frame in frames:
        held.append(frame)
        rows += len(frame)
        if rows >= BATCH_ROWS:
            yield pd.concat(held)
            held, rows = [], 0
    if held:
        yield pd.concat(held)


def _paths(words: list[bytes], window: int) -> pd.DataFrame | None:
    """The paths of one text: first window, number of windows, anchor and hash of all words."""
    if len(words) < window:
        return None
    rolling, short = _Rolling(words), min(ANCHOR_WORDS, window)
    at = np.arange(len(words) - short + 1)
    anchors = rolling.spans(at, at + short)
    choice = np.lib.stride_tricks.sliding_window_view(anchors, window - short + 1).argmin(axis=1)
    chosen = choice + np.arange(len(choice))
    starts = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
    ends = np.append(starts[1:], len(chosen))
    path = rolling.spans(starts, ends + window - 1)
    return pd.DataFrame({"start": starts, "size": ends - starts, "anchor": anchors[chosen[starts]], "path": path})


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word that lies in a ``window``-word sequence found anywhere else too.

    Words are runs without ASCII white space. Returns one row per input row:
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the words left,
    joined by one space. Repeats are judged on the input, within a document as
    well, and no copy is spared. NULL and empty texts have no word; texts
    shorter than a window stay whole; a repeated row loses all its windows.
    Only ``doc_id`` and ``text`` are read.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("key"), F.hash(text, "doc_id").alias("key2"))

    def paths_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, key2, words in zip(batch["key"], batch["key2"], batch["text"]):
                found = _paths(words.encode().split(), window)
                if found is not None:
                    yield found.assign(key=key, key2=key2)

    def windows_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, key2, words, spans in zip(batch["key"], batch["key2"], batch["text"], batch["spans"]):
                rolling = _Rolling(words.encode().split())
                starts = np.unique(np.concatenate([np.arange(s["start"], s["start"] + s["size"]) for s in spans]))
                yield pd.DataFrame({"key": key, "key2": key2, "start": starts, "hash": rolling.spans(starts, starts + window)})

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"]):
                words = text.encode().split()
                edges = np.zeros(len(words) + 1, np.int64)
                for s in spans if spans is not None else ():
                    edges[s["start"]] += 1
                    edges[s["start"] + s["size"] + window - 1] -= 1
                kept = [w for w, covered in zip(words, edges.cumsum()) if not covered]
                rows.append((doc_id, len(words), len(words) - len(kept), b" ".join(kept).decode()))
            out = pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept_text"])
            yield out.assign(doc_id=out["doc_id"].astype("Int64"))

    paths = stored(docs.select(*KEY, "text").mapInPandas(lambda batches: _gathered(paths_of(batches)), "key long, key2 int, start int, size int, anchor long, path long"), "paths")
    same = Window.partitionBy("anchor", "path")
    ranked = paths.repartition("anchor").select("*", F.count("*").over(same).alias("times"), F.row_number().over(same.orderBy(*KEY, "start")).alias("nth"))
    branches = F.sum((F.col("nth") == 1).cast("int")).over(Window.partitionBy("anchor"))
    met = stored(ranked.withColumn("branches", branches).where("times > 1 OR branches > 1").selectExpr(
        *KEY, "start", "size", "times > 1 AS whole", "branches > 1 AND nth = 1 AS compare",
    ), "shared-paths")
    gathered = lambda spans: spans.groupBy(*KEY).agg(F.collect_set(F.struct("start", "size")).alias("spans"))
    # Both joins take all columns of docs in one query, so that Spark shuffles the texts once for the two.
    compared = docs.join(gathered(met.where("compare")), KEY)
    windows = compared.mapInPandas(lambda batches: _gathered(windows_of(batches)), "key long, key2 int, start int, hash long")
    times = F.count("*").over(Window.partitionBy("hash"))
    single = windows.withColumn("times", times).where("times > 1").select(*KEY, "start", F.lit(1).alias("size"))
    spans = gathered(met.where("whole").select(*KEY, "start", "size").unionByName(single))
    return docs.join(spans, KEY, "left").select("doc_id", "text", "spans").mapInPandas(
        cut, "doc_id long, n_words long, n_removed long, kept_text string"
    )
