"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Each distinct fingerprint gets its Hamming distances to a fixed set of
reference fingerprints, kept apart for five ranges of bits. Two fingerprints
that differ in at most two bits agree on at least three whole ranges, and so
have equal distances there: joining on the distances of three ranges finds
every such pair. By the triangle inequality their whole distances to any
reference differ by at most two as well, which discards most chance matches
before the bits of the two fingerprints themselves are compared.
"""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from zoneflow.llm.components import connected_components
from zoneflow.llm.tables import stored

HASH_SEED = 42
REFERENCES = 16
BLOCK = 1 << 16


def simhash(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 where it has no word.

    A-Z are lower-cased, words are runs without ASCII white space, repeated
    shingles count each time, and a text of fewer words is one shingle. A bit
    is set where more than half of the shingle hashes have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) > shingle_words else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        bits = np.unpackbits(hashes[at : at + BLOCK].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """SimHash column of a text column, as a signed long."""

    @F.pandas_udf(LongType())
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return of_texts(text)


def _bit_ranges(parts: int) -> list[int]:
    """The 64 bits cut into ``parts`` ranges, as signed bit masks."""
    cuts = [64 * i // parts for i in range(parts + 1)]
    masks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(cuts, cuts[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (``node``, ``other``) of distinct fingerprints that differ in at most ``max_bits`` bits.

    ``fingerprints`` has one long column ``fingerprint`` without repeats.
    """
    draw = random.Random(HASH_SEED)
    references = [draw.getrandbits(64) - (1 << 63) for _ in range(REFERENCES)]
    masks = _bit_ranges(max_bits + 3)
    fp = F.col("fingerprint")
    apart = [F.bit_count(fp.bitwiseXOR(F.lit(r))) for r in references]
    by_range = [[F.bit_count(fp.bitwiseXOR(F.lit(r)).bitwiseAND(F.lit(m))) for r in references] for m in masks]
    keys = [
        F.xxhash64(F.lit(n), *(d for i in kept for d in by_range[i]))
        for n, kept in enumerate(combinations(range(len(masks)), 3))
    ]
    table = fingerprints.select(fp, F.explode(F.array(*keys)).alias("key"))
    pairs = table.select("key", fp.alias("node")).join(table.select("key", fp.alias("other")), "key").where("node > other")
    distances = lambda name: [F.bit_count(F.col(name).bitwiseXOR(F.lit(r))) for r in references]
    furthest = F.greatest(*(F.abs(a - b) for a, b in zip(distances("node"), distances("other"))))
    near = F.bit_count(F.col("node").bitwiseXOR(F.col("other"))) <= max_bits
    return pairs.where(furthest <= max_bits).where(near).select("node", "other").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 5, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (signed long) and
    ``component_id``, the smallest id of the group. Only the id and text columns
    are read, so other columns can't clash. A NULL, empty or blank text has
    fingerprint 0; a repeated row joins the group of its copies. A row without an
    id is grouped too, and a group of such rows alone has a NULL ``component_id``.
    An empty table gives an empty result.

    Equal fingerprints meet in one row before any pair is built, so exact
    copies cost nothing in the join however many there are.
    """
    rows = stored(docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint")), "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    parts = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    linked = distinct.join(parts, "fingerprint")
    groups = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = linked.join(groups, "component").select("fingerprint", "component_id")
    single = distinct.join(parts, "fingerprint", "left_anti").select("fingerprint", F.col("first_id").alias("component_id"))
    return rows.join(named.unionByName(single), "fingerprint").select("doc_id", "fingerprint", "component_id")
