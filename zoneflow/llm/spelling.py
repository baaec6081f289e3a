"""Spelling variants: words one code point apart, and the usual form of each rare one.

Two words that differ by one code point agree on the first or the second half
of the shorter one. So each word is dealt by its halves, words that share a half
meet in one block, and each block is an FM-index (:mod:`zoneflow.llm.fm_index`):
half a word is matched exactly, the other half with one error. Mirrored words
let the same index search forwards as well as backwards.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.fm_index import FmIndex
from zoneflow.llm.tables import stored

BLOCK_WORDS = 20_000
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def latin_words(docs: DataFrame, min_length: int = 6) -> DataFrame:
    """One row for each run of at least ``min_length`` Latin letters: ``doc_id`` and ``word``, with A to Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(rf"[A-Za-zÀ-ÿ]{{{min_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", CAPITALS, CAPITALS.lower()))


def _search(rows: pd.DataFrame) -> pd.DataFrame:
    """All pairs of one block in which the other word replaces or adds one code point."""
    mirrored = bool(rows["front"].iloc[0])
    turned = (lambda words: [w[::-1] for w in words]) if mirrored else list
    held = rows[rows["stored"]].drop_duplicates("word")
    asks = rows[rows["asks"]].drop_duplicates("word")
    if held.empty or asks.empty:
        return pd.DataFrame({"word": [], "n": [], "near": [], "near_n": []})
    exact = [len(w) // 2 if mirrored else len(w) - len(w) // 2 for w in asks["word"]]
    a, b = FmIndex(turned(held["word"])).one_error(turned(asks["word"]), exact)
    asks, held = asks.iloc[a].reset_index(drop=True), held.iloc[b].reset_index(drop=True)
    return pd.DataFrame({"word": asks["word"], "n": asks["n"], "near": held["word"], "near_n": held["n"]})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Each pair of words that differ by one inserted, deleted or replaced code point, in both directions.

    ``vocabulary`` has distinct, not empty words in ``word`` and their counts
    in ``n``; the result has ``word``, ``near`` and ``near_n``. A half that very
    many words share is cut into blocks of ``BLOCK_WORDS`` words, and each block
    of them is searched for each other one.
    """
    length, half = F.length("word"), F.expr("CAST(length(word) DIV 2 AS INT)")
    key = lambda front, text, asks: F.struct(front.alias("front"), text.alias("half"), F.lit(asks).alias("asks"))
    shorter = F.when(length % 2 == 0, F.left("word", half - 1)).otherwise(F.right("word", half))
    keys = [key(F.lit(True), F.left("word", half), True), key(F.lit(False), F.right("word", length - half), True), key(length % 2 == 0, shorter, False)]
    rows = vocabulary.select("word", "n", F.inline(F.array(*keys)))
    common = rows.groupBy("front", "half").count().where(F.col("count") > BLOCK_WORDS)
    blocks = common.select("front", "half", F.ceil(F.col("count") / BLOCK_WORDS).cast("int").alias("blocks"))
    rows = rows.join(blocks, ["front", "half"], "left").withColumn("last", F.coalesce("blocks", F.lit(1)) - 1)
    own = F.pmod(F.xxhash64("word"), F.col("last") + 1).cast("int")
    cell = lambda i, j, held, asks: F.struct(i.alias("i"), j.alias("j"), held.alias("stored"), asks.alias("asks"))
    every = F.sequence(F.lit(0), F.col("last"))
    held = F.transform(every, lambda j: cell(own, j, F.lit(True), F.col("asks") & (j == own)))
    asking = F.transform(F.filter(every, lambda i: F.col("asks") & (i != own)), lambda i: cell(i, own, F.lit(False), F.lit(True)))
    cells = rows.select("word", "n", "front", "half", F.inline(F.concat(held, asking)))
    shards = 3 * vocabulary.count() // BLOCK_WORDS + 1
    dealt = cells.withColumn("shard", F.pmod(F.xxhash64("half", "i", "j"), F.lit(shards)))
    dealt = dealt.repartition(2 * shards, "front", "shard")  # searching takes longer than the few bytes suggest
    found = dealt.groupBy("front", "shard").applyInPandas(_search, "word string, n long, near string, near_n long")
    back = F.when(F.length("near") > F.length("word"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    both = F.array_compact(F.array(F.struct("word", "near", "near_n"), back))
    return found.select(F.inline(both)).distinct()


def _with_roots(forms: DataFrame) -> DataFrame:
    """``forms`` (``word``, ``form``) with ``root``, the end of each chain of forms; steps double in length."""
    links = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "forms")
    while not links.where("moved").isEmpty():
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = links.drop("moved").join(further, "root", "left")
        links = stored(joined.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
    return links.select("word", "root")


def spelling_variants(words: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """The usual form of each word of a corpus that looks like a misspelling of a more frequent one.

    ``words`` has one row per occurrence, in the column ``word``. Words with at
    least ``min_length`` code points and ``min_count`` occurrences count; NULL
    is no word. Returns for each: ``word``; ``form``, its most frequent near
    word (of equally frequent ones the first in code-point order) if that
    occurs at least ``ratio`` (above 1) times as often, else NULL; ``root``,
    the last of the forms that follow from it, or the word itself; ``n``, its
    occurrences; ``n_near``, the number of near words; ``form_n``. Other
    columns are not read, and no words give no rows.
    """
    counts = words.where(F.length("word") >= max(min_length, 1)).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    vocabulary = stored(counts, "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= ratio * F.col("n")
    variants = vocabulary.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n"),
    )
    variants = stored(variants, "variants")
    roots = _with_roots(variants.where("form IS NOT NULL"))
    return variants.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
