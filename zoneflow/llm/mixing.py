"""Mixing sources to target weights by temperature, realised as permuted blocks within token budgets."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.llm.tables import stored

POINTS = 32
ROUNDS = 4


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))


def fit_exponent(sources: DataFrame, max_repeats: float | None = None, min_entropy: float | None = None) -> float:
    """The largest exponent, from 0 to 1, at which the weights are flat enough, or the smallest that repeats little enough.

    ``sources`` has one positive ``tokens`` for each source; weights are tokens
    to the power of the exponent, so 1 keeps the proportions and 0 makes all
    sources equal. ``min_entropy`` (nats) asks for the largest exponent whose
    weights have that entropy, 0 if none has. ``max_repeats`` (at least 1) asks
    for the smallest at which no source is used more often than that while the
    largest is used once. Each pass over the sources halves the interval
    several times by trying ``POINTS`` exponents at once.
    """
    if (max_repeats is None) == (min_entropy is None):
        raise ValueError("give either max_repeats or min_entropy")
    largest = sources.agg(F.max("tokens")).first()[0]
    if largest is None:
        return 1.0
    share = F.col("tokens") / float(largest)
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        points = [low + (high - low) * i / POINTS for i in range(POINTS + 1)]
        if max_repeats is not None:
            repeats = sources.agg(*(F.max(F.pow(share, F.lit(p - 1))) for p in points)).first()
            at = next((i for i, r in enumerate(repeats) if r <= max_repeats), POINTS)
            low, high = points[max(at - 1, 0)], points[at]
        else:
            power = [F.pow(share, F.lit(p)) for p in points]
            sums = sources.agg(*map(F.sum, power), *(F.sum(w * F.log(w)) for w in power)).first()
            entropies = [math.log(z) - e / z for z, e in zip(sums[: POINTS + 1], sums[POINTS + 1 :])]
            at = max((i for i, h in enumerate(entropies) if h >= min_entropy), default=0)
            low, high = points[at], points[min(at + 1, POINTS)]
    return low if max_repeats is None else high


def mix_sources(
    docs: DataFrame, max_repeats: float | None = 2.0, min_entropy: float | None = None, block_tokens: int = 50_000, tokens: Column | None = None
) -> DataFrame:
    """Repeat the documents of small sources until sources have their target weights.

    Every document is used at least once. Returns the columns of ``docs`` and
    ``epoch`` (how often the document came before), ``block`` and ``position``
    (0 to 1): in order of ``position``, every stretch mixes the sources by
    their weights. Earlier columns of these names are replaced. A source used
    2.3 times has two whole epochs, and a third in which each block of about
    ``block_tokens`` tokens spends three tenths of its tokens.

    ``tokens`` is the size of a document, its words by default. Documents
    without a source are a source of their own; empty documents count as one
    token. Repeated rows are mixed like any others, and no rows give no rows.
    """
    size = F.greatest(word_count(F.col("text")) if tokens is None else tokens, F.lit(1)).cast("long")
    rows = docs.drop("epoch", "block", "position").withColumn("_tokens", size)
    sources = stored(rows.groupBy(F.col("source").alias("_source")).agg(F.sum("_tokens").alias("tokens")), "sources")
    exponent = fit_exponent(sources, max_repeats, min_entropy)
    largest = sources.agg(F.max("tokens")).first()[0] or 1
    plan = sources.select(
        "_source",
        F.pow(F.col("tokens") / float(largest), F.lit(exponent - 1)).alias("_uses"),
        F.ceil(F.col("tokens") / block_tokens).alias("_blocks"),
    )
    dealt = (
        rows.join(plan, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_draw", F.xxhash64("doc_id", "_tokens"))
        .withColumn("block", F.pmod("_draw", "_blocks"))
    )
    block = Window.partitionBy("_source", "block")
    so_far = F.sum("_tokens").over(block.orderBy(F.xxhash64("_draw"), "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    part = F.col("_uses") - F.floor("_uses")
    extra = so_far - F.col("_tokens") / 2 < part * F.sum("_tokens").over(block)
    times = dealt.withColumn("_times", (F.floor("_uses") + extra.cast("int")).cast("int"))
    used = times.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_times") - 1)))
    within = F.pmod(F.xxhash64("_source", "block", "epoch"), F.lit(1 << 30)) / float(1 << 30)
    span = F.least(F.lit(1.0), F.col("_uses") - F.col("epoch"))
    return used.withColumn("position", (F.col("epoch") + within * span) / F.col("_uses")).drop(
        "_tokens", "_source", "_uses", "_blocks", "_draw", "_times"
    )
