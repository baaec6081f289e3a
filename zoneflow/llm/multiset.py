"""Order-independent document fingerprints: sums of vectors hashed from paragraphs, modulo powers of two.

The vector of a paragraph has two exact sums, hashed from the whole paragraph,
and likeness lanes that count, for each of 60 hash bits, its word pairs whose
hash has that bit. Vectors add up, so a paragraph can be added to or taken from
a fingerprint without its document, and equal sets of paragraphs have equal
fingerprints whatever their order.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EXACT_SUMS = 2
LANE_BITS = 20
LANES = [at * LANE_BITS for at in range(3)]  # three lanes share each sum
LANE_MASK = sum(1 << at for at in LANES)
MODULUS = 1 << 60
WORD_BREAK = r"[\x20\x09-\x0D]+"
PARTS_PER_PARTITION = 4
PART_ROWS = 100_000
LARGEST_ID = (1 << 63) - 1


def _add(total: Column, value: Column) -> Column:
    return (total + value).bitwiseAND(F.lit(MODULUS - 1))


def with_fingerprint(docs: DataFrame, text_col: str, name: str) -> DataFrame:
    """``docs`` with the fingerprint of a text column: an array of longs below 2**60.

    Two exact sums come first, then the number of word pairs, then the likeness
    lanes. Paragraphs are lines that are not empty; a NULL or empty text has
    all sums 0.
    """
    paragraphs, pairs = f"_{name}_paragraphs", f"_{name}_pairs"
    words = lambda p: F.split(p, WORD_BREAK)
    pair_hashes = lambda p: F.zip_with(words(p), F.slice(words(p), 2, F.size(words(p))), lambda a, b: F.xxhash64(a, b))
    total = lambda values, term: F.aggregate(values, F.lit(0).cast("long"), lambda acc, v: _add(acc, term(v)))
    exact = [total(F.col(paragraphs), lambda p, i=i: F.xxhash64(F.lit(i), p).bitwiseAND(F.lit(MODULUS - 1))) for i in range(EXACT_SUMS)]
    lanes = [total(F.col(pairs), lambda h, i=i: F.shiftrightunsigned(h, i).bitwiseAND(F.lit(LANE_MASK))) for i in range(LANE_BITS)]
    return (
        docs.withColumn(paragraphs, F.filter(F.split(F.coalesce(F.col(text_col), F.lit("")), "\n"), lambda p: p != ""))
        .withColumn(pairs, F.flatten(F.transform(paragraphs, pair_hashes)))
        .withColumn(name, F.array(*exact, F.size(pairs).cast("long"), *lanes))
        .drop(paragraphs, pairs)
    )


def combine(left: Column, right: Column, sign: int = 1) -> Column:
    """The fingerprint of both sets of paragraphs together, or with ``sign`` -1 of the left without the right."""
    if sign == 1:
        return F.zip_with(left, right, _add)
    borrow = lambda a, b: a.bitwiseOR(F.lit(MODULUS)) - b
    return F.zip_with(left, right, lambda a, b: borrow(a, b).bitwiseAND(F.lit(MODULUS - 1)))


def _centred(fingerprint: Column) -> Column:
    """How far each lane is from half the number of word pairs.

    Lanes that wrapped round come out right up to half a million, which only one
    line repeated over a million words can pass.
    """
    half = 1 << (LANE_BITS - 1)
    count = F.element_at(fingerprint, EXACT_SUMS + 1)
    lane = lambda s, at: F.shiftright(s, at).bitwiseAND(F.lit(2 * half - 1))
    lanes = F.flatten(F.transform(F.slice(fingerprint, EXACT_SUMS + 2, LANE_BITS), lambda s: F.array(*(lane(s, at) for at in LANES))))
    return F.transform(lanes, lambda c: F.pmod(c - count / 2 + half, F.lit(2.0 * half)) - half)


def likeness(frame: DataFrame, left: str, right: str, name: str) -> DataFrame:
    """``frame`` with the likeness of two fingerprints, 0 to 1: the cosine of their lanes, and 1 for equal ones."""
    a, b = f"_{name}_left", f"_{name}_right"
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda t, v: t + v)
    wide = frame.withColumn(a, _centred(F.col(left))).withColumn(b, _centred(F.col(right)))
    norms = F.sqrt(dot(F.col(a), F.col(a)) * dot(F.col(b), F.col(b)))
    cosine = F.when(norms > 0, dot(F.col(a), F.col(b)) / norms).otherwise(0.0)
    return wide.withColumn(name, F.when(F.col(left) == F.col(right), 1.0).otherwise(F.least(F.greatest(cosine, F.lit(0.0)), F.lit(1.0)))).drop(a, b)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal digits, 15 for each sum."""
    return F.array_join(F.transform(fingerprint, lambda s: F.lpad(F.lower(F.hex(s)), 15, "0")), "")


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with ``next_<column>`` of the row that follows by ``doc_id``; the first row follows the last.

    Rows without an id come last, and rows that repeat one follow each other.
    The ids are cut into ranges, and the first row of each range is also put
    at the end of the range before, so no range needs another.
    """
    spark = docs.sparkSession
    ids = docs.select(F.coalesce("doc_id", F.lit(LARGEST_ID)).alias("_id"))
    parts = max(PARTS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")), ids.count() // PART_ROWS)
    cuts = ids.agg(F.percentile_approx("_id", [i / parts for i in range(1, parts)], 20 * parts)).first()[0] or []
    splits = [float("-inf"), *sorted({0.0, *map(float, cuts)}), float("inf")]
    ranges = Bucketizer(splits=splits, inputCol="_at", outputCol="_part")
    placed = lambda df: ranges.transform(df.withColumn("_at", F.col("_id").cast("double"))).drop("_at")
    firsts = sorted(map(tuple, placed(ids).groupBy("_part").agg(F.min("_id")).collect()))
    tails = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    tails = spark.createDataFrame(tails, "_first long, _before double")
    rows = placed(docs.withColumn("_id", F.coalesce("doc_id", F.lit(LARGEST_ID)))).join(tails, F.col("_id") == F.col("_first"), "left")
    copies = F.array(F.struct(F.col("_part").alias("part"), F.lit(False).alias("tail")), F.struct(F.col("_before").alias("part"), F.lit(True).alias("tail")))
    dealt = rows.withColumn("_copy", F.explode(F.filter(copies, lambda c: c["part"].isNotNull())))
    order = Window.partitionBy("_copy.part").orderBy("_copy.tail", "_id", *columns)
    following = dealt.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
    return following.where("NOT _copy.tail").drop("_id", "_part", "_first", "_before", "_copy")
