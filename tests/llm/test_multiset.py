from __future__ import annotations

from pyspark.sql import functions as F

from zoneflow.llm.multiset import combine, likeness, with_fingerprint, with_next


def test_sums_ignore_order_and_can_be_taken_apart(spark):
    rows = [(1, "a b\nc d e", "c d e\n\na b", "a b"), (2, None, "", ""), (3, "x", "x", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, one string, two string, part string")
    for column in ("one", "two", "part"):
        docs = with_fingerprint(docs, column, f"{column}_sums")
    rest = combine(F.col("one_sums"), F.col("part_sums"), -1)
    assert docs.where("one_sums = two_sums").count() == 3
    assert docs.where(combine(rest, F.col("part_sums")) == F.col("one_sums")).count() == 3
    assert docs.where("one_sums = part_sums").count() == 2
    assert [r.near for r in likeness(docs, "one_sums", "two_sums", "near").collect()] == [1.0] * 3


def test_next_row_over_many_ranges(spark):
    docs = spark.range(0, 3000, 3).selectExpr("id AS doc_id", "CAST(id AS STRING) AS text")
    found = {r.doc_id: int(r.next_text) for r in with_next(docs, ["text"]).collect()}
    assert found == {i: (i + 3) % 3000 for i in range(0, 3000, 3)}
    assert with_next(docs.where("doc_id = 3"), ["text"]).first().next_text == "3"
    assert with_next(docs.where("false"), ["text"]).count() == 0


def test_likeness_of_a_long_repetitive_text(spark):
    line = "one line of ten words that comes again and again"
    docs = spark.createDataFrame([(1, "\n".join([line] * 10_000), "\n".join([line] * 7_500))], "doc_id long, text string, part string")
    docs = with_fingerprint(with_fingerprint(docs, "text", "sums"), "part", "part_sums")
    assert likeness(docs, "sums", "part_sums", "near").first().near > 0.99
