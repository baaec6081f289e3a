from __future__ import annotations

from zoneflow.llm.exact import exact_duplicates


def test_longest_original_stays(spark):
    rows = [(5, "a b"), (3, "ab"), (4, "a\nb"), (1, "c"), (2, None), (6, ""), (7, " \t"), (1, "c"), (None, "d"), (8, "ab ")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, run int")
    found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs).collect()}
    assert found == {
        (5, 4, 3, False), (3, 4, 3, False), (4, 4, 3, True), (1, 1, 2, True), (2, 7, 3, False), (6, 7, 3, False), (7, 7, 3, True),
        (None, None, 1, True), (8, 8, 1, True),
    }


def test_group_over_many_partitions(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "IF(id % 3 = 0, repeat('same ', 50), concat('own ', id)) AS text")
    found = exact_duplicates(docs)
    assert found.where("kept").count() == 5000 - 1667 + 1
    assert found.where("group_size = 1667 AND keep_id = 0").count() == 1667


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
