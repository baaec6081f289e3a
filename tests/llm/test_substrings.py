"""Repeated passages against a direct count of every window."""

from __future__ import annotations

import random
from collections import Counter

from zoneflow.llm.substrings import remove_repeats


def _brute_force(rows, window):
    texts = [(text or "").split() for _, text in rows]
    seen = Counter(tuple(w[i : i + window]) for w in texts for i in range(len(w) - window + 1))
    out = []
    for (doc_id, _), words in zip(rows, texts):
        gone = {i + j for i in range(len(words) - window + 1) if seen[tuple(words[i : i + window])] > 1 for j in range(window)}
        out.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=str)


def test_same_as_counting_every_window(spark):
    draw = random.Random(1)
    words = lambda n: [draw.choice("abcdefgh") + str(draw.randrange(40)) for _ in range(n)]
    shared = words(60)
    rows = [(n, " ".join(words(draw.randrange(50)) + shared[draw.randrange(20) : 40 + draw.randrange(20)] + words(30))) for n in range(20)]
    rows += [(20, "x " * 90), (21, None), (22, ""), (23, " ".join(shared[:35])), (24, " ".join(words(50))), (None, "a b"), rows[0], rows[3]]
    rows += [(30 + n, " ".join(words(50))) for n in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, remove_repeats(docs, 35).collect()), key=str) == _brute_force(rows, 35)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_texts_are_shuffled_once(spark, capsys):
    shared = " ".join(f"s{i}" for i in range(50))
    docs = spark.createDataFrame([(n, f"a{n} {shared} b{n}") for n in range(20)], "doc_id long, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        cut = remove_repeats(docs)
        assert {r.kept_text for r in cut.collect()} == {f"a{n} b{n}" for n in range(20)}
        cut.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "ReusedExchange" in capsys.readouterr().out
