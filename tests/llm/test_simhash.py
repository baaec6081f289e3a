from __future__ import annotations

import random

from zoneflow.llm.simhash import fingerprint_links, near_duplicates


def test_links_are_all_pairs_within_two_bits(spark):
    draw = random.Random(5)
    values = {draw.getrandbits(64) - (1 << 63) for _ in range(150)}
    values |= {v ^ (1 << draw.randrange(63)) ^ (1 << draw.randrange(63)) for v in list(values) for _ in range(3)}
    near = {(a, b) for a in values for b in values if a > b and ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 2}
    found = fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 2)
    assert set(map(tuple, found.collect())) == near


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "a b c d"), (4, "A  b c\nd"), (4, "a b c d"), (None, "other words here")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, fingerprint int")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicates(docs, 3).collect()) == [(0, 0), (1, 1), (2, 1), (3, 3), (4, 3), (4, 3)]
    assert near_duplicates(docs.where("false")).count() == 0
