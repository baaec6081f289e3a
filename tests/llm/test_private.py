"""Checked formats against plain Python patterns. All addresses and numbers are made up for the test."""

from __future__ import annotations

import re

from zoneflow.llm.private import PATTERNS, SpanSelector, find_personal_data, fit_selector

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {
        "email": True,
        "ip": kind != "ip" or all(int(p) <= 255 for p in value.split(".")),
        "card": 13 <= len(digits) <= 19 and _luhn(digits),
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def test_formats_match_the_plain_patterns(spark):
    texts = [
        None, "", "é😀 a.b@c.de_x@y.zz, a@b a@b.c.", "10.0.0.1.5.6.7.8 256.1.1.1 0001.2.3.4", "4111 1111-1111 1111 4111111111111112",
        "+1 (555) 123-4567. +12 3", "1 " * 20_000, "a" * 50_000 + "@", "+44 20 7946 0958 x@y.z" * 3, "1.2.3.4\n5@6.7",
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, email string")
    for row in find_personal_data(docs, SpanSelector()).collect():
        for kind in PATTERNS:
            text = texts[row.doc_id] or ""
            expected = [(kind, m.start(), m.end()) for m in re.finditer(PLAIN[kind], text[:45_000]) if _valid(kind, m.group())]
            assert [tuple(s) for s in row[kind]] == expected, (row.doc_id, kind)
        assert row.added == []


def test_look_alikes_are_added(spark):
    """Look-alikes are found although the documents to learn from hold many of them."""
    known = [f"call +1 (2{i:02}) 555-01{i:02} or write to ann.{i}@mail.example.org today" for i in range(60)]
    look_alikes = ["1 (212) 555-0143", "212-555-0143", "bob (at) example.org", "bob(at)example.org", "bob[at]mail.example.org"]
    others = [f"id=ab{i}4170998{i}c" for i in range(400)] + ["on 2024-01-15 10 of them", "pi is 3.14159265358", "4 @ home", "order 1234567890123456"]
    texts = known + [f"reach {t} now" for t in look_alikes * 20] + others
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_personal_data(docs, fit_selector(docs)).collect()
    added = {texts[r.doc_id][s.start : s.end] for r in found for s in r.added}
    assert all(any(t in a for a in added) for t in look_alikes), added
    assert len(added) == len(look_alikes), added


def test_few_examples_among_many_documents_are_learnt(spark):
    known = "concat('call +1 (212) 555-01', 10 + id DIV 20000, ' or write to ann.b@mail.example.org, id=ab', id, '4170998c')"
    docs = spark.range(400_000).selectExpr("id AS doc_id", f"IF(id % 20000 = 0, {known}, 'nothing') AS text")
    assert fit_selector(docs).trees
