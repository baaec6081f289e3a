from __future__ import annotations

import random
from collections import Counter

import pytest

from zoneflow.llm import spelling
from zoneflow.llm.fm_index import FmIndex
from zoneflow.llm.spelling import latin_words, near_words, spelling_variants


def _replaces_or_adds(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _near(a, b):
    return _replaces_or_adds(a, b) or _replaces_or_adds(b, a)


def _words(draw, n, letters="abé", longest=7):
    return sorted({"".join(draw.choices(letters, k=draw.randint(1, longest))) for _ in range(n)})


def test_index_finds_every_pair():
    draw = random.Random(5)
    for _ in range(50):
        words = _words(draw, 40)
        found = FmIndex(words).one_error(words, [0] * len(words))
        expected = {(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if _replaces_or_adds(a, b)}
        assert set(zip(*(f.tolist() for f in found))) == expected


@pytest.mark.parametrize("block", [20_000, 7])
def test_near_words_match_brute_force_also_where_halves_are_common(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    words = _words(random.Random(block), 150)
    vocabulary = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    found = [(r.word, r.near, r.near_n) for r in near_words(vocabulary).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b, i) for a in words for i, b in enumerate(words) if _near(a, b)}


def test_variants_match_brute_force(spark):
    draw = random.Random(2)
    counts = {w: int(2 ** draw.uniform(0, 9)) for w in _words(draw, 120, "abc", 8)}
    rows = [(w, "x") for w, n in counts.items() for _ in range(n)] + [(None, "x"), ("", "x")]
    draw.shuffle(rows)
    found = {r.word: tuple(r) for r in spelling_variants(spark.createDataFrame(rows, "word string, near string"), 3, 5, 2).collect()}
    known = {w: n for w, n in Counter(w for w, _ in rows if w).items() if len(w) >= 3 and n >= 5}
    near = {w: [v for v in known if _near(w, v)] for w in known}
    form = {w: min(near[w], key=lambda v: (-known[v], v), default=None) for w in known}
    form = {w: v if v and known[v] >= 2 * known[w] else None for w, v in form.items()}
    assert found.keys() == known.keys() and max(map(len, near.values())) > 2
    for word in known:
        root = word
        while form[root]:
            root = form[root]
        assert found[word] == (word, form[word], root, known[word], len(near[word]), known.get(form[word]))


def test_words_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "ÀBCdef,ghi ABCDEFG1zzzzzz"), (None, "naïveté " * 3000)], "doc_id long, text string")
    found = Counter(tuple(r) for r in latin_words(docs, 6).collect())
    assert found == {(3, "Àbcdef"): 1, (3, "abcdefg"): 1, (3, "zzzzzz"): 1, (None, "naïveté"): 3000}
    assert spelling_variants(latin_words(docs.where("doc_id = 2"))).count() == 0
