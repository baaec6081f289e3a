from __future__ import annotations

import hashlib
import random

import pytest

from zoneflow.llm import prefixes
from zoneflow.llm.prefixes import prefix_tree


def brute_force(rows, branches):
    own = {}
    for conv, turn, role, text, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        own.setdefault(conv, []).append((role or "", text or ""))
    rebuilt = {}
    for conv, turns in own.items():
        base, head = branches.get(conv, (None, 0))
        rebuilt[conv] = tuple(own.get(base, [])[:head] + turns[head:])
    nodes = {}
    for conv, turns in rebuilt.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(turns[:depth], []).append(conv)
    result = []
    for node, members in nodes.items():
        below = [n for n in nodes if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        saved = sum((len(nodes[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(map(str, sorted(m for m in members if len(rebuilt[m]) == len(node))))
        parent = min(nodes[node[:-1]]) if node else None
        result.append((min(members), len(node), parent, len(members), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(result, key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_tree_matches_brute_force(spark, monkeypatch, seed):
    monkeypatch.setattr(prefixes, "END_IDS", 3)
    draw = random.Random(seed)
    # Turns invented for the test, few enough that many conversations agree.
    rows = [
        (conv, None if turn == 2 and conv % 5 == 0 else turn, draw.choice(["user", None]), draw.choice(["a b", "", None, "c\td e"]), "x")
        for conv in range(-2, 60) for turn in range(draw.randint(1, 5))
    ] + [(None, 0, "user", "no id", "x")]
    branches = {conv: (draw.choice([0, 7, 21, 999]), draw.randint(0, 6)) for conv in range(50)}
    conversations = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    recipes = spark.createDataFrame([(c, b, h) for c, (b, h) in branches.items()], "conv_id long, base_id long, head int")
    assert sorted(map(tuple, prefix_tree(conversations, recipes).collect()), key=str) == brute_force(rows, branches)


def test_repeated_rows_long_conversations_and_none(spark):
    rows = [(1, 0, "user", "same words", "x")] * 300 + [(2, 0, "user", "same words", "x")] * 200
    conversations = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, words string")
    recipes = spark.createDataFrame([], "conv_id long, base_id long, head int")
    assert sorted(map(tuple, prefix_tree(conversations, recipes).collect()), key=str) == brute_force(rows, {})
    assert prefix_tree(conversations.where("false"), recipes).count() == 0
