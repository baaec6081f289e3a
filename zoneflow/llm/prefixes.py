"""The tree of common beginnings of conversations, some of which branch off others.

A sequence of turns has a fingerprint in a monoid: that of two sequences in a
row follows from theirs. So a conversation that goes on from the head of another
gets the fingerprints of all its beginnings from those of the two parts, and no
text is ever copied. Beginnings with equal fingerprints are one node.
"""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.llm.mixing import word_count
from zoneflow.llm.tables import stored

PRIME = (1 << 31) - 1
NODE = ["depth", "f0", "f1", "f2"]
PARENT = ["p0", "p1", "p2"]
END_IDS = 1 << 16


def _power(base: int, exponent: Column) -> Column:
    """``base ** exponent`` modulo PRIME, for exponents from 0 to 2**31 - 1."""
    squares = F.array(*(F.lit(pow(base, 1 << i, PRIME)).cast("long") for i in range(31)))
    used = F.filter(squares, lambda _, i: F.getbit(exponent.cast("long"), i) == 1)
    return F.aggregate(used, F.lit(1).cast("long"), lambda product, s: product * s % PRIME)


def _numbered_turns(conversations: DataFrame, seed: int) -> DataFrame:
    """``conv_id``, ``at`` (from 1), ``content`` (a hash of role and text) and ``words`` of each turn."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.xxhash64(F.lit(seed), role, text).alias("content"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return rows.select("conv_id", F.row_number().over(order).alias("at"), "content", word_count(F.col("text")).cast("long").alias("words"))


def _same_hash_other_text(conversations: DataFrame, seed: int) -> bool:
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    distinct = conversations.select(F.xxhash64(F.lit(seed), role, text).alias("content"), role.alias("role"), text.alias("text")).distinct()
    return not distinct.groupBy("content").count().where("count > 1").isEmpty()


def _steps(conversations: DataFrame, branches: DataFrame, seed: int) -> DataFrame:
    """Every beginning of every conversation: its node, its parent's fingerprint and its last turn."""
    bases = [random.Random(f"{seed} {i}").randrange(1 << 20, PRIME) for i in range(3)]
    prefix = Window.partitionBy("conv_id").orderBy("at")
    turns = _numbered_turns(conversations, seed)
    for i, base in enumerate(bases):
        turns = turns.withColumn(f"t{i}", F.pmod(F.xxhash64("content", F.lit(i)), F.lit(PRIME)) * _power(base, F.col("at") - 1) % PRIME)
    turns = stored(turns.select("*", *((F.sum(f"t{i}").over(prefix) % PRIME).alias(f"s{i}") for i in range(3))), "turns")
    # Where each conversation leaves its base: after ``joint`` turns of the base and ``head`` of its own.
    sizes = turns.groupBy("conv_id").agg(F.max("at").alias("size"))
    base_sizes = sizes.select(F.col("conv_id").alias("base_id"), F.col("size").alias("base_size"))
    joint = sizes.join(branches, "conv_id", "left").join(base_sizes, "base_id", "left")
    joint = joint.select("conv_id", "base_id", "size", F.coalesce("head", F.lit(0)).alias("head"), F.coalesce(F.least("head", F.coalesce("base_size", F.lit(0))), F.lit(0)).alias("joint"))
    sums = lambda name, key, at: turns.select(F.col("conv_id").alias(key), F.col("at").alias(at), *(F.col(f"s{i}").alias(f"{name}{i}") for i in range(3)))
    joint = joint.join(sums("b", "base_id", "joint"), ["base_id", "joint"], "left").join(sums("o", "conv_id", "head"), ["conv_id", "head"], "left")
    joint = stored(joint.na.fill(0, [f"{n}{i}" for n in "bo" for i in range(3)]), "branches")
    last = F.col("joint") + F.greatest(F.col("size") - F.col("head"), F.lit(0))
    zero = F.lit(0).cast("long")
    roots = joint.select("conv_id", zero.alias("depth"), *(zero.alias(c) for c in [*NODE[1:], *PARENT]), zero.alias("content"), zero.alias("words"), (last == 0).alias("ends"))
    longest_head = joint.agg(F.max("joint")).first()[0] or 0
    heads = joint.where("joint > 0").select("conv_id", "base_id", "joint", last.alias("last")).join(
        turns.where(F.col("at") <= longest_head).withColumnRenamed("conv_id", "base_id"), "base_id"
    ).where("at <= joint")
    heads = heads.select(
        "conv_id", F.col("at").cast("long").alias("depth"), *(F.col(f"s{i}").alias(f"f{i}") for i in range(3)),
        *(F.pmod(F.col(f"s{i}") - F.col(f"t{i}"), F.lit(PRIME)).alias(f"p{i}") for i in range(3)), "content", "words", (F.col("at") == F.col("last")).alias("ends"),
    )
    own = turns.join(joint.select("*", last.alias("last")).drop("size", "base_id"), "conv_id").where("at > head").withColumn("depth", F.expr("CAST(at - head + joint AS LONG)"))
    for i, base in enumerate(bases):
        moved = _power(base, F.col("joint")) * _power(pow(base, -1, PRIME), F.col("head")) % PRIME
        own = own.withColumn("moved", moved).withColumn(f"f{i}", (F.col(f"b{i}") + F.pmod(F.col(f"s{i}") - F.col(f"o{i}"), F.lit(PRIME)) * F.col("moved")) % PRIME)
        own = own.withColumn(f"p{i}", F.pmod(F.col(f"f{i}") - F.col(f"t{i}") * F.col("moved") % PRIME, F.lit(PRIME)))
    own = own.select("conv_id", *NODE, *PARENT, "content", "words", (F.col("depth") == F.col("last")).alias("ends"))
    return stored(roots.unionByName(heads).unionByName(own), "steps")


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 over the id lists of each node, which follow each other in order; one list is held at a time."""
    last, digest = None, None
    for batch in batches:
        done = []
        for *node, ids in batch[[*NODE, "ids"]].itertuples(index=False):
            if node == last:
                digest.update(b",")
            else:
                if last:
                    done.append((*last, digest.hexdigest()))
                last, digest = node, hashlib.sha256()
            digest.update(ids.encode())
        yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
    if last:
        yield pd.DataFrame([(*last, digest.hexdigest())], columns=[*NODE, "ends_sha256"])


def _end_digests(steps: DataFrame) -> DataFrame:
    """For each node at which conversations end, the SHA-256 of their ids in ascending order."""
    ends = steps.where("ends").withColumn("chunk", F.floor(F.col("conv_id") / END_IDS))
    lists = ends.groupBy(*NODE, "chunk").agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ordered = lists.repartition(*NODE).sortWithinPartitions(*NODE, "chunk")
    return ordered.mapInPandas(_digests, "depth long, f0 long, f1 long, f2 long, ends_sha256 string")


def prefix_tree(conversations: DataFrame, branches: DataFrame, seed: int = 0) -> DataFrame:
    """The nodes of the tree of conversation beginnings, from the root without turns on.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns
    count in the order of ``turn``, NULL first, and those that share a number
    in the order of role and text. NULL roles and texts count as empty, repeated rows
    as turns of their own. ``branches`` has at most one row per ``conv_id``:
    it starts with the first ``head`` turns of the conversation ``base_id`` (as
    many as that has), and goes on with its own turns after the first ``head``.

    Returns per node: ``conv_id``, the smallest of the conversations that begin
    so; ``depth`` in turns; ``parent_conv_id``; ``n_convs``; ``n_children``;
    ``n_leaves`` below or at the node; ``saved_tokens``, the words that need not be
    repeated below and at the node; ``ends_sha256`` over the ids that end
    there. An empty table has no root. Rows without ``conv_id`` are left out.

    Nodes are checked turn by turn against the node before, and equal hashes of
    turns against the stored texts. If hashing ever joined two different
    beginnings, everything is done again with another ``seed``.
    """
    conversations = conversations.where("conv_id IS NOT NULL").select("conv_id", "turn", "role", "text")
    while _same_hash_other_text(conversations, seed):
        seed += 1
    steps = _steps(conversations, branches.select("conv_id", "base_id", "head"), seed)
    same = [*PARENT, "content"]
    nodes = stored(steps.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words"),
        *(F.min(c).alias(c) for c in same), F.max(F.struct(*same)).alias("highest"), F.min(F.struct(*same)).alias("lowest"),
    ), "nodes")
    if not nodes.where("highest <> lowest").isEmpty():
        return prefix_tree(conversations, branches, seed + 1)
    up = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), *(F.col(p).alias(f) for p, f in zip(PARENT, NODE[1:])))
    nodes = nodes.join(up.agg(F.count("*").alias("n_children")), NODE, "left").na.fill(0, ["n_children"])
    nodes = nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("words")).withColumn("leaf", (F.col("n_children") == 0).cast("long"))
    # A node counts once below each node before it: with its smallest conversation, which is a member of them all.
    below = Window.partitionBy("conv_id").orderBy(F.col("depth").desc())
    whole = Window.partitionBy("conv_id")
    nodes = stored(nodes.select("*", *(F.sum(c).over(below).alias(f"{c}_below") for c in ("saved", "leaf")), *(F.sum(c).over(whole).alias(f"{c}_all") for c in ("saved", "leaf"))), "nodes")
    totals = nodes.groupBy("conv_id").agg(F.max("saved_all").alias("saved"), F.max("leaf_all").alias("leaves"))
    members = steps.join(totals, "conv_id").groupBy(*NODE).agg(F.sum("saved").alias("saved_members"), F.sum("leaves").alias("leaf_members"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), *(F.col(f).alias(p) for f, p in zip(NODE[1:], PARENT)), F.col("conv_id").alias("parent_conv_id"))
    tree = nodes.join(members, NODE).join(_end_digests(steps), NODE, "left").join(parents, ["depth", *PARENT], "left")
    return tree.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        F.expr("leaf_members - leaf_all + leaf_below").alias("n_leaves"),
        F.expr("saved_members - saved_all + saved_below").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
