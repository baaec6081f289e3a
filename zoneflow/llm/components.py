"""Connected components of a table of links, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.tables import stored


def _lowest(links: DataFrame) -> DataFrame:
    """For each ``node``, the smaller of itself and its smallest ``other``."""
    return links.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("root"))


def _large_star(links: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on its smallest neighbour."""
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return both.join(_lowest(both), "node").where("other > node").select(F.col("other").alias("node"), F.col("root").alias("other"))


def _small_star(links: DataFrame) -> DataFrame:
    """Hang each node, and its smaller neighbours, on the smallest of them."""
    roots = _lowest(links)
    moved = links.join(roots, "node").select(F.col("other").alias("node"), F.col("root").alias("other"))
    return moved.unionByName(roots.withColumnRenamed("root", "other")).where("node <> other").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: columns ``node`` and ``component``, its smallest node.

    ``links`` has the columns ``node`` and ``other`` of one comparable type;
    direction, repeats and self-links don't matter, and links with a NULL are
    left out. Each step is written out, so its cost follows the links and not
    the history, and the number of steps grows with the logarithm of the
    longest chain. No links give an empty table.
    """
    links = stored(
        links.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
        .where("node <> other")
        .distinct(),
        "links",
    )
    state = None
    while True:
        new_state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if new_state == state:
            break
        state = new_state
        links = stored(_small_star(_large_star(links)), "links")
    nodes = links.select("node", F.col("other").alias("component"))
    return nodes.unionByName(links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
