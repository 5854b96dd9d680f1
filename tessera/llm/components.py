"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _contract(links: DataFrame, both_ways: bool) -> DataFrame:
    """Point neighbours of each node at the smallest id among the node and its neighbours.

    ``both_ways`` moves each node's larger neighbours, otherwise its smaller ones
    and the node itself. The minimum is a partial aggregate and is joined back, so
    a node with very many links is never gathered in one task.
    """
    if both_ways:
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = ends.groupBy("a").agg(F.min("b").alias("low"))
        moved = (ends.filter("b > a").join(low, "a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")))
    else:
        low = links.groupBy("a").agg(F.min("b").alias("low"))
        moved = (links.join(low, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(low.select("a", F.col("low").alias("b"))))
    return moved.filter("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``: the smallest id it reaches.

    Ids are integers; null ends and self-links are ignored; an empty table gives an
    empty result. Each round is checkpointed to the shared checkpoint folder, and
    the number of rounds grows with the logarithm of the largest component.
    """
    links = (links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while True:
        mark = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if mark == before or mark[0] == 0:
            break
        before = mark
        links = _contract(_contract(links, both_ways=True), both_ways=False).checkpoint()
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
