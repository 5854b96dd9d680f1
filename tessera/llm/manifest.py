"""Merkle manifest of a dataset: every row's digest folds into one root, and a short proof ties it there.

Rows are the leaves of one tree per source, in key order; the roots of these trees are in turn the leaves
of a last tree. A parent is the digest of up to three consecutive nodes. One conditional aggregate per
level spreads the children of each parent into three columns, its slots: all slots together are hashed to
the parent, and the slots beside a child's own are the siblings that its proof needs.

Positions come from sorted ranges of rows, so a source with a large part of all rows is spread over
many tasks, and every join is on single parents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources import files
from ..sources.tables import read_raw

FANOUT = 3
_PATH = "array<struct<left: string, right: string>>"


def row_digest(columns: Sequence[Column | str]) -> Column:
    """Hexadecimal SHA-256 of a row: each value as its UTF-8 length, a colon and itself, ``-`` if null."""
    parts = []
    for column in columns:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf digest leads to along its path of siblings."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(path: Column) -> Column:
    """Digest of all siblings of a path, from the leaf up, each level from left to right."""
    return F.sha2(F.array_join(F.flatten(F.transform(path, lambda step: F.array(step["left"], step["right"]))), ""), 256)


def _placed(rows: DataFrame, tree: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with their ``place`` in their tree, from 0, and the ``last`` place of the tree."""
    by = [tree, *order]
    ranged = rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_row", F.monotonically_increasing_id())
    ranged = files.read_back(ranged, scratch_path(rows.sparkSession, "leaves"))
    part = F.shiftright("_row", 33).alias("_part")
    parts = ranged.groupBy(tree, part).agg(F.count(F.lit(1)).alias("_held"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy(tree).orderBy("_part")
    parts = parts.select(
        tree, "_part", "_first", (F.sum("_held").over(Window.partitionBy(tree)) - 1).alias("last"),
        F.coalesce(F.sum("_held").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    placed = ranged.withColumn("_part", part).join(parts, [tree, "_part"])
    return placed.withColumn("place", F.col("_row") - F.col("_first") + F.col("_before")).drop(
        "_row", "_part", "_first", "_before")


def _parents(nodes: DataFrame) -> DataFrame:
    """One row per parent of ``nodes(tree, last, place, node)``, its children spread into slots."""
    slot = F.col("place") % FANOUT
    slots = [F.max(F.when(slot == number, F.col("node"))).alias(f"slot_{number}") for number in range(FANOUT)]
    return nodes.where("last > 0").groupBy(
        "tree", F.expr(f"last div {FANOUT}").alias("last"), F.expr(f"place div {FANOUT}").alias("place")).agg(*slots)


def _digests(level: DataFrame) -> DataFrame:
    """The parents of a level as nodes of the next."""
    slots = [F.col(f"slot_{number}.digest") for number in range(FANOUT)]
    node = F.struct(F.sha2(F.concat_ws("", *slots), 256).alias("digest"))
    return level.select("tree", "last", "place", node.alias("node"))


def _children(level: DataFrame, above: DataFrame) -> DataFrame:
    """The children of a level's parents, their siblings put before the parent's path."""
    slots = [F.col(f"slot_{number}") for number in range(FANOUT)]
    joined = level.join(above, ["tree", "place"])
    children = []
    for number, own in enumerate(slots):
        step = F.struct(F.concat_ws("", *[s["digest"] for s in slots[:number]]).alias("left"),
                        F.concat_ws("", *[s["digest"] for s in slots[number + 1:]]).alias("right"))
        children.append(F.when(own.isNotNull(), F.struct(
            (F.col("place") * FANOUT + number).alias("place"), own.alias("node"),
            F.concat(F.array(step), "path").alias("path"))))
    return joined.select("tree", "subroot", "root", F.explode(F.array_compact(F.array(*children))).alias("child")).select(
        "tree", "subroot", "root", "child.*")


def _tree(leaves: DataFrame, finish) -> DataFrame:
    """Every leaf of ``leaves(tree, last, place, node)`` with its path and what ``finish`` says of its tree.

    ``finish`` takes ``(tree, digest)``, the top node of each tree, and adds ``subroot``, ``root`` and
    the ``path`` from there on.
    """
    height, last = 0, leaves.agg(F.max("last")).first()[0] or 0
    while last:
        height, last = height + 1, last // FANOUT
    levels, nodes, tops = [], leaves, []
    for _ in range(height):
        tops.append(nodes.where("last = 0").select("tree", F.col("node.digest").alias("digest")))
        levels.append(_parents(nodes).checkpoint())
        nodes = _digests(levels[-1])
    tops.append(nodes.where("last = 0").select("tree", F.col("node.digest").alias("digest")))
    ends = tops[0]
    for top in tops[1:]:
        ends = ends.unionByName(top)
    ends = finish(ends).checkpoint()
    above = None
    for level in reversed(levels):
        # Trees of this height start here, all others have come down from above.
        start = level.where("last = 0").select("tree", "place").join(ends, "tree")
        below = _children(level, start if above is None else above.drop("node").unionByName(start.select(
            "tree", "subroot", "root", "place", "path")))
        above = below
    lone = leaves.where("last = 0").join(ends, "tree").select("tree", "subroot", "root", "place", "node", "path")
    return lone if above is None else above.unionByName(lone)


def merkle_manifest(rows: DataFrame, tree: str, order: Sequence[str], leaf: str) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``path``, the siblings from each row's leaf up to the root.

    ``leaf`` holds row digests (``row_digest``). Rows of one ``tree`` (a null is a tree of its own, the
    first) follow ``order``; equal rows follow each other and are leaves each. The roots of the trees, in
    order of ``tree``, form the last tree. A lone node is its own root. An empty table has no root.
    """
    # A name that sorts nulls first and can be joined on.
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    named = rows.select(name.alias("tree"), *[F.col(c).alias(f"_order_{i}") for i, c in enumerate(order)],
                        F.struct(F.col(leaf).alias("digest"), F.struct(*rows.columns).alias("row")).alias("node"))
    leaves = _placed(named.withColumn("_leaf", F.col("node.digest")), "tree",
                     [f"_order_{i}" for i in range(len(order))] + ["_leaf"]).select("tree", "last", "place", "node")

    def to_root(ends: DataFrame) -> DataFrame:
        subroots = _placed(ends.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest"), "tree", ["source"])
        subroots = subroots.select("tree", "last", "place", F.struct("digest", "source").alias("node"))
        found = _tree(subroots, lambda top: top.select(
            "tree", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"), F.array().cast(_PATH).alias("path")))
        return found.select(F.col("node.source").alias("tree"), F.col("node.digest").alias("subroot"), "root", "path")

    return _tree(leaves, to_root).select("node.row.*", "subroot", "root", "path")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf, roots and proof of every stored document, with a trial of tampering.

    Every second document, by the checksum of its id, is verified with its line feeds deleted, which
    fails if it had any; the others are verified as they are.
    """
    def digest(text: Column) -> Column:
        return row_digest(["doc_id", "source", "lang", "n_chars", text])

    text, tampered = F.col("text"), F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    leaves = read_raw(spark, data_dir, "documents").select(
        "doc_id", "source", digest(text).alias("leaf"),
        F.when(tampered & text.contains("\n"), digest(F.replace(text, F.lit("\n"), F.lit("")))).alias("tampered"))
    proven = merkle_manifest(leaves, "source", ["doc_id"], "leaf")
    folded = proven.withColumn("folded_root", fold(F.coalesce("tampered", "leaf"), F.col("path")))
    return folded.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
