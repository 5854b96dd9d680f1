"""Shards of nearly equal size: the smallest feasible largest shard over ordered atomic groups.

Documents with equal texts form a group that is never split. Groups are ordered by the
hash of their text and gathered into at most 65,536 units by its first bits, so the sizes
that the cutting works on are bounded whatever the input. A binary search finds the
smallest capacity with which a greedy pass needs no more shards than allowed; the units
are then cut there.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from ..sources.tables import read_raw

UNITS = 1 << 16
ROWS_PER_BLOCK = 50_000


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The least capacity with which contiguous runs of ``sizes`` fit into ``shards`` shards."""
    ends = np.cumsum(sizes)
    low, high = int(max(sizes.max(), -(-int(ends[-1]) // shards))), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        filled = 0
        for _ in range(shards):
            cut = np.searchsorted(ends, filled + middle, side="right")
            filled = int(ends[cut - 1]) if cut else 0
        low, high = (low, middle) if filled == ends[-1] else (middle + 1, high)
    return low


def cut_evenly(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of every unit: contiguous, none above the smallest capacity.

    Of the cuts that this capacity allows, each shard takes the one nearest to an equal
    part of what is left, so that room is spread over all shards and not left to the last.
    """
    capacity = smallest_capacity(sizes, shards)
    ends = np.concatenate(([0], np.cumsum(sizes)))
    first = [len(sizes)]  # first[k]: from here on, k shards are enough
    for _ in range(shards):
        first.append(int(np.searchsorted(ends, ends[first[-1]] - capacity, side="left")))
    cuts = [0]
    for left in range(shards, 0, -1):
        begun = ends[cuts[-1]]
        farthest = int(np.searchsorted(ends, begun + capacity, side="right")) - 1
        even = int(np.abs(ends - (begun + (ends[-1] - begun) / left)).argmin())
        cuts.append(min(max(even, first[left - 1], cuts[-1]), farthest))
    return np.searchsorted(cuts[1:-1], np.arange(len(sizes)), side="right")


def unit_shards(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of every unit. A unit above an equal part of the rest gets a shard of its own."""
    found = np.zeros(len(sizes), np.int64)
    order = np.argsort(-sizes, kind="stable")
    alone = 0
    while alone < min(shards - 1, len(order)) and sizes[order[alone]] * (shards - alone) > sizes[order[alone:]].sum():
        found[order[alone]] = alone
        alone += 1
    rest = np.sort(order[alone:])
    if len(rest):
        found[rest] = alone + cut_evenly(sizes[rest], shards - alone)
    return found


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, size, text_crc32, shard, slot)`` per row of ``docs``.

    ``size`` is the text's UTF-8 length plus one; a null text counts as empty. Rows with
    equal texts share a shard. ``slot`` numbers the rows of a shard from 0 without gaps, in
    an order that only their keys decide; repeated keys are told apart arbitrarily. Rows with
    a null key are placed too. Fewer texts than shards leave shards empty. Other columns are
    not read. An empty table gives an empty result.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    sized = docs.select(
        F.col(key).alias("id"), (F.octet_length(body) + F.lit(1)).cast("long").alias("size"),
        F.crc32(body).alias("crc"), F.pmod(F.xxhash64(body), F.lit(UNITS)).cast("int").alias("unit")).checkpoint()
    units = sized.groupBy("unit").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).orderBy("unit").toPandas()
    placed = unit_shards(units["size"].to_numpy(), shards) if len(units) else []
    places = docs.sparkSession.createDataFrame(
        [(int(u), int(s)) for u, s in zip(units["unit"], placed)], "unit int, shard int")
    blocks = int(units["rows"].sum()) // ROWS_PER_BLOCK + 1
    rows = (sized.join(F.broadcast(places), "unit")
            .withColumn("block", F.pmod(F.xxhash64("id", F.lit("block")), F.lit(blocks))))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("shard", "block").agg(F.count("*").alias("held"))
               .select("shard", "block", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("offset")))
    slot = F.row_number().over(Window.partitionBy("shard", "block").orderBy("id")) - 1
    return (rows.withColumn("slot", slot).join(offsets, ["shard", "block"])
            .select(F.col("id").alias(key), "size", F.col("crc").alias("text_crc32"), "shard",
                    (F.col("slot") + F.col("offset")).alias("slot")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in sixteen shards of nearly equal bytes."""
    placed = assign_shards(read_raw(spark, data_dir, "documents"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
