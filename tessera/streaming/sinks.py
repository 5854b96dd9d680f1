"""Restartable sinks and lifecycle helpers for Structured Streaming queries.

Update-mode aggregations (running maxima, counts) emit, per micro-batch, the new
value of every key that changed. ``UpdateLog`` stores each micro-batch under its
epoch, so a batch replayed after a failure replaces itself, and ``read_latest``
folds the log to the newest value per key. Together with the query checkpoint
this gives an exactly-once, durable result table without rewriting earlier output.
"""

from __future__ import annotations

import posixpath
import re
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources import files


def trigger_options(trigger: str | None) -> dict:
    """``'available_now'`` processes what is there and stops; otherwise an interval."""
    if trigger in (None, "available_now"):
        return {"availableNow": True}
    return {"processingTime": trigger}


class UpdateLog:
    """foreachBatch target that stores each epoch's updated rows once.

    The totals in a result folder belong to one checkpoint. A query with another one
    would start them from zero, so it is refused.
    """

    def __init__(self, target: str, checkpoint: str):
        self.target = posixpath.join(target, "updates")
        self.checkpoint = checkpoint
        self.run: str | None = None

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        if self.run is None:
            run = files.run_id(spark, self.checkpoint)
            if set(files.folder_names(spark, self.target)) - {f"run={run}"}:
                raise ValueError(f"{self.target} holds running totals of another checkpoint than "
                                 f"{self.checkpoint}: go on from that one or choose a new result folder")
            self.run = run
        files.write_epoch(batch, self.target, self.run, epoch)


def _bases(spark: SparkSession, target: str) -> tuple[str, int]:
    """The newest compacted base and the last epoch it covers; -1 without one.

    A base still being written, left over by a compaction cut short or replaced by another has a
    longer name and is passed over.
    """
    folder = posixpath.join(target, "bases")
    names = (re.fullmatch(r"through=([0-9]+)", name) for name in files.folder_names(spark, folder))
    through = max((int(found[1]) for found in names if found), default=-1)
    return posixpath.join(folder, f"through={through}"), through


def read_latest(spark: SparkSession, target: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The newest row per key from an ``UpdateLog`` (a grouped aggregate, no sort)."""
    base, through = _bases(spark, target)
    log = files.read_epochs(spark, posixpath.join(target, "updates"), schema).where(F.col("epoch") > through)
    if through >= 0:
        log = log.unionByName(spark.read.schema(schema).parquet(base).withColumn("epoch", F.lit(through)))
    values = [c for c in log.columns if c not in keys and c != "epoch"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("_v"))
    return latest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])


def compact(spark: SparkSession, target: str, keys: Sequence[str], schema: str) -> int:
    """Fold an ``UpdateLog`` into one base of its latest rows; returns the last epoch covered, or -1.

    Safe while the stream keeps running: later epochs are still read after the base, and one
    stored meanwhile may be folded in as well, which changes no key's newest row. The
    covered epochs are no longer read; deleting them is left to the folder's retention rules.
    """
    through = (files.read_epochs(spark, posixpath.join(target, "updates"), schema)
               .agg(F.max("epoch").alias("last")).first().last)
    base, before = _bases(spark, target)
    if through is None or through <= before:
        return before
    files.write_table(read_latest(spark, target, keys, schema), posixpath.join(target, "bases", f"through={through}"))
    return through


def stop_gracefully(query: StreamingQuery, timeout_s: float = 600.0, poll_s: float = 0.2) -> None:
    """Stop after the micro-batch in progress (if any) has finished and committed."""
    deadline = time.monotonic() + timeout_s
    while query.isActive and query.status.get("isTriggerActive") and time.monotonic() < deadline:
        time.sleep(poll_s)
    query.stop()


def run_until_done(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to drain its input and stop; surface failures."""
    if timeout_s is None:
        query.awaitTermination()
    else:
        query.awaitTermination(timeout_s)
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {exc}")
