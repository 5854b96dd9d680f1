"""Compute expensive intermediate columns exactly once.

The optimizer pushes filters below projections by substituting each column's
defining expression into the filter. For cheap columns that is a win; for a
column defined by regex parsing or array sorting it means the work is done
again in the filter (and once more per reference). Columns produced by a
generator are not substitutable, so ``materialize`` emits the given columns
through ``inline_outer`` over a one-element array: one row out per row in,
each expression evaluated once, and later filters stay above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def materialize(df: DataFrame, columns: dict[str, Column], keep: list[str] | None = None) -> DataFrame:
    """``df`` with ``columns`` added (``keep`` limits the columns carried through)."""
    carried = df.columns if keep is None else keep
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(*carried, F.inline_outer(F.array(packed)))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over the session's cores when it has fewer input splits.

    CPU-heavy per-row work (regex parsing, per-message word sorting) on an input
    stored as a few large row groups would otherwise run in a few tasks. A large
    input already has at least as many splits as cores and is returned unchanged,
    so this never adds a shuffle at scale.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
