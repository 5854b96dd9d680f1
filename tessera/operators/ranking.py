"""Top-k per group and ordered scans that stay bounded per task.

``top_k_per_group`` uses ``row_number() <= k``, which Spark plans as a
``WindowGroupLimit`` on both sides of the shuffle: every map task keeps at most
k rows per group, so even a group holding a third of all rows ships only
k x (map tasks) rows to its reducer.

The prefix scans split the ordering key into fixed-width buckets: the window
inside a bucket is bounded by the bucket width, and only one summary row per
bucket is scanned across buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                    k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order`` and number them 1..k."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def prefix_max_before(df: DataFrame, group_cols: Sequence[str], order_col: str,
                      value_col: str, out_col: str, bucket_width: int = 1 << 20,
                      unique: bool = False) -> DataFrame:
    """Add ``out_col``: the max of ``value_col`` over rows of the same group with a
    strictly smaller integer ``order_col`` (null when there is none). ``unique`` says that
    no group repeats an ``order_col``; its values may then span all 64 bits."""
    b = "_pm_bucket"
    g = list(group_cols)
    df = df.withColumn(b, F.floor(F.col(order_col) / F.lit(bucket_width)))
    inner = Window.partitionBy(*g, b).orderBy(F.col(order_col))
    between = inner.rowsBetween if unique else inner.rangeBetween
    inner = between(Window.unboundedPreceding, -1)
    df = df.withColumn("_pm_inner", F.max(value_col).over(inner))
    per_bucket = df.groupBy(*g, b).agg(F.max(value_col).alias("_pm_bmax"))
    across = Window.partitionBy(*g).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    prior = per_bucket.select(*g, b, F.max("_pm_bmax").over(across).alias("_pm_prior"))
    out = df.join(prior, on=[*g, b], how="left")
    return out.withColumn(out_col, F.greatest("_pm_inner", "_pm_prior")).drop(
        b, "_pm_inner", "_pm_prior")


def previous_row(df: DataFrame, group_cols: Sequence[str], order_col: str,
                 cols: Sequence[str], prefix: str = "prev_",
                 bucket_width: int = 1 << 20) -> DataFrame:
    """Add ``prefix + c`` for ``order_col`` and each of ``cols``: the values of the
    row with the nearest strictly smaller ``order_col`` in the same group.

    ``order_col`` must be an integer key, unique within each group.
    """
    b = "_pr_bucket"
    g = list(group_cols)
    keep = [order_col, *cols]
    df = df.withColumn(b, F.floor(F.col(order_col) / F.lit(bucket_width)))
    inner = Window.partitionBy(*g, b).orderBy(order_col)
    df = df.select("*", *[F.lag(c).over(inner).alias(f"_pr_in_{c}") for c in keep])
    last = df.groupBy(*g, b).agg(
        F.max_by(F.struct(*keep), F.col(order_col)).alias("_pr_last"))
    across = Window.partitionBy(*g).orderBy(b)
    prior = last.select(*g, b, F.lag("_pr_last").over(across).alias("_pr_prior"))
    out = df.join(prior, on=[*g, b], how="left")
    first_in_bucket = F.col(f"_pr_in_{order_col}").isNull()
    out = out.select("*", *[
        F.when(first_in_bucket, F.col("_pr_prior")[c]).otherwise(F.col(f"_pr_in_{c}"))
        .alias(prefix + c) for c in keep])
    return out.drop(b, "_pr_prior", *[f"_pr_in_{c}" for c in keep])
