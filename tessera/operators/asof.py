"""As-of lookups: the last earlier row of the same key, with busy keys split by time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_before(rows: DataFrame, found: DataFrame, key: str, time: str, bucket: str, out: str) -> DataFrame:
    """Add ``out`` to each of ``rows``: the greatest struct ``found.row`` of its ``key`` with an earlier ``time``.

    ``found`` has the columns ``key``, ``time``, ``bucket`` and ``row``, a struct that starts with the
    time. ``bucket`` must rise with ``time`` in both tables. Rows are sorted within one key and
    bucket only; what earlier buckets hold comes from one row per key and bucket, so a key with a
    large part of all rows is spread over as many tasks as it has buckets. Every row is returned
    once; ``out`` is null for those with a null key or time and for those without an earlier row.
    """
    columns, nothing = rows.columns, F.lit(None).cast(found.schema["row"].dataType)
    known = F.col(key).isNotNull() & F.col(time).isNotNull()
    asked = rows.where(known).select(key, time, bucket, F.struct(*columns).alias("_asked"), nothing.alias("row"))
    offered = found.where(known).select(
        key, time, bucket, F.lit(None).cast(asked.schema["_asked"].dataType).alias("_asked"), "row")
    both = asked.unionByName(offered)
    # At equal times the asking rows come first, so they see strictly earlier rows only.
    within = Window.partitionBy(key, bucket).orderBy(time, F.col("_asked").isNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = both.withColumn("_within", F.max("row").over(within)).where(F.col("_asked").isNotNull())
    earlier = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy(key, bucket).agg(F.max("row").alias("_held")).select(
        key, bucket, F.max("_held").over(earlier).alias("_carried"))
    matched = placed.join(carried, [key, bucket]).select(
        *[F.col("_asked")[c].alias(c) for c in columns], F.coalesce("_within", "_carried").alias(out))
    return matched.unionByName(rows.where(~known).withColumn(out, nothing))
