"""Approximate aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A sketch of 2^14 registers errs by about 0.8%; small groups are held almost exactly.
SKETCH_LOG_SIZE = 14


def approx_distinct_per_group(df: DataFrame, group_cols: Sequence[str], value_col: str,
                              out_col: str) -> DataFrame:
    """Distinct non-null ``value_col`` per group, estimated with mergeable HyperLogLog sketches."""
    sketch = F.hll_sketch_agg(value_col, F.lit(SKETCH_LOG_SIZE))
    return df.groupBy(*group_cols).agg(F.hll_sketch_estimate(sketch).alias(out_col))
