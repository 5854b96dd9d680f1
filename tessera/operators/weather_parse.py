"""Parsing rules for raw weather lines ``day : month : year : temperature : city``.

Three rules accept different lines, each validating only the fields it uses:

* lenient -- at least 4 fields, integer year (3rd), number temperature (4th);
  used by the yearly jobs.
* strict  -- exactly 5 fields, integer month (2nd), number temperature (4th);
  used by the monthly jobs.
* clean   -- exactly 5 fields, integer day, month and year, number temperature;
  the typed readings table.

Malformed lines never fail a job; they simply do not pass a rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_integer_text, is_number_text, split_fields, strip_ws
from .fence import materialize


def parse_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add the rule flags and typed fields to every line (other columns kept).

    Added columns: ``blank``, ``lenient_ok``, ``strict_ok``, ``clean_ok``,
    ``day``, ``month``, ``year``, ``temperature`` (doubles, NaN and infinities
    allowed) and ``city`` (5th field stripped). Typed fields are null where the
    text does not parse; each rule's flag says whether its fields are usable.

    The split and the whitespace stripping run once per line (``materialize``),
    so a rule's filter only re-checks short, already stripped fields.
    """
    fields = split_fields(F.col(value), ":")
    df = materialize(lines, {
        "_wx_blank": strip_ws(F.col(value)) == F.lit(""),
        "_wx_n": F.size(fields),
        "_wx_f": F.transform(F.slice(fields, 1, 5), strip_ws),
    })
    f = [F.get(F.col("_wx_f"), F.lit(i)) for i in range(5)]
    n = F.col("_wx_n")
    int_ok = [is_integer_text(f[i]) for i in range(3)]
    num_ok = is_number_text(f[3])
    return df.select(
        *lines.columns,
        F.col("_wx_blank").alias("blank"),
        ((n >= 4) & _true(int_ok[2]) & _true(num_ok)).alias("lenient_ok"),
        ((n == 5) & _true(int_ok[1]) & _true(num_ok)).alias("strict_ok"),
        ((n == 5) & _true(int_ok[0]) & _true(int_ok[1]) & _true(int_ok[2]) & _true(num_ok))
        .alias("clean_ok"),
        F.when(int_ok[0], f[0].try_cast("bigint")).alias("day"),
        F.when(int_ok[1], f[1].try_cast("bigint")).alias("month"),
        F.when(int_ok[2], f[2].try_cast("bigint")).alias("year"),
        F.when(num_ok, f[3].try_cast("double")).alias("temperature"),
        f[4].alias("city"),
    )


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def lenient_readings(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines the yearly jobs use, with ``year`` and ``temperature`` (other columns kept)."""
    return parse_lines(lines, value).filter("lenient_ok")


def strict_readings(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines the monthly jobs use, with ``month`` and ``temperature``."""
    return parse_lines(lines, value).filter("strict_ok")


def clean_readings(lines: DataFrame, value: str = "value") -> DataFrame:
    """Fully validated readings: line_id, day, month, year, temperature, city."""
    return (parse_lines(lines, value).filter("clean_ok")
            .select("line_id", "day", "month", "year", "temperature", "city"))


def nan_aware_max(col: Column) -> Column:
    """Largest non-NaN value; NaN only when every value is NaN (infinities are ordinary)."""
    return F.coalesce(F.max(F.when(~F.isnan(col), col)), F.max(col))


def nan_aware_min(col: Column) -> Column:
    """Smallest non-NaN value; NaN only when every value is NaN."""
    return F.coalesce(F.min(F.when(~F.isnan(col), col)), F.min(col))


def is_finite(col: Column) -> Column:
    return ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))
