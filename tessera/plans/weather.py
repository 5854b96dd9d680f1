"""Weather statistics over raw text lines ``day : month : year : temperature : city``.

Lines are parsed with built-in expressions only (see
``tessera.operators.weather_parse``); a malformed line never fails a job. All
per-key statistics are partial aggregates, so a city or year holding a large
share of the lines is combined on the map side before any shuffle.
"""

from __future__ import annotations

import numbers
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import NUMBER_PATTERN, WS_CLASS_RE2, double_to_text, is_integer_text, split_fields, strip_ws
from ..operators.fence import materialize, spread
from ..operators.ranking import prefix_max_before, previous_row
from ..operators.sketches import approx_distinct_per_group
from ..operators.weather_parse import (clean_readings, is_finite, lenient_readings,
                                       nan_aware_max, nan_aware_min, parse_lines,
                                       strict_readings)
from ..session import scratch_path
from ..sources import files
from ..sources.tables import load

# Python form of the number rule, for checking a threshold given as text.
_NUMBER_TEXT = re.compile(
    r"[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|inf|infinity)|nan", re.I)

MONTHS_REPORT_LABEL = "Number of months with temperature above threshold"

# Thresholds of the sweep report: -50.0 to 50.0 in steps of 5.
SWEEP_THRESHOLDS = [float(t) for t in range(-50, 51, 5)]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored lines, spread over the cores when stored in fewer splits (parsing is
    the CPU-heavy part of every weather report)."""
    return spread(_stored_lines(spark, data_dir))


def _stored_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "weather_lines")


# ---------------------------------------------------------------------------
# Yearly maxima


def yearly_max(lines: DataFrame) -> DataFrame:
    """(year, max_temperature) over lines passing the lenient rule."""
    return lenient_readings(lines).groupBy("year").agg(
        nan_aware_max(F.col("temperature")).alias("max_temperature"))


def max_temp_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest temperature of each year; malformed lines are skipped."""
    return yearly_max(_lines(spark, data_dir))


def max_temp_per_year_from_text(spark: SparkSession, glob: str) -> DataFrame:
    """The same report over raw text files (a folder or glob)."""
    return yearly_max(files.read_text_lines(spark, glob))




def yearly_max_lines(yearly: DataFrame) -> DataFrame:
    """Render (year, max_temperature) as ``year<TAB>temperature`` text lines."""
    return yearly.select(F.concat(F.col("year").cast("string"), F.lit("\t"),
                                  double_to_text(F.col("max_temperature"))).alias("value"))


def write_yearly_max(yearly: DataFrame, target: str) -> str:
    """Write one ``year<TAB>max`` line per year (no header) to ``target``, in year order."""
    return files.write_text(yearly_max_lines(yearly.orderBy("year")), target)


def read_yearly_max(spark: SparkSession, target: str) -> DataFrame:
    """Read ``year<TAB>temperature`` lines back as (year, max_temperature, line).

    A line without a tab or with a non-integer year fails the job.
    """
    lines = files.read_text_lines(spark, target).withColumnRenamed("value", "line")
    parts = F.split(F.col("line"), "\t", 2)
    year_text = F.get(parts, 0)
    temp_text = F.get(parts, 1)
    bad = F.raise_error(F.concat(F.lit("malformed result line: "), F.col("line")))
    return lines.select(
        F.when((F.size(parts) == 2) & is_integer_text(year_text), year_text.try_cast("bigint"))
        .otherwise(bad.cast("bigint")).alias("year"),
        F.when(temp_text.rlike(NUMBER_PATTERN) | (temp_text == "-inf"),
               temp_text.try_cast("double"))
        .otherwise(bad.cast("double")).alias("max_temperature"),
        "line")


def max_temp_tsv(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Yearly maxima written as tab-separated text files and read back typed."""
    target = target or scratch_path(spark, "yearly-max-tsv")
    write_yearly_max(max_temp_per_year(spark, data_dir), target)
    return read_yearly_max(spark, target).orderBy("year")


def min_max_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: lowest and highest non-NaN temperature and the number of used lines."""
    return lenient_readings(_lines(spark, data_dir)).groupBy("year").agg(
        nan_aware_min(F.col("temperature")).alias("min_temperature"),
        nan_aware_max(F.col("temperature")).alias("max_temperature"),
        F.count(F.lit(1)).alias("readings"))


def record_high_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years whose maximum beats every earlier year's maximum (NaN years ignored)."""
    yearly = max_temp_per_year(spark, data_dir).where(~F.isnan("max_temperature"))
    scanned = prefix_max_before(yearly, [], "year", "max_temperature", "previous_record",
                                unique=True, bucket_width=64)
    return scanned.where(F.col("previous_record").isNull()
                         | (F.col("max_temperature") > F.col("previous_record"))).select(
        "year", "max_temperature", "previous_record")


def yearly_max_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of the yearly maximum from the previous recorded year."""
    yearly = max_temp_per_year(spark, data_dir)
    with_prev = previous_row(yearly, [], "year", ["max_temperature"], bucket_width=64)
    return with_prev.select(
        "year", "max_temperature", "prev_year",
        (F.col("max_temperature") - F.col("prev_max_temperature")).alias("change"))


def temperature_quantiles_per_year(spark: SparkSession, data_dir: str,
                                   accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of non-NaN temperatures per year."""
    readings = lenient_readings(_lines(spark, data_dir)).where(~F.isnan("temperature"))
    q = readings.groupBy("year").agg(
        F.percentile_approx("temperature", [0.5, 0.9], accuracy).alias("q"))
    return q.select("year", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


# ---------------------------------------------------------------------------
# Monthly statistics


def validate_threshold(threshold) -> float:
    """A threshold must be given and numeric; checked before any data is read."""
    if threshold is None:
        raise ValueError("a temperature threshold is required")
    if isinstance(threshold, bool):
        raise ValueError(f"threshold must be a number, got {threshold!r}")
    if isinstance(threshold, numbers.Real):
        return float(threshold)
    if isinstance(threshold, str) and _NUMBER_TEXT.fullmatch(threshold.strip()):
        return float(threshold.strip())
    raise ValueError(f"threshold must be a number, got {threshold!r}")


def months_above(lines: DataFrame, threshold: float) -> DataFrame:
    """Distinct month values with a reading strictly above ``threshold`` (NaN never passes)."""
    t = F.col("temperature")
    passing = strict_readings(lines).where((t > F.lit(threshold)) & ~F.isnan(t))
    return passing.agg(F.count_distinct("month").alias("months_above_threshold"))


def months_above_threshold(spark: SparkSession, data_dir: str, threshold=30.0) -> DataFrame:
    """Number of distinct month numbers with a reading above ``threshold`` (one row)."""
    value = validate_threshold(threshold)
    return months_above(_lines(spark, data_dir), value)


def write_months_report(result: DataFrame, target: str) -> str:
    """Write the labelled count line for ``months_above_threshold`` to ``target``."""
    line = F.concat(F.lit(MONTHS_REPORT_LABEL + ": "),
                    F.col("months_above_threshold").cast("string"))
    return files.write_text(result.select(line.alias("value")), target)


def threshold_sweep(spark: SparkSession, data_dir: str,
                    thresholds: list[float] | None = None) -> DataFrame:
    """``months_above_threshold`` for every threshold of a list, in one pass.

    A month passes a threshold iff its largest non-NaN temperature does, so one
    aggregation to one row per month answers every threshold.
    """
    ths = [float(validate_threshold(t)) for t in (thresholds or SWEEP_THRESHOLDS)]
    t = F.col("temperature")
    per_month = strict_readings(_lines(spark, data_dir)).groupBy("month").agg(
        F.max(F.when(~F.isnan(t), t)).alias("top"))
    th_array = F.array(*[F.lit(x) for x in ths])
    flags = per_month.select(F.explode(F.transform(
        th_array, lambda th: F.struct(th.alias("threshold"),
                                      F.when(F.col("top") > th, 1).otherwise(0).alias("hit"))
    )).alias("s")).select("s.*")
    zeros = per_month.sparkSession.range(1).select(F.explode(F.transform(
        th_array, lambda th: F.struct(th.alias("threshold"), F.lit(0).alias("hit")))).alias("s")
    ).select("s.*")
    return flags.unionByName(zeros).groupBy("threshold").agg(
        F.sum("hit").cast("bigint").alias("months_above_threshold"))


def monthly_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest non-NaN temperature per month value (strict lines, all years)."""
    return strict_readings(_lines(spark, data_dir)).groupBy("month").agg(
        nan_aware_max(F.col("temperature")).alias("max_temperature"))


def max_per_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (year, month) of clean readings: highest non-NaN temperature and row count."""
    return clean_readings(_lines(spark, data_dir)).groupBy("year", "month").agg(
        nan_aware_max(F.col("temperature")).alias("max_temperature"),
        F.count(F.lit(1)).alias("readings"))


# ---------------------------------------------------------------------------
# Readings table and data quality


def clean_readings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings (line_id, day, month, year, temperature, city) of valid lines."""
    return clean_readings(_lines(spark, data_dir))


def write_clean_readings(lines: DataFrame, readings_target: str,
                         quarantine_target: str) -> tuple[str, str]:
    """Write the typed readings table and the rejected lines, from one parse."""
    parsed = parse_lines(lines)
    good = parsed.filter("clean_ok").select("line_id", "day", "month", "year",
                                            "temperature", "city")
    bad = parsed.filter(~F.col("clean_ok")).select(*lines.columns)
    return files.write_table(good, readings_target), files.write_table(bad, quarantine_target)


def quarantine_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the yearly-maximum job cannot use: line_id, file_name, value as stored."""
    parsed = parse_lines(_lines(spark, data_dir))
    return parsed.where(~F.col("lenient_ok")).select("line_id", "file_name", "value")


def write_quarantine(malformed: DataFrame, target: str) -> int:
    """Write malformed lines to ``target`` and return how many were written."""
    return malformed.sparkSession.read.parquet(files.write_table(malformed, target)).count()


def file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: lines, blank lines and how many lines each rule accepts."""
    parsed = parse_lines(_lines(spark, data_dir))
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), _count_true("blank").alias("blank_lines"),
        _count_true("lenient_ok").alias("lenient_ok"), _count_true("strict_ok").alias("strict_ok"),
        _count_true("clean_ok").alias("clean_ok"))


def _count_true(c: str):
    return F.sum(F.col(c).cast("int")).cast("bigint")


def line_validity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per combination of (lenient rule accepts, strict rule accepts)."""
    parsed = parse_lines(_lines(spark, data_dir))
    return parsed.groupBy("lenient_ok", "strict_ok").agg(F.count(F.lit(1)).alias("lines"))


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-identical line values stored in two or more rows."""
    return (_stored_lines(spark, data_dir).groupBy("value")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("line_id").alias("first_line_id"))
            .where(F.col("copies") >= 2))


DUPLICATE_LINES_SQL = """
SELECT value, count(*) AS copies, min(line_id) AS first_line_id
FROM weather_lines GROUP BY value HAVING count(*) >= 2
"""


def ingest_lines(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Land every line unchanged as UTF-8 text files, then read the landed files back."""
    target = target or scratch_path(spark, "weather-ingest")
    files.write_text(_stored_lines(spark, data_dir), target)
    return files.read_text_lines(spark, target)


def read_pairs(lines: DataFrame, value: str = "value") -> DataFrame:
    """Replace text column ``value`` by the (key, value) of its tab-separated pair.

    A line is kept if it has exactly two parts and the first is a 64-bit integer; all others
    are skipped. The second part stays as it is.
    """
    parts = split_fields(F.col(value), "\t")
    split = materialize(lines, {"_parts": parts}, keep=[c for c in lines.columns if c != value])
    key = strip_ws(F.get("_parts", 0))
    return split.where((F.size("_parts") == 2) & is_integer_text(key)).select(
        *[c for c in split.columns if c != "_parts"], key.try_cast("bigint").alias("key"),
        F.get("_parts", 1).alias("value"))


def month_temperature_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month and temperature text of the raw lines, by way of tab-separated pair lines."""
    fields = F.split("value", ":", -1)
    line = F.when(F.size(fields) >= 4, F.concat(F.get(fields, 1), F.lit("\t"), F.get(fields, 3))).otherwise(F.col("value"))
    return read_pairs(_stored_lines(spark, data_dir).select("line_id", line.alias("value")))


# ---------------------------------------------------------------------------
# City climatology


def _city_readings(lines: DataFrame) -> DataFrame:
    return clean_readings(lines).where(F.col("city") != F.lit(""))


def city_monthly_stats(lines: DataFrame) -> DataFrame:
    """(city, month, readings, mean_temperature, stddev_temperature) over finite readings."""
    r = _city_readings(lines).where(F.col("month").between(1, 12) & is_finite(F.col("temperature")))
    return r.groupBy("city", "month").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("temperature").alias("mean_temperature"),
        F.stddev_pop("temperature").alias("stddev_temperature"))


def city_monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly climatology per city: readings, mean and population standard deviation."""
    return city_monthly_stats(_lines(spark, data_dir))


def anomalies(spark: SparkSession, data_dir: str, min_readings: int = 10,
              z: float = 3.0) -> DataFrame:
    """Readings more than ``z`` standard deviations from their city-month mean.

    Only groups with at least ``min_readings`` readings and a positive spread are
    judged. The group statistics are a small aggregate joined back to the
    readings; the planner broadcasts it or splits a hot city's partition.
    """
    lines = _lines(spark, data_dir)
    stats = city_monthly_stats(lines).where(
        (F.col("readings") >= min_readings) & (F.col("stddev_temperature") > 0))
    r = _city_readings(lines).where(F.col("month").between(1, 12)
                                    & is_finite(F.col("temperature")))
    j = r.join(stats.select("city", "month", "mean_temperature", "stddev_temperature"),
               ["city", "month"])
    dev = F.col("temperature") - F.col("mean_temperature")
    return j.where(F.abs(dev) > F.lit(z) * F.col("stddev_temperature")).select(
        "line_id", "city", "month", "year", "temperature", "mean_temperature",
        (dev / F.col("stddev_temperature")).alias("z_score"))


def city_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: lowest and highest temperature, the first year each occurred, readings."""
    r = _city_readings(_lines(spark, data_dir)).where(~F.isnan("temperature"))
    per_year = r.groupBy("city", "year").agg(
        F.min("temperature").alias("lo"), F.max("temperature").alias("hi"),
        F.count(F.lit(1)).alias("n"))
    agg = per_year.groupBy("city").agg(
        F.min(F.struct("lo", "year")).alias("mn"),
        F.min(F.struct(F.negative("hi").alias("below"), "year")).alias("mx"),
        F.sum("n").alias("readings"))
    return agg.select("city", F.col("mn.lo").alias("min_temperature"),
                      F.col("mn.year").alias("min_year"),
                      F.negative("mx.below").alias("max_temperature"),
                      F.col("mx.year").alias("max_year"), "readings")


def city_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line temperature = intercept + slope * year per city."""
    r = _city_readings(_lines(spark, data_dir)).where(is_finite(F.col("temperature")))
    y, x = F.col("temperature"), F.col("year").cast("double")
    agg = r.groupBy("city").agg(
        F.count(F.lit(1)).alias("points"),
        F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"),
        (F.min("year") < F.max("year")).alias("spread"))
    return agg.select("city", "points",
                      F.when(F.col("spread"), F.col("slope")).alias("slope"),
                      F.when(F.col("spread"), F.col("intercept")).alias("intercept"))


def yearly_departure(spark: SparkSession, data_dir: str, first: int = 1961, last: int = 1990) -> DataFrame:
    """How far each year was from the normal of ``first`` to ``last``, corrected for season and place.

    A reading departs from the mean of its city and month over the normal years; a city's
    departure in a year is the mean over its readings, a year's the plain mean over its cities.
    Everything follows from sums per city, month and year, which are joined instead of readings.
    """
    readings = _city_readings(_lines(spark, data_dir)).where(
        F.col("month").between(1, 12) & is_finite(F.col("temperature")))
    sums = readings.groupBy("city", "month", "year").agg(
        F.sum("temperature").alias("total"), F.count(F.lit(1)).alias("n"))
    normals = (sums.where(F.col("year").between(first, last)).groupBy("city", "month")
               .agg((F.sum("total") / F.sum("n")).alias("normal")))
    cities = (sums.join(normals, ["city", "month"]).groupBy("city", "year")
              .agg(F.sum("n").alias("n"), (F.sum(F.col("total") - F.col("n") * F.col("normal")) / F.sum("n")).alias("mean")))
    return cities.groupBy("year").agg(F.count(F.lit(1)).alias("cities"), F.sum("n").alias("readings"),
                                      F.avg("mean").alias("departure"))


def city_level_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The year in which each city's temperature level shifted most.

    A city's level in a year is the mean departure of its readings from the city's monthly means.
    Its years are cut in two so that the levels differ least from the mean of their part; of equal
    cuts the earliest wins. Readings are summed up per city, month and year first, so each city is
    left with one row per year.
    """
    readings = _city_readings(_lines(spark, data_dir)).where(
        F.col("month").between(1, 12) & is_finite(F.col("temperature")))
    sums = files.read_back(readings.groupBy("city", "month", "year").agg(
        F.sum("temperature").alias("total"), F.count(F.lit(1)).alias("n")), scratch_path(spark, "city-months"))
    normals = sums.groupBy("city", "month").agg((F.sum("total") / F.sum("n")).alias("normal"))
    levels = sums.join(normals, ["city", "month"]).groupBy("city", "year").agg(
        (F.sum(F.col("total") - F.col("n") * F.col("normal")) / F.sum("n")).alias("level"))
    years = Window.partitionBy("city").orderBy("year")
    before, after = years.rowsBetween(Window.unboundedPreceding, -1), years.rowsBetween(0, Window.unboundedFollowing)
    cuts = levels.select("city", "year", F.avg("level").over(before).alias("level_before"),
                         F.avg("level").over(after).alias("level_after"),
                         F.count("level").over(before).alias("n"), F.count("level").over(after).alias("m"))
    # The better a cut, the more of the squared differences lie between its parts.
    between = F.col("n") * F.col("m") / (F.col("n") + F.col("m")) * F.pow(F.col("level_after") - F.col("level_before"), 2)
    cuts = cuts.where("n > 0").withColumn("between", between)
    best = F.max("between").over(Window.partitionBy("city"))
    first = cuts.withColumn("best", best).where(F.col("between") >= F.col("best") - 1e-9).groupBy("city").agg(
        F.min(F.struct(F.col("year").alias("shift_year"), "level_before", "level_after")).alias("cut"))
    return first.select("city", "cut.*", (F.col("cut.level_after") - F.col("cut.level_before")).alias("shift"))


def distinct_cities_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct cities reporting each year."""
    r = _city_readings(_lines(spark, data_dir)).select("year", "city")
    return approx_distinct_per_group(r, ["year"], "city", "distinct_cities")


def city_clusters(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Group cities by the shape of their monthly mean temperature profile (k-means).

    Each city gets a 12-value profile of monthly means, a month without readings
    counting as the mean of its other months, centred on its own annual mean and scaled by its own spread,
    so cities group by the shape of the seasonal cycle rather than by how warm
    they are. Returns (city, cluster, annual_mean, seasonal_range).

    The profile table (one row per city) is checkpointed to the shared
    checkpoint folder before fitting, so the k-means passes read it instead of
    re-parsing the lines.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    stats = city_monthly_stats(_lines(spark, data_dir))
    # At most 12 (month, mean) pairs per city: a bounded list.
    profiles = (stats.groupBy("city")
                .agg(F.map_from_entries(F.collect_list(F.struct("month", "mean_temperature"))).alias("p"),
                     F.avg("mean_temperature").alias("usual"))
                .select("city", F.transform(F.sequence(F.lit(1), F.lit(12)), lambda month: F.coalesce(
                    F.try_element_at("p", month.cast("bigint")), F.col("usual"))).alias("m")))
    mean = F.aggregate("m", F.lit(0.0), lambda acc, x: acc + x) / F.lit(12.0)
    shaped = profiles.select("city", "m", mean.alias("annual_mean"))
    var = F.aggregate("m", F.lit(0.0), lambda acc, x: acc + (x - F.col("annual_mean"))
                      * (x - F.col("annual_mean"))) / F.lit(12.0)
    shaped = shaped.select("*", F.sqrt(var).alias("sd"),
                           (F.array_max("m") - F.array_min("m")).alias("seasonal_range"))
    features = shaped.select(
        "city", "annual_mean", "seasonal_range",
        array_to_vector(F.transform("m", lambda x: F.when(
            F.col("sd") > 0, (x - F.col("annual_mean")) / F.col("sd")).otherwise(F.lit(0.0))))
        .alias("features")).checkpoint()
    n_cities = features.count()
    if n_cities == 0:
        return spark.createDataFrame(
            [], "city string, cluster int, annual_mean double, seasonal_range double")
    model = KMeans(k=min(k, n_cities), seed=seed, featuresCol="features",
                   predictionCol="cluster").fit(features)
    return model.transform(features).select(
        "city", F.col("cluster").cast("int").alias("cluster"), "annual_mean", "seasonal_range")


# ---------------------------------------------------------------------------
# The same definitions in DuckDB SQL, over a view ``weather_lines``.

# Whitespace class and number rules in RE2 syntax (same sets as the Spark rules).
_DUCK_WS = WS_CLASS_RE2
_DUCK_NUM = r"[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))|(?i:nan)"

_PARSED_LINES_SQL = """
WITH raw AS (
  SELECT line_id, file_name, value,
         string_split(regexp_replace(value, '%STRIP%', '', 'g'), ':') AS f
  FROM weather_lines),
fld AS (
  SELECT line_id, file_name, value, len(f) AS n,
         regexp_replace(value, '%STRIP%', '', 'g') = '' AS blank,
         regexp_replace(f[1], '%STRIP%', '', 'g') AS f1,
         regexp_replace(f[2], '%STRIP%', '', 'g') AS f2,
         regexp_replace(f[3], '%STRIP%', '', 'g') AS f3,
         regexp_replace(f[4], '%STRIP%', '', 'g') AS f4,
         regexp_replace(f[5], '%STRIP%', '', 'g') AS f5
  FROM raw),
chk AS (
  SELECT *,
    coalesce(regexp_full_match(f1, '[+-]?[0-9]+') AND TRY_CAST(f1 AS BIGINT) IS NOT NULL, false) AS i1,
    coalesce(regexp_full_match(f2, '[+-]?[0-9]+') AND TRY_CAST(f2 AS BIGINT) IS NOT NULL, false) AS i2,
    coalesce(regexp_full_match(f3, '[+-]?[0-9]+') AND TRY_CAST(f3 AS BIGINT) IS NOT NULL, false) AS i3,
    coalesce(regexp_full_match(f4, '%NUM%'), false) AS n4
  FROM fld),
parsed AS (
  SELECT line_id, file_name, value, blank,
    n >= 4 AND i3 AND n4 AS lenient_ok,
    n = 5 AND i2 AND n4 AS strict_ok,
    n = 5 AND i1 AND i2 AND i3 AND n4 AS clean_ok,
    CASE WHEN i1 THEN TRY_CAST(f1 AS BIGINT) END AS day,
    CASE WHEN i2 THEN TRY_CAST(f2 AS BIGINT) END AS month,
    CASE WHEN i3 THEN TRY_CAST(f3 AS BIGINT) END AS year,
    CASE WHEN n4 THEN TRY_CAST(f4 AS DOUBLE) END AS temperature,
    f5 AS city
  FROM chk)
"""


def _with_parsed(body: str) -> str:
    head = (_PARSED_LINES_SQL.replace("%STRIP%", f"^{_DUCK_WS}+|{_DUCK_WS}+$")
            .replace("%NUM%", _DUCK_NUM))
    return head + body


_NAN_MAX = "coalesce(max(temperature) FILTER (WHERE NOT isnan(temperature)), max(temperature))"
_NAN_MIN = "coalesce(min(temperature) FILTER (WHERE NOT isnan(temperature)), min(temperature))"
_CITY = "clean_ok AND city <> ''"

MAX_TEMP_PER_YEAR_SQL = _with_parsed(f"""
SELECT year, {_NAN_MAX} AS max_temperature FROM parsed WHERE lenient_ok GROUP BY year
""")

MONTHS_ABOVE_THRESHOLD_SQL = _with_parsed("""
SELECT count(DISTINCT month) AS months_above_threshold FROM parsed
WHERE strict_ok AND temperature > 30.0 AND NOT isnan(temperature)
""")

MIN_MAX_PER_YEAR_SQL = _with_parsed(f"""
SELECT year, {_NAN_MIN} AS min_temperature, {_NAN_MAX} AS max_temperature, count(*) AS readings
FROM parsed WHERE lenient_ok GROUP BY year
""")

MONTHLY_MAX_SQL = _with_parsed(f"""
SELECT month, {_NAN_MAX} AS max_temperature FROM parsed WHERE strict_ok GROUP BY month
""")

MAX_PER_YEAR_MONTH_SQL = _with_parsed(f"""
SELECT year, month, {_NAN_MAX} AS max_temperature, count(*) AS readings
FROM parsed WHERE clean_ok GROUP BY year, month
""")

CLEAN_READINGS_SQL = _with_parsed("""
SELECT line_id, day, month, year, temperature, city FROM parsed WHERE clean_ok
""")

QUARANTINE_MALFORMED_SQL = _with_parsed("""
SELECT line_id, file_name, value FROM parsed WHERE NOT lenient_ok
""")

FILE_QUALITY_SQL = _with_parsed("""
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE blank) AS blank_lines,
       count(*) FILTER (WHERE lenient_ok) AS lenient_ok,
       count(*) FILTER (WHERE strict_ok) AS strict_ok,
       count(*) FILTER (WHERE clean_ok) AS clean_ok
FROM parsed GROUP BY file_name
""")

LINE_VALIDITY_COUNTS_SQL = _with_parsed("""
SELECT lenient_ok, strict_ok, count(*) AS lines FROM parsed GROUP BY lenient_ok, strict_ok
""")

THRESHOLD_SWEEP_SQL = _with_parsed("""
, t AS (SELECT CAST(x AS DOUBLE) AS threshold FROM range(-50, 51, 5) r(x))
SELECT t.threshold,
       (SELECT count(DISTINCT month) FROM parsed
        WHERE strict_ok AND temperature > t.threshold AND NOT isnan(temperature))
         AS months_above_threshold
FROM t
""")

RECORD_HIGH_YEARS_SQL = _with_parsed(f"""
, y AS (SELECT year, {_NAN_MAX} AS m FROM parsed WHERE lenient_ok GROUP BY year),
z AS (SELECT year, m, max(m) OVER (ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             AS prev FROM y WHERE NOT isnan(m))
SELECT year, m AS max_temperature, prev AS previous_record FROM z WHERE prev IS NULL OR m > prev
""")

YEARLY_MAX_CHANGE_SQL = _with_parsed(f"""
, y AS (SELECT year, {_NAN_MAX} AS m FROM parsed WHERE lenient_ok GROUP BY year)
SELECT year, m AS max_temperature, lag(year) OVER (ORDER BY year) AS prev_year,
       m - lag(m) OVER (ORDER BY year) AS change
FROM y
""")

CITY_MONTHLY_MEAN_SQL = _with_parsed(f"""
SELECT city, month, count(*) AS readings, avg(temperature) AS mean_temperature,
       stddev_pop(temperature) AS stddev_temperature
FROM parsed WHERE {_CITY} AND month BETWEEN 1 AND 12 AND isfinite(temperature)
GROUP BY city, month
""")

ANOMALIES_SQL = _with_parsed(f"""
, r AS (SELECT * FROM parsed
        WHERE {_CITY} AND month BETWEEN 1 AND 12 AND isfinite(temperature)),
s AS (SELECT city, month, avg(temperature) AS mu, stddev_pop(temperature) AS sd, count(*) AS n
      FROM r GROUP BY city, month)
SELECT r.line_id, r.city, r.month, r.year, r.temperature, s.mu AS mean_temperature,
       (r.temperature - s.mu) / s.sd AS z_score
FROM r JOIN s ON r.city = s.city AND r.month = s.month
WHERE s.n >= 10 AND s.sd > 0 AND abs(r.temperature - s.mu) > 3 * s.sd
""")

CITY_EXTREMES_SQL = _with_parsed(f"""
, c AS (SELECT * FROM parsed WHERE {_CITY} AND NOT isnan(temperature)),
m AS (SELECT city, min(temperature) AS lo, max(temperature) AS hi, count(*) AS readings
      FROM c GROUP BY city)
SELECT m.city, m.lo AS min_temperature, min(c.year) FILTER (WHERE c.temperature = m.lo) AS min_year,
       m.hi AS max_temperature, min(c.year) FILTER (WHERE c.temperature = m.hi) AS max_year,
       m.readings
FROM m JOIN c ON m.city = c.city GROUP BY m.city, m.lo, m.hi, m.readings
""")

CITY_TREND_SQL = _with_parsed(f"""
SELECT city, count(*) AS points,
       CASE WHEN min(year) < max(year) THEN regr_slope(temperature, year) END AS slope,
       CASE WHEN min(year) < max(year) THEN regr_intercept(temperature, year) END AS intercept
FROM parsed WHERE {_CITY} AND isfinite(temperature) GROUP BY city
""")

INGEST_LINES_SQL = "SELECT value FROM weather_lines"

MAX_TEMP_TSV_SQL = _with_parsed(f"""
, y AS (SELECT year, {_NAN_MAX} AS m FROM parsed WHERE lenient_ok GROUP BY year)
SELECT year, m AS max_temperature, CAST(year AS VARCHAR) || chr(9) || CAST(m AS VARCHAR) AS line
FROM y
""")

CITY_LEVEL_SHIFT_SQL = _with_parsed(f"""
, r AS (SELECT city, year, temperature - avg(temperature) OVER (PARTITION BY city, month) AS departure
        FROM parsed WHERE {_CITY} AND month BETWEEN 1 AND 12 AND isfinite(temperature)),
l AS (SELECT city, year, avg(departure) AS level FROM r GROUP BY ALL),
c AS (SELECT a.city, a.year AS shift_year, avg(b.level) FILTER (WHERE b.year < a.year) AS level_before,
             avg(b.level) FILTER (WHERE b.year >= a.year) AS level_after,
             var_pop(b.level) FILTER (WHERE b.year < a.year) * count(*) FILTER (WHERE b.year < a.year)
             + var_pop(b.level) FILTER (WHERE b.year >= a.year) * count(*) FILTER (WHERE b.year >= a.year) AS left_over
      FROM l a JOIN l b ON a.city = b.city GROUP BY ALL HAVING level_before IS NOT NULL)
SELECT city, shift_year, level_before, level_after, level_after - level_before AS shift FROM c
WHERE left_over <= (SELECT min(left_over) FROM c d WHERE d.city = c.city) + 1e-9
QUALIFY row_number() OVER (PARTITION BY city ORDER BY shift_year) = 1
""")
