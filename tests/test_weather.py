"""Weather jobs against DuckDB SQL of the same rules, plus edge lines and round trips."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from tessera.plans import weather as W
from tessera.sources.tables import load

from .conftest import assert_same_rows, data_dir, duck_for, rows_of_duck, rows_of_spark

CASES = [
    (W.max_temp_per_year, W.MAX_TEMP_PER_YEAR_SQL),
    (W.months_above_threshold, W.MONTHS_ABOVE_THRESHOLD_SQL),
    (W.min_max_per_year, W.MIN_MAX_PER_YEAR_SQL),
    (W.monthly_max, W.MONTHLY_MAX_SQL),
    (W.max_per_year_month, W.MAX_PER_YEAR_MONTH_SQL),
    (W.clean_readings_table, W.CLEAN_READINGS_SQL),
    (W.quarantine_malformed, W.QUARANTINE_MALFORMED_SQL),
    (W.file_quality, W.FILE_QUALITY_SQL),
    (W.line_validity_counts, W.LINE_VALIDITY_COUNTS_SQL),
    (W.threshold_sweep, W.THRESHOLD_SWEEP_SQL),
    (W.record_high_years, W.RECORD_HIGH_YEARS_SQL),
    (W.yearly_max_change, W.YEARLY_MAX_CHANGE_SQL),
    (W.city_monthly_mean, W.CITY_MONTHLY_MEAN_SQL),
    (W.anomalies, W.ANOMALIES_SQL),
    (W.city_extremes, W.CITY_EXTREMES_SQL),
    (W.city_trend, W.CITY_TREND_SQL),
    (W.duplicate_lines, W.DUPLICATE_LINES_SQL),
    (W.city_level_shift, W.CITY_LEVEL_SHIFT_SQL),
]


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, which, fn, sql):
    d = data_dir(which)
    got = rows_of_spark(fn(spark, d))
    want = rows_of_duck(duck_for(d), sql)
    assert_same_rows(got, want, rel=1e-7)


# Edge lines: (line, lenient (year, temperature), strict (month, temperature)).
EDGE = [
    ("1 : 1 : 2000 : -5 : A", (2000, -5.0), (1, -5.0)),
    ("2:2:2000:10", (2000, 10.0), None),
    ("3:3:2001:20:B:extra", (2001, 20.0), None),
    ("4:x:2002:-7:C", (2002, -7.0), None),
    ("5:5:y:30:D", None, (5, 30.0)),
    ("6:13:2003:1e2:", (2003, 100.0), (13, 100.0)),
    ("7:7:2004.0:31:E", None, (7, 31.0)),
    ("8:8:2000:nan:F", (2000, math.nan), (8, math.nan)),
    ("9:9:2005:nan:G", (2005, math.nan), (9, math.nan)),
    ("10:10:2006:40f:H", None, None),
    ("11:11:2007", None, None),
    (" 12 : 12 : 2008 : +inf : I\r", (2008, math.inf), (12, math.inf)),
    ("", None, None),
    ("   \t ", None, None),
    ("13:1:2009:-.5e1:J", (2009, -5.0), (1, -5.0)),
    ("14:1:2010:1_0:K", None, None),
    ("15:1:99999999999999999999:1:L", None, (1, 1.0)),
    ("16:1:2011:-nan:M", None, None),
]


@pytest.fixture
def edge_dir(spark, tmp_dir):
    rows = [(i, "f1" if i % 2 else "f2", line) for i, (line, _, _) in enumerate(EDGE)]
    spark.createDataFrame(rows, "line_id bigint, file_name string, value string") \
        .write.parquet(f"{tmp_dir}/weather_lines.parquet")
    return tmp_dir


def test_edge_lines(spark, edge_dir):
    yearly = {r.year: r.max_temperature for r in W.max_temp_per_year(spark, edge_dir).collect()}
    assert yearly[2000] == 10.0 and yearly[2001] == 20.0 and yearly[2002] == -7.0
    assert yearly[2003] == 100.0 and math.isnan(yearly[2005]) and yearly[2008] == math.inf
    assert yearly[2009] == -5.0
    assert set(yearly) == {2000, 2001, 2002, 2003, 2005, 2008, 2009}
    # Months 7 (31.0), 12 (+inf) and 13 (100.0) pass; 30.0 does not, NaN never does.
    assert W.months_above_threshold(spark, edge_dir, 30.0).collect()[0][0] == 3
    assert W.months_above_threshold(spark, edge_dir, "1e3").collect()[0][0] == 1
    monthly = {r.month: r.max_temperature for r in W.monthly_max(spark, edge_dir).collect()}
    assert math.isnan(monthly[8]) and monthly[1] == 1.0 and monthly[13] == 100.0
    sweep = {r.threshold: r.months_above_threshold
             for r in W.threshold_sweep(spark, edge_dir).collect()}
    # Months 8 and 9 hold only NaN readings and never pass.
    assert len(sweep) == 21 and sweep[-50.0] == 5 and sweep[50.0] == 2
    counts = [sweep[t] for t in sorted(sweep)]
    assert counts == sorted(counts, reverse=True)


def test_empty_input(spark, tmp_dir):
    spark.createDataFrame([], "line_id bigint, file_name string, value string") \
        .write.parquet(f"{tmp_dir}/weather_lines.parquet")
    assert W.max_temp_per_year(spark, tmp_dir).count() == 0
    assert W.months_above_threshold(spark, tmp_dir, 0).collect()[0][0] == 0
    sweep = W.threshold_sweep(spark, tmp_dir).collect()
    assert len(sweep) == 21 and all(r.months_above_threshold == 0 for r in sweep)


@pytest.mark.parametrize("bad", [None, "abc", "", "30C", True, "+nan"])
def test_threshold_is_checked_before_reading(spark, bad):
    with pytest.raises(ValueError):
        W.months_above_threshold(spark, "/nonexistent/folder", bad)


def test_tsv_round_trip(spark, edge_dir, tmp_dir):
    out = W.max_temp_tsv(spark, edge_dir, target=f"{tmp_dir}/tsv")
    got = {r.year: (r.max_temperature, r.line) for r in out.collect()}
    want = {r.year: r.max_temperature for r in W.max_temp_per_year(spark, edge_dir).collect()}
    assert set(got) == set(want)
    for y, v in want.items():
        back, line = got[y]
        assert (math.isnan(back) and math.isnan(v)) or back == v
    assert got[2000][1] == "2000\t10.0" and got[2005][1] == "2005\tnan"
    assert got[2008][1] == "2008\tinf" and got[2003][1] == "2003\t100.0"


def test_double_text_is_shortest_round_trip(spark):
    from pyspark.sql import functions as F
    from tessera.functions.text import double_to_text
    values = [-20.0, 31.5, 100.0, 1e7, 1.5e16, 1e-5, -2.5e-7, 0.1 + 0.2, 123456789.125,
              float("nan"), float("inf"), float("-inf"), 0.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for x, text in df.select("x", double_to_text(F.col("x"))).collect():
        assert text == repr(x)


def test_ingest_round_trip(spark, tmp_dir):
    # Made-up lines with tabs, NUL, carriage returns and non-ASCII text.
    lines = ["a : b", "", "  padded  ", "tab\there", "nul\x00byte", "cr at end\r",
             "mid\rcr", "café 東京", "a : b"]
    spark.createDataFrame([(i, "f", v) for i, v in enumerate(lines)],
                          "line_id bigint, file_name string, value string") \
        .write.parquet(f"{tmp_dir}/weather_lines.parquet")
    back = [r.value for r in W.ingest_lines(spark, tmp_dir, target=f"{tmp_dir}/landed").collect()]
    assert Counter(back) == Counter(lines)
    # A second write replaces the content only once it is complete.
    again = W.ingest_lines(spark, tmp_dir, target=f"{tmp_dir}/landed")
    assert Counter(r.value for r in again.collect()) == Counter(lines)


def test_quantiles_rank(spark):
    d = data_dir("sf0.01")
    con = duck_for(d)
    per_year = {}
    for y, t in con.execute(W.MAX_TEMP_PER_YEAR_SQL.split("SELECT year,")[0]
                            + "SELECT year, temperature FROM parsed WHERE lenient_ok "
                              "AND NOT isnan(temperature)").fetchall():
        per_year.setdefault(y, []).append(t)
    got = {r.year: (r.p50, r.p90) for r in W.temperature_quantiles_per_year(spark, d).collect()}
    assert set(got) == set(per_year)
    for y, vals in per_year.items():
        vals.sort()
        n = len(vals)
        for q, v in zip((0.5, 0.9), got[y]):
            exact = math.ceil(q * n)
            lo = int(np.searchsorted(vals, v, "left")) + 1
            hi = int(np.searchsorted(vals, v, "right"))
            slack = max(1, 0.01 * n)
            assert v in vals and lo - slack <= exact <= hi + slack


def test_distinct_cities_approx(spark):
    d = data_dir("sf0.01")
    con = duck_for(d)
    exact = dict(con.execute(W.CLEAN_READINGS_SQL.replace(
        "SELECT line_id, day, month, year, temperature, city FROM parsed WHERE clean_ok",
        "SELECT year, count(DISTINCT city) FROM parsed WHERE clean_ok AND city <> '' "
        "GROUP BY year")).fetchall())
    got = {r.year: r.distinct_cities for r in W.distinct_cities_approx(spark, d).collect()}
    assert set(got) == set(exact)
    for y, v in exact.items():
        assert abs(got[y] - v) <= max(0.05 * v, 5 if v <= 100 else 0)


def test_city_clusters_separate_seasonal_shapes(spark, tmp_dir):
    rows = []
    i = 0
    # Made-up cities: three peak in July, three peak in January; warmth differs.
    for c, (base, sign) in enumerate([(0, 1), (10, 1), (20, 1), (0, -1), (10, -1), (20, -1)]):
        for month in range(1, 13):
            for year in (2000, 2001):
                t = base + sign * 10 * math.cos((month - 7) / 12 * 2 * math.pi) + (year - 2000)
                rows.append((i, "f", f"1 : {month} : {year} : {t:.1f} : City{c}"))
                i += 1
    rows.append((i, "f", "1 : 5 : 2000 : 3 : Partial"))  # one month only: a flat profile
    spark.createDataFrame(rows, "line_id bigint, file_name string, value string") \
        .write.parquet(f"{tmp_dir}/weather_lines.parquet")
    got = {r.city: r.cluster for r in W.city_clusters(spark, tmp_dir, k=2).collect()}
    assert set(got) == {f"City{c}" for c in range(6)} | {"Partial"}
    assert len({got["City0"], got["City1"], got["City2"]}) == 1
    assert len({got["City3"], got["City4"], got["City5"]}) == 1
    assert got["City0"] != got["City3"]


def test_write_steps(spark, tmp_dir):
    from tessera.plans import messages as M
    from tessera.plans import sales as S
    from tessera.sources import files
    d = data_dir("odd")
    lines = load(spark, d, "weather_lines")
    W.write_clean_readings(lines, f"{tmp_dir}/readings", f"{tmp_dir}/rejected")
    good = spark.read.parquet(f"{tmp_dir}/readings")
    bad = spark.read.parquet(f"{tmp_dir}/rejected")
    assert good.count() == W.clean_readings_table(spark, d).count()
    assert good.count() + bad.count() == lines.count()
    assert good.schema.simpleString().startswith("struct<line_id:bigint,day:bigint,month:bigint")
    n = W.write_quarantine(W.quarantine_malformed(spark, d), f"{tmp_dir}/malformed")
    assert n == W.quarantine_malformed(spark, d).count()
    W.write_months_report(W.months_above_threshold(spark, d, 30), f"{tmp_dir}/report")
    line = files.read_text_lines(spark, f"{tmp_dir}/report").first().value
    assert line.startswith(W.MONTHS_REPORT_LABEL + ": ")
    S.write_orphan_rows(spark, d, f"{tmp_dir}/orphans")
    assert spark.read.parquet(f"{tmp_dir}/orphans").count() == S.orphan_rows(spark, d).count()
    S.write_distinct_rows(spark, d, f"{tmp_dir}/distinct")
    copies = spark.read.parquet(f"{tmp_dir}/distinct").agg({"copies": "sum"}).first()[0]
    assert copies == S.table_counts(spark, d).first().num_orders
    M.write_invalid_quarantine(spark, d, f"{tmp_dir}/bad-utf8")
    assert spark.read.parquet(f"{tmp_dir}/bad-utf8").count() == M.invalid_utf8(spark, d).count()


def test_yearly_max_from_raw_text_glob(spark, tmp_dir):
    d = data_dir("odd")
    W.ingest_lines(spark, d, target=f"{tmp_dir}/landed")
    folder = f"{tmp_dir}/landed"
    got = {r.year: r.max_temperature
           for r in W.max_temp_per_year_from_text(spark, f"{folder}/part-*").collect()}
    want = {r.year: r.max_temperature for r in W.max_temp_per_year(spark, d).collect()}
    assert set(got) == set(want)
    assert all(got[y] == v or (math.isnan(got[y]) and math.isnan(v)) for y, v in want.items())
