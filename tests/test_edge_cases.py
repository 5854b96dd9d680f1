"""Edge cases of loading, text forms and the reports added for operations and planning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.functions.text import double_to_text
from tessera.functions.wire import top_words_from_json
from tessera.operators.sketches import approx_distinct_per_group
from tessera.plans import messages as M
from tessera.plans import sales as S
from tessera.plans import weather as W
from tessera.sources import files
from tessera.sources.tables import SchemaMismatch

from .conftest import assert_same_rows, data_dir, duck_for, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
@pytest.mark.parametrize("report, sql", [
    (S.table_count_lines, S.TABLE_COUNT_LINES_SQL),
    (S.wide_table, S.WIDE_TABLE_SQL),
    (S.product_abc_classes, S.PRODUCT_ABC_CLASSES_SQL),
    (M.results_log_lag, M.RESULTS_LOG_LAG_SQL),
    (M.results_reconcile, M.RESULTS_RECONCILE_SQL),
    (M.trending_words, M.TRENDING_WORDS_SQL),
])
def test_report_matches_sql(spark, which, report, sql):
    d = data_dir(which)
    assert_same_rows(rows_of_spark(report(spark, d)), rows_of_duck(duck_for(d), sql), rel=1e-7)


def test_doubles_have_the_shortest_text(spark):
    values = [0.0, -20.0, 31.5, 2e23, 1e16, 1e15, 1.5e-05, 1e-4, 0.1, 1 / 3, -5e-324, 1.7976931348623157e308,
              123456789.125, float("nan"), float("inf"), float("-inf")]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", double_to_text(F.col("v")).alias("t"))
    assert [r.t for r in rows.collect()] == [repr(v) for v in values]


@pytest.mark.parametrize("text", ["[['a', 1]]", '[["a", 1]] junk', '[["a", 1]]]', '[["a", 1]]]}', '[["a"]]', "{}",
                                  '[["a", 1]], [["b", 2]]', '[["a", "1"]]', ""])
def test_malformed_results_fail(spark, text):
    with pytest.raises(Exception):
        spark.createDataFrame([(text,)], "t string").select(top_words_from_json(F.col("t"))).collect()


def test_every_file_of_a_table_is_checked(spark, tmp_dir):
    for name in ("product_sales", "sellers"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").write.parquet(f"{tmp_dir}/{name}.parquet")
    folder = f"{tmp_dir}/products.parquet"
    products = spark.createDataFrame([(1, "x", 2.5)], "product_id bigint, product_name string, price double")
    products.write.parquet(folder)
    products.withColumn("price", F.col("price").cast("float")).write.mode("append").parquet(folder)
    assert {r.table_name: r.rows for r in S.load_typed(spark, tmp_dir).collect()}["products"] == 2
    products.drop("price").write.mode("append").parquet(folder)
    with pytest.raises(SchemaMismatch, match="products.*price"):
        S.load_typed(spark, tmp_dir)


def test_years_may_span_all_64_bits(spark, tmp_dir):
    low = -2**63
    rows = [(1, "f", f"1 : 1 : {low} : 5 : A"), (2, "f", "1 : 1 : 2000 : 7 : A"), (3, "f", f"1 : 1 : {2**63 - 1} : 6 : A")]
    spark.createDataFrame(rows, "line_id bigint, file_name string, value string").write.parquet(
        f"{tmp_dir}/weather_lines.parquet")
    only = W.city_extremes(spark, tmp_dir).first()
    assert (only.min_year, only.max_year, only.max_temperature) == (low, 2000, 7.0)
    assert 2000 in {r.year for r in W.record_high_years(spark, tmp_dir).collect()}


def test_text_folder_holds_the_last_write(spark, tmp_dir):
    lines = spark.createDataFrame([("a",), ("b",)], "value string")
    for _ in range(2):
        files.write_text(lines, f"{tmp_dir}/out")
    assert sorted(r.value for r in spark.read.text(f"{tmp_dir}/out").collect()) == ["a", "b"]


def test_large_groups_are_counted_within_five_percent(spark):
    rows = spark.range(400_000).select((F.col("id") % 2).alias("g"), (F.col("id") % 300_000).alias("v"))
    for r in approx_distinct_per_group(rows, ["g"], "v", "n").collect():
        assert abs(r.n - 150_000) <= 0.05 * 150_000


def test_pairs_are_read_tolerantly(spark):
    lines = [" 7 \t 31 ", "7\t", "x7\t31", "7\t31\t5", "", "-3\tn/a", "7"]
    rows = W.read_pairs(spark.createDataFrame(list(enumerate(lines)), "line_id bigint, value string")).collect()
    assert [tuple(r) for r in rows] == [(0, 7, " 31"), (5, -3, "n/a")]


def test_departure_ignores_a_city_wide_shift(spark, tmp_dir):
    # Made-up readings: one city two degrees warmer in 2000, with and without a constant on top.
    found = []
    for shift in (0, 10):
        rows = [(k, "f", f"1 : {month} : {year} : {month + shift + (2 if year == 2000 else 0)} : A")
                for k, (month, year) in enumerate((m, y) for m in (1, 7) for y in (1961, 1990, 2000))]
        folder = f"{tmp_dir}/{shift}"
        spark.createDataFrame(rows, "line_id bigint, file_name string, value string").write.parquet(
            f"{folder}/weather_lines.parquet")
        found.append({r.year: (r.cities, r.readings, round(r.departure, 9))
                      for r in W.yearly_departure(spark, folder).collect()})
    assert found[0] == found[1] == {1961: (1, 2, 0.0), 1990: (1, 2, 0.0), 2000: (1, 2, 2.0)}
