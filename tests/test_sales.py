"""Sales reports against DuckDB SQL of the same definitions, on two data sets."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from tessera.plans import sales as S
from tessera.sources.tables import SchemaMismatch, load, load_checked

from .conftest import assert_same_rows, data_dir, duck_for, rows_of_duck, rows_of_spark

CASES = [
    (S.table_counts, S.TABLE_COUNTS_SQL, False),
    (S.load_typed, S.LOAD_TYPED_SQL, False),
    (S.describe_tables, S.DESCRIBE_TABLES_SQL, False),
    (S.preview_rows, S.PREVIEW_ROWS_SQL, False),
    (S.distinct_rows, S.DISTINCT_ROWS_SQL, False),
    (S.order_id_conflicts, S.ORDER_ID_CONFLICTS_SQL, False),
    (S.orphan_rows, S.ORPHAN_ROWS_SQL, False),
    (S.daily_distinct_products, S.DAILY_DISTINCT_PRODUCTS_SQL, True),
    (S.daily_revenue, S.DAILY_REVENUE_SQL, False),
    (S.product_day_units, S.PRODUCT_DAY_UNITS_SQL, False),
    (S.seller_daily_attainment, S.SELLER_DAILY_ATTAINMENT_SQL, False),
    (S.best_seller_per_day, S.BEST_SELLER_PER_DAY_SQL, False),
    (S.seller_target_days, S.SELLER_TARGET_DAYS_SQL, False),
    (S.avg_order_revenue, S.AVG_ORDER_REVENUE_SQL, False),
    (S.top_products_by_revenue, S.TOP_PRODUCTS_BY_REVENUE_SQL, True),
    (S.product_totals, S.PRODUCT_TOTALS_SQL, False),
    (S.seller_quota_contribution, S.SELLER_QUOTA_CONTRIBUTION_SQL, True),
    (S.best_worst_seller, S.BEST_WORST_SELLER_SQL, True),
    (S.seller_summary, S.SELLER_SUMMARY_SQL, False),
    (S.revenue_cube, S.REVENUE_CUBE_SQL, False),
    (S.products_sold_together, S.PRODUCTS_SOLD_TOGETHER_SQL, True),
]


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, which, fn, sql, ordered):
    d = data_dir(which)
    got = rows_of_spark(fn(spark, d))
    want = rows_of_duck(duck_for(d), sql)
    assert_same_rows(got, want, ordered=ordered)


def _write_sales(spark, root, sales_rows, products_rows, sellers_rows):
    spark.createDataFrame(sales_rows, "order_id bigint, product_id bigint, seller_id bigint, "
                          "date date, num_pieces_sold bigint, bill_raw_text string") \
        .write.parquet(f"{root}/product_sales.parquet")
    spark.createDataFrame(products_rows, "product_id bigint, product_name string, price double") \
        .write.parquet(f"{root}/products.parquet")
    spark.createDataFrame(sellers_rows, "seller_id bigint, seller_name string, daily_target bigint") \
        .write.parquet(f"{root}/sellers.parquet")


@pytest.fixture
def edge_dir(spark, tmp_dir):
    d = dt.date
    sales = [
        (1, 1, 1, d(2020, 7, 1), 10, "a"),     # ties for best
        (2, 1, 2, d(2020, 7, 1), 10, "b"),
        (3, 1, 3, d(2020, 7, 2), 1, "c"),      # zero target
        (4, 2, 1, d(2020, 7, 1), 4, "d"),
        (5, 2, 2, d(2020, 7, 2), None, "e"),   # null total
        (6, 3, 9, d(2020, 7, 2), 2, "f"),      # unknown seller
        (7, 9, 1, d(2020, 7, 2), 6, "g"),      # unknown product, sole seller
        (8, None, 2, d(2020, 7, 3), 5, "h"),   # null product
    ]
    products = [(1, "p1", 10.0), (2, "p2", 2.5), (3, "p3", 7.0), (4, "p4", 1.0)]
    sellers = [(1, "s1", 100), (2, "s2", 30), (3, "s3", 0), (4, "s4", 10)]
    _write_sales(spark, tmp_dir, sales, products, sellers)
    return tmp_dir


def test_edge_rows(spark, edge_dir):
    assert S.table_counts(spark, edge_dir).collect()[0] == (8, 4, 4)
    assert [tuple(r) for r in S.daily_distinct_products(spark, edge_dir).collect()] == [
        (dt.date(2020, 7, 2), 4), (dt.date(2020, 7, 1), 2), (dt.date(2020, 7, 3), 0)]
    assert S.avg_order_revenue(spark, edge_dir).collect()[0][0] == 46.8
    assert [tuple(r) for r in S.seller_quota_contribution(spark, edge_dir).collect()] == [
        (1, "s1", 6.6667), (2, "s2", 25.0), (3, "s3", None)]
    assert [tuple(r) for r in S.best_worst_seller(spark, edge_dir).collect()] == [
        (1, 1, "s1", 10, 3, "s3", 1), (2, 1, "s1", 4, 2, "s2", None),
        (9, 1, "s1", 6, 1, "s1", 6)]


def test_declared_schema_rejects_bad_type(spark, tmp_dir):
    spark.createDataFrame([(1, "x", "12.5")], "product_id bigint, product_name string, price string") \
        .write.parquet(f"{tmp_dir}/products.parquet")
    spark.createDataFrame([(1, "s", 1)], "seller_id int, seller_name string, daily_target int") \
        .write.parquet(f"{tmp_dir}/sellers.parquet")
    spark.createDataFrame([(1, 1, 1, dt.date(2020, 1, 1), 1, "t")],
                          "order_id bigint, product_id bigint, seller_id bigint, date date, "
                          "num_pieces_sold bigint, bill_raw_text string") \
        .write.parquet(f"{tmp_dir}/product_sales.parquet")
    with pytest.raises(SchemaMismatch, match="products.*price"):
        S.load_typed(spark, tmp_dir).collect()
    # Narrower integers are widened.
    assert load(spark, tmp_dir, "sellers").schema.simpleString() == \
        "struct<seller_id:bigint,seller_name:string,daily_target:bigint>"


def test_describe_tables(spark):
    rows = S.describe_tables(spark, data_dir("sf0.01")).collect()
    got = {(r.table_name, r.ordinal): (r.column_name, r.data_type) for r in rows}
    assert got[("product_sales", 4)] == ("date", "date")
    assert got[("sellers", 3)] == ("daily_target", "bigint")
    assert len(rows) == 12


def test_approx_distinct_within_bounds(spark):
    d = data_dir("sf0.01")
    exact = {r[0]: r[1] for r in S.daily_distinct_products(spark, d).collect()}
    approx = {r[0]: r[1] for r in S.daily_distinct_products_approx(spark, d).collect()}
    assert set(exact) == set(approx)
    for k, v in exact.items():
        assert (approx[k] == 0) if v == 0 else abs(approx[k] - v) <= 0.05 * v


def test_revenue_quantiles_rank(spark):
    d = data_dir("sf0.01")
    con = duck_for(d)
    values = sorted(x for (x,) in con.execute(
        "SELECT p.price * s.num_pieces_sold FROM product_sales s JOIN products p "
        "ON s.product_id = p.product_id WHERE p.price * s.num_pieces_sold IS NOT NULL").fetchall())
    n = len(values)
    row = S.revenue_quantiles(spark, d).collect()[0]
    for q, v in ((0.5, row.median), (0.99, row.p99)):
        exact = int(np.ceil(q * n))
        lo, hi = np.searchsorted(values, v, "left") + 1, np.searchsorted(values, v, "right")
        slack = max(1, 0.01 * n)
        assert lo - slack <= exact <= hi + slack


def test_forecast_matches_least_squares(spark, tmp_dir):
    d = dt.date
    rows = []
    oid = 0
    # Product 1 grows by 2 units a day; product 2 sells on alternate days only;
    # a null-quantity row and a null-product row are included.
    for day in range(10):
        oid += 1
        rows.append((oid, 1, 1, d(2026, 5, 1) + dt.timedelta(days=day), 3 + 2 * day, "x"))
        if day % 2 == 0:
            oid += 1
            rows.append((oid, 2, 1, d(2026, 5, 1) + dt.timedelta(days=day), 5, "y"))
    rows.append((999, 2, 1, d(2026, 5, 3), None, "z"))
    rows.append((1000, None, 1, d(2026, 5, 3), 4, "z"))
    _write_sales(spark, tmp_dir, rows, [(1, "a", 1.0)], [(1, "s", 1)])
    got = {(r.product_id, r.forecast_date): r.forecast_units
           for r in S.daily_units_forecast(spark, tmp_dir, history_days=8, horizon_days=3).collect()}
    end = d(2026, 5, 10)
    for pid in (1, 2):
        series = np.zeros(8)
        for (_, p, _, day, q, _) in rows:
            if p == pid and day is not None and end - dt.timedelta(days=7) <= day <= end:
                series[(day - (end - dt.timedelta(days=7))).days] += q or 0
        slope, intercept = np.polyfit(np.arange(8), series, 1)
        for h in (1, 2, 3):
            want = max(0.0, intercept + slope * (7 + h))
            assert got[(pid, end + dt.timedelta(days=h))] == pytest.approx(want, abs=1e-9)
    assert len(got) == 6


def test_declared_schema_names_a_missing_column(spark, tmp_dir):
    spark.createDataFrame([(1, "s")], "seller_id bigint, seller_name string") \
        .write.parquet(f"{tmp_dir}/sellers.parquet")
    with pytest.raises(SchemaMismatch, match="sellers.*daily_target"):
        load(spark, tmp_dir, "sellers")


def _spark_jobs(spark, work):
    """The number of Spark jobs that ``work`` starts from this thread."""
    spark.sparkContext.setJobGroup("counted", "jobs of one call")
    try:
        work()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup("counted"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_checked_load_reads_paths_with_spaces_and_partitioned_tables(spark, tmp_dir):
    source, target = data_dir("odd"), f"{tmp_dir}/shop of May"
    for name, folders in (("product_sales", ("seller_id",)), ("products", ()), ("sellers", ())):
        load(spark, source, name).write.partitionBy(*folders).parquet(f"{target}/{name}.parquet")
    got = load_checked(spark, target, "product_sales")
    assert got.schema == load(spark, source, "product_sales").schema
    assert got.exceptAll(load(spark, source, "product_sales")).count() == 0
    assert {tuple(r) for r in S.load_typed(spark, target).collect()} == {
        tuple(r) for r in S.load_typed(spark, source).collect()}


def test_checked_load_fails_on_any_bad_file_without_a_job_per_file(spark, tmp_dir):
    table = f"{tmp_dir}/sellers.parquet"
    spark.range(40).selectExpr("id seller_id", "'s' seller_name", "cast(1 as int) daily_target") \
        .repartition(20).write.parquet(table)
    assert _spark_jobs(spark, lambda: load_checked(spark, tmp_dir, "sellers")) <= 1
    # A file with a wider type is read beside the others.
    spark.createDataFrame([(99, "t", 7)], "seller_id bigint, seller_name string, daily_target bigint") \
        .write.mode("append").parquet(table)
    targets = load_checked(spark, tmp_dir, "sellers").groupBy("daily_target").count().collect()
    assert {tuple(r) for r in targets} == {(1, 40), (7, 1)}
    spark.createDataFrame([(100, "u")], "seller_id bigint, seller_name string").write.mode("append").parquet(table)
    with pytest.raises(SchemaMismatch, match="sellers.*daily_target"):
        load_checked(spark, tmp_dir, "sellers")


def test_wide_table_files_follow_the_dates(spark, tmp_dir):
    source = data_dir("odd")
    S.wide_table(spark, source, f"{tmp_dir}/wide")
    stored = spark.read.parquet(f"{tmp_dir}/wide")
    assert len(stored.inputFiles()) <= stored.select("date").distinct().count() + 1


def test_revenue_quantiles_of_any_range_come_from_daily_sketches(spark, tmp_dir):
    source = data_dir("sf0.01")
    daily = spark.read.parquet(S.write_daily_revenue_sketches(spark, source, f"{tmp_dir}/daily"))
    assert daily.selectExpr("max(length(revenues))").first()[0] < 30_000
    ranges = [(dt.date(2026, 5, 1), dt.date(2026, 5, 31)), (dt.date(2026, 5, 9), dt.date(2026, 5, 9)),
              (dt.date(2026, 4, 1), dt.date(2026, 6, 30)), (dt.date(1999, 1, 1), dt.date(1999, 1, 7))]
    asked = spark.createDataFrame(ranges, "range_start date, range_end date")
    got = {(r.range_start, r.range_end): r for r in S.revenue_quantiles_of_ranges(daily, asked).collect()}
    revenues = duck_for(source).execute("""
        SELECT s.date, p.price * s.num_pieces_sold FROM product_sales s JOIN products p USING (product_id)
        WHERE s.date IS NOT NULL AND p.price * s.num_pieces_sold IS NOT NULL""").fetchall()
    for start, end in ranges:
        row, values = got[start, end], np.sort([v for day, v in revenues if start <= day <= end])
        assert row.orders == len(values)
        if not len(values):
            assert row.median is None and row.p99 is None
            continue
        for q, value in ((0.5, row.median), (0.99, row.p99)):
            low, high = np.searchsorted(values, value, "left") + 1, np.searchsorted(values, value, "right")
            wanted, room = math.ceil(q * len(values)), max(1, 0.01 * len(values))
            assert low <= high and low - room <= wanted <= high + room


def test_products_sold_together_when_many_pairs_tie(spark, tmp_dir):
    """Every product sells on every day: the bound alone rules nothing out, the tie order does."""
    rows = [(i, p, s, dt.date(2026, 5, day), 1, "x") for i, (p, s, day) in enumerate(
        (p, s, day) for p in range(40) for s in (1, 2) for day in (1, 2, 3))]
    rows += [(900, 77, None, dt.date(2026, 5, 1), 1, "x"), (901, None, 1, dt.date(2026, 5, 1), 1, "x"), rows[0]]
    _write_sales(spark, tmp_dir, rows, [(1, "a", 1.0)], [(1, "s", 1)])
    got = [tuple(r) for r in S.products_sold_together(spark, tmp_dir, k=45, seeds=12).collect()]
    pairs = [(a, b) for a in range(40) for b in range(a + 1, 40)][:45]
    assert got == [(i + 1, a, b, 6, 1.0) for i, (a, b) in enumerate(pairs)]
    few = S.products_sold_together(spark, tmp_dir, k=1000, seeds=12)
    assert few.count() == 40 * 39 // 2
