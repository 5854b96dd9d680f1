"""Sales analytics over the star schema product_sales -> products, sellers.

One product_sales row is one order. Plans follow three rules so that they hold
at any scale and under heavy key skew (one product holds about a tenth of all
rows):

* aggregate the fact table before joining it: partial aggregation on the map
  side collapses a hot key before any shuffle, and the join then sees one row
  per key instead of one per order;
* leave the join strategy to the planner: it broadcasts the small sellers
  dimension and picks broadcast or a skew-split shuffle join for products;
* pick per-group winners with ``min(struct(...))`` aggregates, which combine
  partially like any other aggregate, instead of window + self-join.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.sketches import approx_distinct_per_group
from ..session import scratch_path
from ..sources import files
from ..sources.tables import SALES_SCHEMAS, describe_schemas, load, load_checked, load_sales

SALES_COLUMNS = [f.name for f in SALES_SCHEMAS["product_sales"].fields]


def _qty() -> Column:
    return F.col("num_pieces_sold")


def _global_counts(parts: list[tuple[str, DataFrame]]) -> DataFrame:
    """Row counts of several tables as one row, without a cross join."""
    union = None
    for label, df in parts:
        one = df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(label).alias("k"), "n")
        union = one if union is None else union.unionByName(one)
    return union.agg(*[F.max(F.when(F.col("k") == label, F.col("n"))).alias(label)
                       for label, _ in parts])


# ---------------------------------------------------------------------------
# Table-level reports


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of product_sales, products and sellers: (num_orders, num_products, num_sellers)."""
    sales, products, sellers = load_sales(spark, data_dir)
    return _global_counts([("num_orders", sales), ("num_products", products),
                           ("num_sellers", sellers)])


TABLE_COUNTS_SQL = """
SELECT (SELECT count(*) FROM product_sales) AS num_orders,
       (SELECT count(*) FROM products) AS num_products,
       (SELECT count(*) FROM sellers) AS num_sellers
"""


def load_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the three sales tables against their declared schemas and count them.

    Raises ``SchemaMismatch`` naming the table and column when a file does not
    conform. Returns (table_name, rows, columns).
    """
    parts = []
    for name in ("product_sales", "products", "sellers"):
        df = load_checked(spark, data_dir, name)
        parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows",
            F.lit(len(SALES_SCHEMAS[name].fields)).alias("columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


LOAD_TYPED_SQL = """
SELECT 'product_sales' AS table_name, count(*) AS rows, 6 AS columns FROM product_sales
UNION ALL SELECT 'products', count(*), 3 FROM products
UNION ALL SELECT 'sellers', count(*), 3 FROM sellers
"""


def table_count_lines(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The three table sizes as labelled text lines, written to ``target``: (line_number, line)."""
    counts = table_counts(spark, data_dir)
    labels = (("Nombre de commandes", "num_orders"), ("Nombre de produits", "num_products"),
              ("Nombre de vendeurs", "num_sellers"))
    lines = F.array(*[F.concat(F.lit(f"{label}: "), F.col(name).cast("string")) for label, name in labels])
    numbered = counts.select(F.posexplode(lines).alias("place", "line")).select(
        (F.col("place") + 1).alias("line_number"), "line")
    files.write_text(numbered.orderBy("line_number").coalesce(1), target or scratch_path(spark, "table-sizes"), "line")
    return numbered.orderBy("line_number")


TABLE_COUNT_LINES_SQL = """
SELECT 1 AS line_number, 'Nombre de commandes: ' || count(*) AS line FROM product_sales
UNION ALL SELECT 2, 'Nombre de produits: ' || count(*) FROM products
UNION ALL SELECT 3, 'Nombre de vendeurs: ' || count(*) FROM sellers
ORDER BY line_number
"""


def wide_table(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Every sale with its product, seller and revenue, from a table stored by date.

    No sale is lost: columns of an unknown product or seller are null.
    """
    sales, products, sellers = load_sales(spark, data_dir)
    wide = sales.join(products, "product_id", "left").join(sellers, "seller_id", "left").select(
        *SALES_COLUMNS, "product_name", "price", "seller_name", "daily_target",
        (F.col("price") * _qty()).alias("revenue"))
    # One writing task per date, more for a date with many sales: files follow the size of the data.
    wide = wide.hint("rebalance", "date")
    path = files.write_table(wide, target or scratch_path(spark, "sales-wide"), partition_by=("date",))
    return spark.read.schema(wide.schema).parquet(path).select(*wide.columns)


WIDE_TABLE_SQL = """
SELECT s.*, p.product_name, p.price, e.seller_name, e.daily_target, p.price * s.num_pieces_sold AS revenue
FROM product_sales s
LEFT JOIN products p ON s.product_id = p.product_id
LEFT JOIN sellers e ON s.seller_id = e.seller_id
"""


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue product as A, B or C by its part in total revenue.

    Products are ranked within bands of similar revenue, and each band starts from the total
    of the bands above it, so no task ranks the whole catalogue. Products without revenue add
    nothing to the running total and are spread over many bands.
    """
    sales, products, _ = load_sales(spark, data_dir)
    sold = (sales.where(F.col("product_id").isNotNull() & _qty().isNotNull())
            .groupBy("product_id").agg(F.sum(_qty()).alias("units")))
    earned = products.join(sold, "product_id", "left").select(
        "product_id", F.round(F.coalesce(F.col("price") * F.col("units"), F.lit(0.0)), 2).alias("revenue"))
    size = F.floor(F.signum("revenue") * F.log2(1 + F.abs("revenue")) * 16)
    banded = earned.select("*", size.alias("band"),
                           F.when(F.col("revenue") == 0, F.pmod(F.xxhash64("product_id"), F.lit(1024)))
                           .otherwise(0).alias("part"))
    above = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bands = (banded.groupBy("band").agg(F.sum("revenue").alias("held"))
             .select("band", F.coalesce(F.sum("held").over(above), F.lit(0.0)).alias("above"),
                     F.sum("held").over(whole).alias("total")))
    ranked = Window.partitionBy("band", "part").orderBy(F.desc("revenue"), "product_id").rowsBetween(
        Window.unboundedPreceding, 0)
    banded = banded.withColumn("within", F.sum("revenue").over(ranked))
    # A product without revenue stands below all others of its band that have some.
    zero = F.when(F.col("revenue") == 0, F.col("positive")).otherwise(0.0)
    positive = (banded.where(F.col("revenue") > 0).groupBy("band").agg(F.sum("revenue").alias("positive")))
    placed = (banded.join(F.broadcast(bands), "band").join(F.broadcast(positive), "band", "left")
              .withColumn("upto", F.col("above") + F.col("within") + F.coalesce(zero, F.lit(0.0))))
    share = F.try_divide("upto", "total")
    before = F.try_divide(F.col("upto") - F.col("revenue"), F.col("total"))
    return placed.select("product_id", "revenue", share.alias("cumulative_share"),
                         F.when(before < 0.8 - 1e-12, "A").when(before < 0.95 - 1e-12, "B").otherwise("C").alias("class"))


PRODUCT_ABC_CLASSES_SQL = """
WITH r AS (
  SELECT p.product_id, round(coalesce(sum(p.price * s.num_pieces_sold), 0.0), 2) AS revenue
  FROM products p LEFT JOIN product_sales s ON p.product_id = s.product_id GROUP BY p.product_id),
c AS (
  SELECT *, sum(revenue) OVER (ORDER BY revenue DESC, product_id ROWS UNBOUNDED PRECEDING) AS upto,
         sum(revenue) OVER () AS total FROM r)
SELECT product_id, revenue, CASE WHEN total <> 0 THEN upto / total END AS cumulative_share,
       CASE WHEN total = 0 THEN 'C' WHEN (upto - revenue) / total < 0.8 - 1e-12 THEN 'A'
            WHEN (upto - revenue) / total < 0.95 - 1e-12 THEN 'B' ELSE 'C' END AS class
FROM c
"""


def describe_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns and types of the three sales tables as stored."""
    return describe_schemas(spark, data_dir)


DESCRIBE_TABLES_SQL = """
WITH c AS (
  SELECT 'product_sales' AS table_name, row_number() OVER () AS ordinal, column_name, column_type
  FROM (DESCRIBE product_sales)
  UNION ALL
  SELECT 'products', row_number() OVER (), column_name, column_type FROM (DESCRIBE products)
  UNION ALL
  SELECT 'sellers', row_number() OVER (), column_name, column_type FROM (DESCRIBE sellers))
SELECT table_name, CAST(ordinal AS INTEGER) AS ordinal, column_name,
       CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
            WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date'
            WHEN 'BLOB' THEN 'binary' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
            ELSE lower(column_type) END AS data_type
FROM c
"""


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """First ``n`` sales rows under a total order of all six columns, nulls first."""
    sales = load(spark, data_dir, "product_sales")
    order = [F.asc_nulls_first(c) for c in SALES_COLUMNS]
    head = sales.orderBy(*order).limit(n)
    return head.select(F.row_number().over(Window.orderBy(*order)).alias("row_number"),
                       *SALES_COLUMNS)


PREVIEW_ROWS_SQL = """
SELECT CAST(row_number() OVER w AS INTEGER) AS row_number, order_id, product_id, seller_id,
       date, num_pieces_sold, bill_raw_text
FROM product_sales
WINDOW w AS (ORDER BY order_id NULLS FIRST, product_id NULLS FIRST, seller_id NULLS FIRST,
             date NULLS FIRST, num_pieces_sold NULLS FIRST, bill_raw_text NULLS FIRST)
QUALIFY row_number() OVER w <= 5
"""


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct product_sales row (nulls equal) with its number of copies."""
    sales = load(spark, data_dir, "product_sales")
    return sales.groupBy(*SALES_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def write_distinct_rows(spark: SparkSession, data_dir: str, target: str) -> str:
    """Write the deduplicated sales rows (with their copy counts) as a table."""
    return files.write_table(distinct_rows(spark, data_dir), target)


DISTINCT_ROWS_SQL = """
SELECT order_id, product_id, seller_id, date, num_pieces_sold, bill_raw_text, count(*) AS copies
FROM product_sales GROUP BY ALL
"""


def order_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids that occur with two or more different full rows (corrections)."""
    versions = distinct_rows(spark, data_dir)
    return (versions.groupBy("order_id")
            .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions"),
                 F.min("num_pieces_sold").alias("min_pieces"),
                 F.max("num_pieces_sold").alias("max_pieces"))
            .where(F.col("versions") >= 2))


ORDER_ID_CONFLICTS_SQL = """
WITH d AS (
  SELECT order_id, num_pieces_sold, count(*) AS copies
  FROM product_sales GROUP BY order_id, product_id, seller_id, date, num_pieces_sold, bill_raw_text)
SELECT order_id, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS versions,
       min(num_pieces_sold) AS min_pieces, max(num_pieces_sold) AS max_pieces
FROM d GROUP BY order_id HAVING count(*) >= 2
"""


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows whose product or seller does not match a dimension row."""
    sales, products, sellers = load_sales(spark, data_dir)
    pk = products.select("product_id", F.lit(True).alias("_known_product"))
    sk = sellers.select("seller_id", F.lit(True).alias("_known_seller"))
    flagged = (sales.select("order_id", "product_id", "seller_id", "date", "num_pieces_sold")
               .join(pk, "product_id", "left").join(sk, "seller_id", "left")
               .select("order_id", "product_id", "seller_id", "date", "num_pieces_sold",
                       F.col("_known_product").isNull().alias("unknown_product"),
                       F.col("_known_seller").isNull().alias("unknown_seller")))
    return flagged.where(F.col("unknown_product") | F.col("unknown_seller"))


def write_orphan_rows(spark: SparkSession, data_dir: str, target: str) -> str:
    """Set the unmatched sales rows aside in a quarantine folder."""
    return files.write_table(orphan_rows(spark, data_dir), target)


ORPHAN_ROWS_SQL = """
SELECT s.order_id, s.product_id, s.seller_id, s.date, s.num_pieces_sold,
       p.product_id IS NULL AS unknown_product, e.seller_id IS NULL AS unknown_seller
FROM product_sales s
LEFT JOIN products p ON s.product_id = p.product_id
LEFT JOIN sellers e ON s.seller_id = e.seller_id
WHERE p.product_id IS NULL OR e.seller_id IS NULL
"""


# ---------------------------------------------------------------------------
# Daily reports


def daily_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct products sold per date (null date its own row), busiest day first."""
    sales = load(spark, data_dir, "product_sales")
    return (sales.groupBy("date")
            .agg(F.count_distinct("product_id").alias("distinct_products_sold"))
            .orderBy(F.desc("distinct_products_sold"), F.asc_nulls_last("date")))


DAILY_DISTINCT_PRODUCTS_SQL = """
SELECT date, count(DISTINCT product_id) AS distinct_products_sold
FROM product_sales GROUP BY date
ORDER BY distinct_products_sold DESC, date ASC NULLS LAST
"""


def daily_distinct_products_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct products per date."""
    sales = load(spark, data_dir, "product_sales").select("date", "product_id")
    return approx_distinct_per_group(sales, ["date"], "product_id", "distinct_products_sold")


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date: orders, units and revenue (price x pieces over rows with a known price)."""
    sales, products, _ = load_sales(spark, data_dir)
    per_product_day = sales.groupBy("date", "product_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(_qty()).alias("units"))
    priced = per_product_day.join(products.select("product_id", "price"), "product_id", "left")
    return priced.groupBy("date").agg(
        F.sum("orders").alias("orders"), F.sum("units").alias("units"),
        F.sum(F.col("price") * F.col("units")).alias("revenue"))


DAILY_REVENUE_SQL = """
WITH d AS (
  SELECT date, product_id, count(*) AS orders, sum(num_pieces_sold) AS units
  FROM product_sales GROUP BY date, product_id)
SELECT d.date, CAST(sum(d.orders) AS BIGINT) AS orders, CAST(sum(d.units) AS BIGINT) AS units,
       sum(p.price * d.units) AS revenue
FROM d LEFT JOIN products p ON d.product_id = p.product_id
GROUP BY d.date
"""


def product_day_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and units per (product_id, date), both known."""
    sales = load(spark, data_dir, "product_sales")
    return (sales.where(F.col("product_id").isNotNull() & F.col("date").isNotNull())
            .groupBy("product_id", "date")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum(_qty()).alias("units")))


PRODUCT_DAY_UNITS_SQL = """
SELECT product_id, date, count(*) AS orders, CAST(sum(num_pieces_sold) AS BIGINT) AS units
FROM product_sales WHERE product_id IS NOT NULL AND date IS NOT NULL
GROUP BY product_id, date
"""


def seller_daily_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (seller, date): units sold and their percentage of the seller's daily target."""
    sales, _, sellers = load_sales(spark, data_dir)
    per_day = (sales.where(F.col("date").isNotNull() & F.col("seller_id").isNotNull())
               .groupBy("seller_id", "date")
               .agg(F.coalesce(F.sum(_qty()), F.lit(0)).alias("units")))
    targets = sellers.select("seller_id", "daily_target")
    return per_day.join(targets, "seller_id").select(
        "seller_id", "date", "units", "daily_target",
        (F.try_divide(F.col("units"), F.nullif(F.col("daily_target"), F.lit(0)))
         * F.lit(100)).alias("attainment_percent"))


SELLER_DAILY_ATTAINMENT_SQL = """
SELECT s.seller_id, s.date, CAST(coalesce(sum(s.num_pieces_sold), 0) AS BIGINT) AS units,
       any_value(e.daily_target) AS daily_target,
       coalesce(sum(s.num_pieces_sold), 0) / nullif(any_value(e.daily_target), 0) * 100
         AS attainment_percent
FROM product_sales s JOIN sellers e ON s.seller_id = e.seller_id
WHERE s.date IS NOT NULL
GROUP BY s.seller_id, s.date
"""


def seller_target_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller with sales: active days, days whose units met the daily target, and
    that share in percent (null when the target is null or 0).

    Built on the per-(seller, day) attainment, so one sale date with many orders
    is one day.
    """
    daily = seller_daily_attainment(spark, data_dir)
    met = F.col("attainment_percent") >= F.lit(100.0)
    return daily.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("active_days"),
        F.sum(F.when(met, 1).otherwise(0)).cast("bigint").alias("target_days"),
        (F.avg(F.when(met, 1.0).when(F.col("attainment_percent").isNotNull(), 0.0))
         * F.lit(100.0)).alias("target_days_percent"))


SELLER_TARGET_DAYS_SQL = """
WITH d AS (
  SELECT s.seller_id, s.date, coalesce(sum(s.num_pieces_sold), 0) AS units,
         any_value(e.daily_target) AS daily_target
  FROM product_sales s JOIN sellers e ON s.seller_id = e.seller_id
  WHERE s.date IS NOT NULL GROUP BY s.seller_id, s.date),
a AS (SELECT seller_id, units / nullif(daily_target, 0) * 100 AS pct FROM d)
SELECT seller_id, count(*) AS active_days,
       CAST(count(*) FILTER (WHERE pct >= 100) AS BIGINT) AS target_days,
       avg(CASE WHEN pct >= 100 THEN 1.0 WHEN pct IS NOT NULL THEN 0.0 END) * 100
         AS target_days_percent
FROM a GROUP BY seller_id
"""


def best_seller_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, the known seller with the most units (ties to the lowest id)."""
    sales, _, sellers = load_sales(spark, data_dir)
    per_day = (sales.where(F.col("date").isNotNull() & F.col("seller_id").isNotNull())
               .groupBy("date", "seller_id")
               .agg(F.coalesce(F.sum(_qty()), F.lit(0)).alias("units")))
    names = sellers.select("seller_id", "seller_name")
    known = per_day.join(names, "seller_id")
    best = (known.groupBy("date")
            .agg(F.min(F.struct(F.negative("units").alias("k"), "seller_id", "seller_name",
                                "units")).alias("b"),
                 F.count(F.lit(1)).alias("sellers_active")))
    return best.select("date", "b.seller_id", "b.seller_name", "b.units", "sellers_active")


BEST_SELLER_PER_DAY_SQL = """
WITH u AS (
  SELECT s.date, s.seller_id, any_value(e.seller_name) AS seller_name,
         CAST(coalesce(sum(s.num_pieces_sold), 0) AS BIGINT) AS units
  FROM product_sales s JOIN sellers e ON s.seller_id = e.seller_id
  WHERE s.date IS NOT NULL GROUP BY s.date, s.seller_id)
SELECT date, seller_id, seller_name, units,
       count(*) OVER (PARTITION BY date) AS sellers_active
FROM u
QUALIFY row_number() OVER (PARTITION BY date ORDER BY units DESC, seller_id) = 1
"""


# ---------------------------------------------------------------------------
# Order value


def avg_order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of price x pieces over sales rows matched to a product, rounded to 2 decimals."""
    sales, products, _ = load_sales(spark, data_dir)
    per_product = (sales.where(F.col("product_id").isNotNull() & _qty().isNotNull())
                   .groupBy("product_id")
                   .agg(F.sum(_qty()).alias("q"), F.count(F.lit(1)).alias("n")))
    priced = per_product.join(
        products.where(F.col("price").isNotNull()).select("product_id", "price"), "product_id")
    return priced.agg(F.round(F.try_divide(F.sum(F.col("price") * F.col("q")), F.sum("n")), 2)
                      .alias("average_order_revenue"))


AVG_ORDER_REVENUE_SQL = """
SELECT round(avg(p.price * s.num_pieces_sold), 2) AS average_order_revenue
FROM product_sales s JOIN products p ON s.product_id = p.product_id
"""


def revenue_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile of per-order revenue (matched rows).

    Each value is an actual revenue whose rank is within n / ``accuracy`` of the
    exact rank.
    """
    sales, products, _ = load_sales(spark, data_dir)
    prices = products.where(F.col("price").isNotNull()).select("product_id", "price")
    rows = (sales.where(F.col("product_id").isNotNull() & _qty().isNotNull())
            .select("product_id", "num_pieces_sold").join(prices, "product_id"))
    q = rows.agg(F.percentile_approx(F.col("price") * _qty(), [0.5, 0.99], accuracy).alias("q"))
    return q.select(F.col("q")[0].alias("median"), F.col("q")[1].alias("p99"))


def top_products_by_revenue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue, ties to the lower product_id."""
    sales, products, _ = load_sales(spark, data_dir)
    per_product = (sales.where(F.col("product_id").isNotNull() & _qty().isNotNull())
                   .groupBy("product_id").agg(F.sum(_qty()).alias("units")))
    revenue = per_product.join(
        products.where(F.col("price").isNotNull()).select("product_id", "price"), "product_id"
    ).select("product_id", (F.col("price") * F.col("units")).alias("revenue"), "units")
    order = [F.desc("revenue"), F.asc("product_id")]
    top = revenue.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "product_id", "revenue", "units")


TOP_PRODUCTS_BY_REVENUE_SQL = """
WITH u AS (
  SELECT product_id, sum(num_pieces_sold) AS units FROM product_sales
  WHERE product_id IS NOT NULL AND num_pieces_sold IS NOT NULL GROUP BY product_id),
r AS (
  SELECT u.product_id, p.price * u.units AS revenue, CAST(u.units AS BIGINT) AS units
  FROM u JOIN products p ON u.product_id = p.product_id WHERE p.price IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank,
       product_id, revenue, units
FROM r QUALIFY rank <= 10
"""


def product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product sold: orders, units, distinct sellers, price and revenue (price x units)."""
    sales, products, _ = load_sales(spark, data_dir)
    pairs = (sales.where(F.col("product_id").isNotNull())
             .groupBy("product_id", "seller_id")
             .agg(F.count(F.lit(1)).alias("orders"), F.sum(_qty()).alias("units")))
    per_product = pairs.groupBy("product_id").agg(
        F.sum("orders").alias("orders"), F.sum("units").alias("units"),
        F.count("seller_id").alias("sellers"))
    return per_product.join(products.select("product_id", "price"), "product_id", "left").select(
        "product_id", "orders", "units", "sellers", "price",
        (F.col("price") * F.col("units")).alias("revenue"))


PRODUCT_TOTALS_SQL = """
WITH t AS (
  SELECT product_id, count(*) AS orders, CAST(sum(num_pieces_sold) AS BIGINT) AS units,
         count(DISTINCT seller_id) AS sellers
  FROM product_sales WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT t.product_id, t.orders, t.units, t.sellers, p.price, p.price * t.units AS revenue
FROM t LEFT JOIN products p ON t.product_id = p.product_id
"""


# ---------------------------------------------------------------------------
# Sellers


def seller_quota_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller, mean of pieces / daily_target over its orders, in percent, 4 decimals."""
    sales, _, sellers = load_sales(spark, data_dir)
    dim = sellers
    ratio = F.try_divide(_qty(), F.nullif(F.col("daily_target"), F.lit(0)))
    return (sales.select("seller_id", "num_pieces_sold").join(dim, "seller_id")
            .groupBy("seller_id", "seller_name")
            .agg(F.round(F.avg(ratio) * F.lit(100), 4).alias("avg_contribution_percent"))
            .orderBy("seller_id"))


SELLER_QUOTA_CONTRIBUTION_SQL = """
SELECT s.seller_id, e.seller_name,
       round(avg(s.num_pieces_sold / nullif(e.daily_target, 0)) * 100, 4)
         AS avg_contribution_percent
FROM product_sales s JOIN sellers e ON s.seller_id = e.seller_id
GROUP BY s.seller_id, e.seller_name ORDER BY s.seller_id
"""


def best_worst_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, the known seller with the most units and the one with the fewest.

    A null total ranks below every number (it is the worst, never the best
    unless alone); ties go to the lowest seller_id; a sole seller is both.
    """
    sales, _, sellers = load_sales(spark, data_dir)
    totals = (sales.where(F.col("product_id").isNotNull() & F.col("seller_id").isNotNull())
              .groupBy("product_id", "seller_id")
              .agg(F.sum(_qty()).alias("total")))
    names = sellers.select("seller_id", "seller_name")
    known = totals.join(names, "seller_id")
    t = F.col("total")
    ranked = known.groupBy("product_id").agg(
        F.min(F.struct(t.isNull().alias("k0"), F.negative(t).alias("k1"), "seller_id",
                       "seller_name", "total")).alias("best"),
        F.min(F.struct(t.isNotNull().alias("k0"), t.alias("k1"), "seller_id",
                       "seller_name", "total")).alias("worst"))
    return ranked.select(
        "product_id",
        F.col("best.seller_id").alias("best_seller_id"),
        F.col("best.seller_name").alias("best_seller_name"),
        F.col("best.total").alias("best_seller_units"),
        F.col("worst.seller_id").alias("worst_seller_id"),
        F.col("worst.seller_name").alias("worst_seller_name"),
        F.col("worst.total").alias("worst_seller_units"),
    ).orderBy("product_id")


BEST_WORST_SELLER_SQL = """
WITH t AS (
  SELECT s.product_id, s.seller_id, any_value(e.seller_name) AS seller_name,
         CAST(sum(s.num_pieces_sold) AS BIGINT) AS total
  FROM product_sales s JOIN sellers e ON s.seller_id = e.seller_id
  WHERE s.product_id IS NOT NULL GROUP BY s.product_id, s.seller_id),
b AS (SELECT * FROM t QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY total DESC NULLS LAST, seller_id) = 1),
w AS (SELECT * FROM t QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY total ASC NULLS FIRST, seller_id) = 1)
SELECT b.product_id, b.seller_id AS best_seller_id, b.seller_name AS best_seller_name,
       b.total AS best_seller_units, w.seller_id AS worst_seller_id,
       w.seller_name AS worst_seller_name, w.total AS worst_seller_units
FROM b JOIN w ON b.product_id = w.product_id ORDER BY b.product_id
"""


def seller_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sellers row (sales or not): orders, units, distinct products, revenue."""
    sales, products, sellers = load_sales(spark, data_dir)
    pairs = (sales.where(F.col("seller_id").isNotNull())
             .groupBy("seller_id", "product_id")
             .agg(F.count(F.lit(1)).alias("orders"), F.sum(_qty()).alias("units")))
    priced = pairs.join(products.select("product_id", "price"), "product_id", "left")
    per_seller = priced.groupBy("seller_id").agg(
        F.sum("orders").alias("orders"), F.sum("units").alias("units"),
        F.count("product_id").alias("products"),
        F.sum(F.col("price") * F.col("units")).alias("revenue"))
    return sellers.select("seller_id", "seller_name").join(
        per_seller, "seller_id", "left").select(
        "seller_id", "seller_name",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("products", F.lit(0)).cast("bigint").alias("products"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


SELLER_SUMMARY_SQL = """
WITH sp AS (
  SELECT seller_id, product_id, count(*) AS orders, sum(num_pieces_sold) AS units
  FROM product_sales WHERE seller_id IS NOT NULL GROUP BY seller_id, product_id),
a AS (
  SELECT sp.seller_id, sum(sp.orders) AS orders, sum(sp.units) AS units,
         count(sp.product_id) AS products, sum(p.price * sp.units) AS revenue
  FROM sp LEFT JOIN products p ON sp.product_id = p.product_id GROUP BY sp.seller_id)
SELECT e.seller_id, e.seller_name, CAST(coalesce(a.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(a.units, 0) AS BIGINT) AS units, coalesce(a.products, 0) AS products,
       coalesce(a.revenue, 0.0) AS revenue
FROM sellers e LEFT JOIN a ON e.seller_id = a.seller_id
"""


# ---------------------------------------------------------------------------
# Forecast


def daily_units_forecast(spark: SparkSession, data_dir: str, history_days: int = 28,
                         horizon_days: int = 7) -> DataFrame:
    """Forecast units per product for the ``horizon_days`` after the last sale date.

    For each product ever sold, fit a least-squares line to its daily units in the last
    ``history_days`` days with days without sales counted as 0, and extend it;
    forecasts are clipped at 0. The zero days are never materialised: the fit
    needs only sum(units) and sum(day * units) per product, and the sums over
    the day index are closed-form.
    """
    if history_days < 2 or horizon_days < 1:
        raise ValueError("history_days must be >= 2 and horizon_days >= 1")
    sales = load(spark, data_dir, "product_sales")
    known = sales.where(F.col("product_id").isNotNull() & F.col("date").isNotNull())
    end = known.agg(F.max("date").alias("d")).first()["d"]
    if end is None:
        return spark.createDataFrame([], _FORECAST_SCHEMA)
    start = end - _dt.timedelta(days=history_days - 1)
    x = F.datediff(F.col("date"), F.lit(start)).cast("double")
    units = F.when(F.col("date") >= F.lit(start), _qty())
    per_product = (known.select("product_id", x.alias("x"), F.coalesce(units, F.lit(0)).cast("double").alias("y"))
                   .groupBy("product_id")
                   .agg(F.sum("y").alias("sy"), F.sum(F.col("x") * F.col("y")).alias("sxy")))
    n = float(history_days)
    sx = n * (n - 1) / 2.0
    sxx = (n - 1) * n * (2 * n - 1) / 6.0
    slope = (F.lit(n) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(n * sxx - sx * sx)
    intercept = (F.col("sy") - slope * F.lit(sx)) / F.lit(n)
    fitted = per_product.select("product_id", slope.alias("slope"),
                                intercept.alias("intercept"))
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("h")
    return fitted.select("product_id", "slope", "intercept", steps).select(
        "product_id",
        F.date_add(F.lit(end), F.col("h")).alias("forecast_date"),
        F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope")
                   * (F.lit(n - 1) + F.col("h"))).alias("forecast_units"))


_FORECAST_SCHEMA = "product_id bigint, forecast_date date, forecast_units double"


# ---------------------------------------------------------------------------
# Revenue by month, seller and product; baskets


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units and revenue for every combination of month, seller and product, with all subtotals.

    The flags ``by_month``, ``by_seller`` and ``by_product`` tell which columns a row is grouped by,
    since an unknown seller or product is a group of its own. Sales are summed up per month,
    seller and product before the subtotals multiply them.
    """
    sales, products, _ = load_sales(spark, data_dir)
    summed = sales.groupBy(F.trunc("date", "month").alias("month"), "seller_id", "product_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(_qty()).alias("units"))
    priced = summed.join(products.select("product_id", "price"), "product_id", "left")
    cube = priced.withColumn("revenue", F.col("price") * F.col("units")).cube("month", "seller_id", "product_id")
    flags = {"by_month": "month", "by_seller": "seller_id", "by_product": "product_id"}
    totals = cube.agg(*[(F.grouping(column) == 0).alias(flag) for flag, column in flags.items()],
                      F.sum("orders").alias("orders"), F.sum("units").alias("units"),
                      F.sum("revenue").alias("revenue"))
    return totals.select(*flags, *flags.values(), "orders", "units", "revenue")


REVENUE_CUBE_SQL = """
SELECT grouping(month) = 0 AS by_month, grouping(seller_id) = 0 AS by_seller, grouping(product_id) = 0 AS by_product,
       month, seller_id, product_id, count(*) AS orders, CAST(sum(units) AS BIGINT) AS units, sum(revenue) AS revenue
FROM (SELECT CAST(date_trunc('month', s.date) AS DATE) AS month, s.seller_id, s.product_id,
             s.num_pieces_sold AS units, p.price * s.num_pieces_sold AS revenue
      FROM product_sales s LEFT JOIN products p ON s.product_id = p.product_id)
GROUP BY CUBE (month, seller_id, product_id)
"""


# Size of a revenue sketch: ranks err by about 0.3%, and a day takes some 20 kB however much it sold.
REVENUE_SKETCH_SIZE = 1000


def write_daily_revenue_sketches(spark: SparkSession, data_dir: str, target: str) -> str:
    """Store one quantile sketch of the order revenues of each sale date; returns ``target``."""
    sales, products, _ = load_sales(spark, data_dir)
    priced = (sales.where("date IS NOT NULL AND num_pieces_sold IS NOT NULL")
              .join(products.where("price IS NOT NULL").select("product_id", "price"), "product_id"))
    daily = priced.groupBy("date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.kll_sketch_agg_double(F.col("price") * _qty(), F.lit(REVENUE_SKETCH_SIZE)).alias("revenues"))
    return files.write_table(daily, target)


def revenue_quantiles_of_ranges(daily: DataFrame, ranges: DataFrame) -> DataFrame:
    """Orders, median and 99th percentile of order revenue for ranges of days, from daily sketches alone.

    ``ranges`` holds ``range_start`` and ``range_end``, both included. A range without sales has 0
    orders and no quantiles.
    """
    days = ranges.distinct().select("*", F.explode(F.sequence("range_start", "range_end")).alias("date"))
    merged = days.join(daily, "date", "left").groupBy("range_start", "range_end").agg(
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        F.kll_merge_agg_double("revenues", F.lit(REVENUE_SKETCH_SIZE)).alias("revenues"))
    quantiles = {name: F.when(F.col("orders") > 0, F.kll_sketch_get_quantile_double("revenues", F.lit(q))).alias(name)
                 for name, q in (("median", 0.5), ("p99", 0.99))}
    return merged.select("range_start", "range_end", "orders", *quantiles.values())


def revenue_range_quantiles(spark: SparkSession, data_dir: str, days: int = 7,
                            target: str | None = None) -> DataFrame:
    """Revenue quantiles of the ``days`` up to each sale date, answered from stored daily sketches."""
    stored = write_daily_revenue_sketches(spark, data_dir, target or scratch_path(spark, "revenue-sketches"))
    daily = spark.read.parquet(stored)
    ranges = daily.select(F.date_sub("date", days - 1).alias("range_start"), F.col("date").alias("range_end"))
    return revenue_quantiles_of_ranges(daily, ranges)


def _pairs_on_same_days(baskets: DataFrame, products: DataFrame, worth: Column | bool = True) -> DataFrame:
    """(product_a, product_b, days_a, days_b, seller_days) of the given ``products`` (product_id, days)."""
    held = baskets.join(products, "product_id")
    a, b = [held.select("seller_id", "date", F.col("product_id").alias(f"product_{side}"),
                        F.col("days").alias(f"days_{side}")) for side in "ab"]
    pairs = a.join(b, ["seller_id", "date"]).where((F.col("product_a") < F.col("product_b")) & F.lit(worth))
    return pairs.groupBy("product_a", "product_b", "days_a", "days_b").agg(F.count(F.lit(1)).alias("seller_days"))


def products_sold_together(spark: SparkSession, data_dir: str, k: int = 100, seeds: int = 150) -> DataFrame:
    """The ``k`` pairs of products that the most seller-days hold together, with their lift.

    A pair is held together at most as often as the rarer of its products is sold. The ``seeds``
    most common products are paired first; the k-th best of their pairs is a bound that rules out
    every rarer product, so only the few common ones are paired in full. Where many products are sold
    on equally many days, pairs that would lose the tie are ruled out too. The result is exact.
    """
    baskets = files.read_back(
        load(spark, data_dir, "product_sales").select("seller_id", "date", "product_id").dropna().distinct(),
        scratch_path(spark, "seller-days"))
    days = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("days"))
    best_first = [F.desc("seller_days"), F.asc("product_a"), F.asc("product_b")]
    common = days.orderBy(F.desc("days"), "product_id").limit(seeds)
    bound = _pairs_on_same_days(baskets, common).orderBy(*best_first).limit(k).collect()
    if len(bound) == k:
        least = bound[-1]
        rarer, order = F.least("days_a", "days_b"), F.struct("product_a", "product_b")
        last = F.struct(F.lit(least.product_a).alias("product_a"), F.lit(least.product_b).alias("product_b"))
        days = days.where(F.col("days") >= least.seller_days)
        worth = (rarer > least.seller_days) | (order <= last)
    else:
        worth = F.lit(True)
    top = _pairs_on_same_days(baskets, days, worth).orderBy(*best_first).limit(k)
    total = baskets.select("seller_id", "date").distinct().agg(F.count(F.lit(1))).scalar()
    lift = F.col("seller_days") * total / (F.col("days_a") * F.col("days_b"))
    return top.select(F.row_number().over(Window.orderBy(*best_first)).alias("rank"),
                      "product_a", "product_b", "seller_days", lift.alias("lift"))


PRODUCTS_SOLD_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT seller_id, date, product_id AS p FROM product_sales
           WHERE seller_id IS NOT NULL AND date IS NOT NULL AND product_id IS NOT NULL),
f AS (SELECT p, count(*) AS days FROM b GROUP BY p),
c AS (SELECT x.p AS product_a, y.p AS product_b, count(*) AS seller_days
      FROM b x JOIN b y ON x.seller_id = y.seller_id AND x.date = y.date AND x.p < y.p GROUP BY ALL
      ORDER BY seller_days DESC, product_a, product_b LIMIT 100)
SELECT CAST(row_number() OVER (ORDER BY seller_days DESC, product_a, product_b) AS INTEGER) AS rank,
       product_a, product_b, seller_days,
       seller_days * (SELECT count(DISTINCT (seller_id, date)) FROM b) / (fa.days * fb.days) AS lift
FROM c JOIN f fa ON fa.p = product_a JOIN f fb ON fb.p = product_b
"""
