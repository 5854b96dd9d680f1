"""Loading the stored tables under declared column types.

Every table is one Parquet dataset ``<data_dir>/<name>.parquet``. Schemas are
checked against the declared ones from the file footers alone (no data is
read), then columns are selected and widened, so column pruning and filter
pushdown still reach the Parquet scan.
"""

from __future__ import annotations

import json
import posixpath
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SALES_SCHEMAS: dict[str, T.StructType] = {
    "product_sales": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("seller_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("num_pieces_sold", T.LongType()),
        T.StructField("bill_raw_text", T.StringType()),
    ]),
    "products": T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]),
    "sellers": T.StructType([
        T.StructField("seller_id", T.LongType()),
        T.StructField("seller_name", T.StringType()),
        T.StructField("daily_target", T.LongType()),
    ]),
}

WEATHER_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("value", T.StringType()),
])

MESSAGE_LOG_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

RESULT_SENDS_SCHEMA = T.StructType([
    T.StructField("send_id", T.LongType()),
    T.StructField("input_partition", T.IntegerType()),
    T.StructField("input_offset", T.LongType()),
    T.StructField("output_partition", T.IntegerType()),
    T.StructField("output_offset", T.LongType()),
    T.StructField("sent_at", T.TimestampType()),
])

DECLARED_SCHEMAS: dict[str, T.StructType] = {
    **SALES_SCHEMAS,
    "weather_lines": WEATHER_LINES_SCHEMA,
    "inbound_messages": MESSAGE_LOG_SCHEMA,
    "result_sends": RESULT_SENDS_SCHEMA,
}

# Parquet footers read at a time when a table is checked.
FOOTER_READERS = 32

_INTEGER_WIDTH = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8}


class SchemaMismatch(ValueError):
    """A stored table does not conform to its declared schema."""


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table exactly as stored."""
    return spark.read.parquet(table_path(data_dir, name))


def conform(df: DataFrame, declared: T.StructType, table: str) -> DataFrame:
    """Select the declared columns, widening narrower numbers; fail on anything else."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in declared.fields:
        if f.name not in stored:
            raise SchemaMismatch(f"table {table}: declared column {f.name} is missing")
        have = stored[f.name]
        if have == f.dataType:
            cols.append(F.col(f.name))
        elif _widens(have, f.dataType):
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif isinstance(have, T.TimestampNTZType) and isinstance(f.dataType, T.TimestampType):
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            raise SchemaMismatch(
                f"table {table}: column {f.name} is {have.simpleString()}, "
                f"declared {f.dataType.simpleString()}")
    return df.select(*cols)


def _widens(have: T.DataType, want: T.DataType) -> bool:
    hw = _INTEGER_WIDTH.get(type(have))
    ww = _INTEGER_WIDTH.get(type(want))
    if isinstance(have, T.FloatType) and isinstance(want, T.DoubleType):
        return True
    return hw is not None and ww is not None and hw <= ww


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table under its declared schema (declared tables) or as stored (others)."""
    df = read_raw(spark, data_dir, name)
    declared = DECLARED_SCHEMAS.get(name)
    return conform(df, declared, name) if declared is not None else df


def load_checked(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A declared table whose every file has been checked against its declared schema.

    Spark takes a table's schema from one of its files; a column that another file lacks would
    read as nulls. Here the footer of each file is read, without a Spark job, and files that are
    stored alike are read together. Columns that a table is partitioned by stand in the folder
    names and are read as their declared type.
    """
    declared, root = DECLARED_SCHEMAS[name], table_path(data_dir, name)
    paths = [spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri))
             for uri in read_raw(spark, data_dir, name).inputFiles()]
    if not paths:
        return load(spark, data_dir, name)
    with ThreadPoolExecutor(FOOTER_READERS) as pool:
        stored = list(pool.map(lambda path: _stored_columns(spark, path), paths))
    alike: dict[str, list[str]] = {}
    for path, schema in zip(paths, stored):
        alike.setdefault(schema.json(), []).append(path.toString())
    reader = spark.read.option("basePath", root) if len(alike) > 1 else spark.read
    parts = []
    for schema, files in alike.items():
        columns = T.StructType.fromJson(json.loads(schema))
        held = set(columns.names)
        folders = _partition_columns(files[0].rpartition(f"{name}.parquet/")[2]) - held
        for field in declared.fields:
            if field.name in folders:
                columns = columns.add(field)
        part = reader.schema(columns).parquet(*(files if len(alike) > 1 else [root]))
        parts.append(conform(part, declared, name))
    return reduce(DataFrame.unionByName, parts)


def _stored_columns(spark: SparkSession, path) -> T.StructType:
    """The columns that the footer of one Parquet file names."""
    parquet = spark._jvm.org.apache.parquet
    no_row_groups = parquet.format.converter.ParquetMetadataConverter.SKIP_ROW_GROUPS
    footer = parquet.hadoop.ParquetFileReader.readFooter(
        spark._jsc.hadoopConfiguration(), path, no_row_groups)
    types = spark._jvm.org.apache.spark.sql.execution.datasources.parquet.ParquetToSparkSchemaConverter(
        spark._jsparkSession.sessionState().conf())
    return T.StructType.fromJson(json.loads(types.convert(footer.getFileMetaData().getSchema()).json()))


def _partition_columns(path: str) -> set[str]:
    """Names of the ``column=value`` folders in a path below a table's folder."""
    return {folder.partition("=")[0] for folder in path.split("/")[:-1] if "=" in folder}


def load_sales(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(product_sales, products, sellers) under their declared schemas."""
    return tuple(load(spark, data_dir, n) for n in ("product_sales", "products", "sellers"))


def describe_schemas(spark: SparkSession, data_dir: str,
                     names: tuple[str, ...] = ("product_sales", "products", "sellers")) -> DataFrame:
    """One row per stored column: table_name, ordinal (1-based), column_name, data_type."""
    rows = []
    for name in names:
        for i, f in enumerate(read_raw(spark, data_dir, name).schema.fields, start=1):
            rows.append((name, i, f.name, f.dataType.simpleString()))
    schema = "table_name string, ordinal int, column_name string, data_type string"
    return spark.createDataFrame(rows, schema)


def show_tables(spark: SparkSession, data_dir: str, names: tuple[str, ...], n: int = 5) -> None:
    """Print each table's schema and first ``n`` rows (an interactive check)."""
    for name in names:
        df = load(spark, data_dir, name)
        print(f"== {name}")
        df.printSchema()
        df.show(n, truncate=False)
