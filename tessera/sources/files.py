"""Result folders: text and tables replaced as a whole, stream output kept by run and epoch.

A plain result folder holds exactly one complete write. The next write fills a folder
beside it and takes its place by renaming. The previous content stays beside it as
``<name>.replaced-<nanoseconds>`` and is never deleted here: leave such folders to the
retention rules of the storage, once no reader uses them.

A stream writes every micro-batch to ``run=<id>/epoch=<n>``. The run id is the one that
Spark keeps in the query's checkpoint, so a batch replayed after a failure overwrites
itself, while a new checkpoint starts a new run and collides with nothing.
"""

from __future__ import annotations

import json
import posixpath
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F


def _located(spark: SparkSession, path: str):
    """The Hadoop path and its file system."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsc.hadoopConfiguration())


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path``; none if it does not exist."""
    place, system = _located(spark, path)
    if not system.exists(place):
        return []
    return sorted(found.getPath().getName() for found in system.listStatus(place) if found.isDirectory())


def _rename(spark: SparkSession, path: str, name: str) -> None:
    place, system = _located(spark, path)
    if not system.rename(place, _located(spark, name)[0]):
        raise OSError(f"could not rename {path} to {name}")


def _replace(df: DataFrame, target: str, write: Callable[[DataFrameWriter, str], None]) -> str:
    spark, target = df.sparkSession, target.rstrip("/")
    staged = f"{target}.new-{uuid.uuid4().hex}"
    write(df.write, staged)
    place, system = _located(spark, target)
    if system.exists(place):
        _rename(spark, target, f"{target}.replaced-{time.time_ns()}")
    _rename(spark, staged, target)
    return target


def write_text(df: DataFrame, target: str, column: str = "value") -> str:
    """Make ``target`` hold one text line per row (UTF-8, ``\\n`` line ends); returns it."""
    return _replace(df.select(F.col(column).alias("value")), target,
                    lambda writer, path: writer.option("lineSep", "\n").text(path))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files in a folder or matching a glob, one ``value`` row per ``\\n``-ended line.

    Only line feeds end lines, so a carriage return or other control character
    inside a line is kept as data.
    """
    return spark.read.option("lineSep", "\n").text(path)


def write_table(df: DataFrame, target: str, partition_by: tuple[str, ...] = ()) -> str:
    """Make ``target`` a Parquet table of ``df``; returns it."""
    return _replace(df, target, lambda writer, path: writer.partitionBy(*partition_by).parquet(path))


def read_back(df: DataFrame, target: str) -> DataFrame:
    """``df`` stored at ``target`` and read from there, so that what follows does not compute it again."""
    return df.sparkSession.read.schema(df.schema).parquet(write_table(df, target))


def run_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a streaming query keeps in its checkpoint over all restarts."""
    return json.loads(spark.read.text(posixpath.join(checkpoint, "metadata")).first().value)["id"]


def write_epoch(df: DataFrame, target: str, run: str, epoch: int) -> None:
    """Store one micro-batch; storing the same epoch of the same run again replaces it."""
    df.write.mode("overwrite").parquet(posixpath.join(target, f"run={run}", f"epoch={epoch}"))


def read_epochs(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """All rows of all runs with the columns of ``schema`` and their ``epoch``; empty if nothing was stored."""
    full = f"{schema}, run string, epoch bigint"
    if not folder_names(spark, target):
        return spark.createDataFrame([], full).drop("run")
    return spark.read.schema(full).parquet(target).drop("run")
