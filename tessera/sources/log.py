"""Keyed message logs: Kafka topics, or a file-backed log with the same record layout.

Records have Kafka's columns ``topic, partition, offset, timestamp, key, value``.
With ``bootstrap_servers`` set, reads and writes go through Spark's Kafka
connector (acks from all replicas, a failed send fails the batch so it can be
replayed). Without it, a log is a folder of Parquet files.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import files
from .tables import MESSAGE_LOG_SCHEMA

KAFKA_WRITE_DEFAULTS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.batch.size": "16384",
    "kafka.linger.ms": "10",
    "kafka.buffer.memory": "33554432",
}


@dataclass(frozen=True)
class MessageLog:
    """A topic on Kafka brokers, or a file-backed log folder."""

    topic: str
    path: str | None = None
    bootstrap_servers: str | None = None
    partitions: int = 3
    options: dict = field(default_factory=dict)

    @property
    def is_kafka(self) -> bool:
        return self.bootstrap_servers is not None

    def _root(self) -> str:
        if not self.path:
            raise ValueError("a file-backed log needs a path")
        return self.path


def stream_glob(path: str) -> str:
    """A glob matching exactly ``path``, so a single stored file or a folder can be
    followed by a file stream source (which needs a folder or a pattern)."""
    return path[:-1] + "[" + path[-1] + "]"


_STORED = "partition int, offset bigint, timestamp timestamp, key binary, value binary"


def publish(messages: DataFrame, log: MessageLog) -> None:
    """Append (key, value) rows to ``log`` as records with a partition and an offset.

    Keys and values may be binary or string (strings are written as UTF-8). In a file-backed
    log, records with equal non-null keys share a partition, and offsets start above the highest
    one stored there and rise with gaps. Such a log has one publisher at a time.
    """
    kv = messages.select(_as_binary("key"), _as_binary("value"))
    if log.is_kafka:
        return _send(kv, log)
    spark = messages.sparkSession
    # One row per log partition.
    last = (read(spark, log).where(F.col("offset").isNotNull()).groupBy("partition")
            .agg(F.max("offset").alias("_last")))
    order = F.monotonically_increasing_id()
    placed = kv.select("key", "value", order.alias("_order")).withColumn(
        "partition", F.pmod(F.coalesce(F.xxhash64("key"), F.lit(0))
                            + F.when(F.col("key").isNull(), F.col("_order")).otherwise(0),
                            F.lit(log.partitions)).cast("int"))
    records = placed.join(F.broadcast(last), "partition", "left").select(
        "partition", (F.coalesce(F.col("_last") + 1, F.lit(0)) + F.col("_order")).alias("offset"),
        F.current_timestamp().alias("timestamp"), "key", "value")
    files.write_epoch(records, log._root(), f"publish-{uuid.uuid4().hex}", 0)


def publish_epoch(messages: DataFrame, log: MessageLog, run: str, epoch: int) -> None:
    """Append one micro-batch of a stream; in a file-backed log a replayed epoch replaces itself.

    File-backed records of a stream have a key and a value but no partition and offset.
    """
    kv = messages.select(_as_binary("key"), _as_binary("value"))
    if log.is_kafka:
        return _send(kv, log)
    files.write_epoch(kv, log._root(), run, epoch)


def _send(kv: DataFrame, log: MessageLog) -> None:
    (kv.write.format("kafka")
     .option("kafka.bootstrap.servers", log.bootstrap_servers)
     .option("topic", log.topic)
     .options(**{**KAFKA_WRITE_DEFAULTS, **log.options})
     .save())


def _as_binary(name: str):
    return F.col(name).cast("binary").alias(name)


def read(spark: SparkSession, log: MessageLog) -> DataFrame:
    """All records of ``log`` from its earliest offset (a batch read)."""
    if log.is_kafka:
        return (spark.read.format("kafka")
                .option("kafka.bootstrap.servers", log.bootstrap_servers)
                .option("subscribe", log.topic)
                .option("startingOffsets", "earliest").option("endingOffsets", "latest")
                .options(**log.options).load()
                .select("topic", "partition", "offset", "timestamp", "key", "value"))
    return files.read_epochs(spark, log._root(), _STORED).select(
        F.lit(log.topic).alias("topic"), "partition", "offset", "timestamp", "key", "value")


def read_stream(spark: SparkSession, source: MessageLog | str, starting: str = "earliest",
                group_id: str | None = None, max_per_trigger: int | None = None,
                min_partitions: int | None = None) -> DataFrame:
    """Follow a log as a stream of records.

    ``source`` is a Kafka ``MessageLog`` or a folder / file of record Parquet files
    landed atomically (the layout of ``inbound_messages``). ``starting`` is
    Kafka's ``startingOffsets``; a file source always starts at its first file.
    ``min_partitions`` lets Kafka split the offset ranges of a topic with few
    partitions over more tasks.
    """
    if isinstance(source, MessageLog) and source.is_kafka:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", source.bootstrap_servers)
                  .option("subscribe", source.topic)
                  .option("startingOffsets", starting)
                  .options(**source.options))
        if group_id:
            reader = reader.option("kafka.group.id", group_id)
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        if min_partitions:
            reader = reader.option("minPartitions", str(min_partitions))
        return reader.load().select("topic", "partition", "offset", "timestamp", "key", "value")
    if starting != "earliest":
        raise ValueError("a file source can only start from its earliest file")
    path = source.path if isinstance(source, MessageLog) else source
    reader = spark.readStream.schema(MESSAGE_LOG_SCHEMA)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    return reader.parquet(stream_glob(path))
