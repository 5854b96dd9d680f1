"""Structured Streaming jobs.

Each ``start_*`` function declares a streaming plan, starts it against a
checkpoint folder and returns the running query; each ``read_*`` function reads
the job's durable result. Restarting a job with the same checkpoint resumes
after the last committed micro-batch: no input is lost and no output is
written twice.

None of the aggregations sets a watermark: the jobs must count records that
arrive arbitrarily late, so their state covers every key ever seen (kept in the
RocksDB state store on a cluster).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.times import HOUR_MICROS, seconds_between
from ..functions.words import WORD_COUNT_TYPE, default_key, tokenize_whitespace, with_word_runs
from ..operators.messages import (TOP_WORDS, WHITESPACE_DEFAULT_KEY, invalid_records, to_wire,
                                  valid_records)
from ..operators.fence import spread
from ..operators.ranking import top_k_per_group
from ..operators.weather_parse import lenient_readings, nan_aware_max
from ..sources import files
from ..sources import log as mlog
from ..sources.tables import RESULT_SENDS_SCHEMA, SALES_SCHEMAS, WEATHER_LINES_SCHEMA
from .sinks import UpdateLog, read_latest, trigger_options

DEFAULT_TRIGGER = "1 second"


def _start(df: DataFrame, sink, checkpoint: str, trigger: str | None, name: str | None,
           mode: str = "update") -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger)))
    if name:
        writer = writer.queryName(name)
    return writer.start()


# ---------------------------------------------------------------------------
# Top words per message, published to a results log


def start_top_words(spark: SparkSession, source, output: mlog.MessageLog, checkpoint: str,
                    variant: str = "whitespace", rejects: str | None = None,
                    preview_rows: int | None = 10, trigger: str | None = DEFAULT_TRIGGER,
                    starting: str = "earliest", group_id: str | None = None,
                    max_per_trigger: int | None = None, k: int = 3,
                    name: str | None = None,
                    min_partitions: int | None = None) -> StreamingQuery:
    """Publish each record's ``k`` most frequent words as (UTF-8 key, JSON value).

    ``variant`` is ``'whitespace'`` (records with invalid UTF-8 go to ``rejects``)
    or ``'space'`` (such records are published as ('error', [])). Each
    micro-batch is cached once and fanned out to the results log, the reject
    folder and a console preview of its first ``preview_rows`` results.
    """
    records = mlog.read_stream(spark, source, starting, group_id, max_per_trigger,
                               min_partitions)
    transform = TOP_WORDS[variant]

    def process(batch: DataFrame, epoch: int) -> None:
        # A micro-batch has one task per source partition (three for a
        # three-partition topic); spread it before the per-message word work.
        batch = spread(batch).persist()
        try:
            results = transform(batch, k)
            run = files.run_id(spark, checkpoint)
            mlog.publish_epoch(to_wire(results), output, run, epoch)
            if rejects:
                files.write_epoch(invalid_records(batch), rejects, run, epoch)
            if preview_rows:
                results.show(preview_rows, truncate=False)
        finally:
            batch.unpersist()

    return _start(records, process, checkpoint, trigger, name, mode="append")


# ---------------------------------------------------------------------------
# Running aggregates


def start_weather_max(spark: SparkSession, source: str, result: str, checkpoint: str,
                      fmt: str = "parquet", trigger: str | None = DEFAULT_TRIGGER,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the yearly maximum temperature current as weather files arrive.

    ``fmt='text'`` follows raw text files; ``'parquet'`` follows landed line
    tables with a ``value`` column.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "text":
        lines = reader.option("lineSep", "\n").text(source)
    else:
        lines = reader.schema(WEATHER_LINES_SCHEMA).parquet(source)
    yearly = lenient_readings(lines.select("value")).groupBy("year").agg(
        nan_aware_max(F.col("temperature")).alias("max_temperature"))
    return _start(yearly, UpdateLog(result, checkpoint), checkpoint, trigger, None)


def read_weather_max(spark: SparkSession, result: str) -> DataFrame:
    return read_latest(spark, result, ["year"], "year bigint, max_temperature double")


def start_sales_daily_distinct(spark: SparkSession, source: str, result: str, checkpoint: str,
                               trigger: str | None = DEFAULT_TRIGGER,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep distinct products per sale date current as sales files land.

    The running state is the number of rows per (date, product), which is summed up before
    the shuffle, so a product with very many sales weighs no more than another. Reading the
    result counts the pairs; late rows of any date only raise a count or add a pair.
    """
    reader = spark.readStream.schema(SALES_SCHEMAS["product_sales"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    pairs = reader.parquet(source).groupBy("date", "product_id").agg(F.count(F.lit(1)).alias("orders"))
    return _start(pairs, UpdateLog(result, checkpoint), checkpoint, trigger, None)


def read_sales_daily_distinct(spark: SparkSession, result: str) -> DataFrame:
    pairs = read_latest(spark, result, ["date", "product_id"], "date date, product_id bigint, orders bigint")
    return pairs.groupBy("date").agg(F.count("product_id").alias("distinct_products_sold"))


def _word_counts_per_record(records: DataFrame, with_marker: bool) -> DataFrame:
    """(key, word, count) per distinct word of each valid record; with ``with_marker``
    one extra (key, null, 1) row per record counts the record itself."""
    d = valid_records(records).select(
        default_key(F.col("key_text"), WHITESPACE_DEFAULT_KEY).alias("key"),
        tokenize_whitespace(F.col("value_text")).alias("_tokens"))
    d = with_word_runs(d, "_tokens", "_runs")
    pairs = F.transform(F.col("_runs"), lambda r: F.struct(
        r["word"].alias("word"), (-r["neg_count"]).cast("bigint").alias("count")))
    if with_marker:
        marker = F.array(F.struct(F.lit(None).cast("string").alias("word"),
                                  F.lit(1).cast("bigint").alias("count")))
        pairs = F.concat(pairs, marker)
    return (d.select("key", F.explode_outer(pairs).alias("e")).where(F.col("e").isNotNull())
            .select("key", "e.word", "e.count"))


def start_global_word_counts(spark: SparkSession, source, result: str, checkpoint: str,
                             trigger: str | None = DEFAULT_TRIGGER,
                             max_per_trigger: int | None = None) -> StreamingQuery:
    """Running (occurrences, messages) of every word over all valid records."""
    records = mlog.read_stream(spark, source, max_per_trigger=max_per_trigger)
    words = _word_counts_per_record(records, with_marker=False)
    counts = words.groupBy("word").agg(F.sum("count").alias("occurrences"),
                                       F.count(F.lit(1)).alias("messages"))
    return _start(counts, UpdateLog(result, checkpoint), checkpoint, trigger, None)


def read_global_word_counts(spark: SparkSession, result: str) -> DataFrame:
    return read_latest(spark, result, ["word"], "word string, occurrences bigint, messages bigint")


def start_top_words_per_key(spark: SparkSession, source, result: str, checkpoint: str,
                            trigger: str | None = DEFAULT_TRIGGER,
                            max_per_trigger: int | None = None) -> StreamingQuery:
    """Running count of every (key, word), plus messages per key (the null word)."""
    records = mlog.read_stream(spark, source, max_per_trigger=max_per_trigger)
    words = _word_counts_per_record(records, with_marker=True)
    counts = words.groupBy("key", "word").agg(F.sum("count").alias("n"))
    return _start(counts, UpdateLog(result, checkpoint), checkpoint, trigger, None)


def read_top_words_per_key(spark: SparkSession, result: str, k: int = 3) -> DataFrame:
    """(key, messages, top_words): the ``k`` most frequent words, ties to the smaller word.

    The top-k runs as a ``row_number`` limit, so each task keeps at most k words
    per key before the shuffle, however many words a hot key has.
    """
    counts = read_latest(spark, result, ["key", "word"], "key string, word string, n bigint")
    messages = counts.where(F.col("word").isNull()).select("key", F.col("n").alias("messages"))
    top = top_k_per_group(counts.where(F.col("word").isNotNull()), ["key"],
                          [F.desc("n"), F.asc("word")], k)
    lists = top.groupBy("key").agg(F.array_sort(F.collect_list(
        F.struct("rank", "word", "n"))).alias("_t"))
    lists = lists.select("key", F.transform("_t", lambda e: F.struct(
        e["word"].alias("word"), e["n"].alias("count"))).alias("top_words"))
    return messages.join(lists, "key", "left").select(
        "key", "messages",
        F.coalesce("top_words", F.array().cast(WORD_COUNT_TYPE)).alias("top_words"))


def start_key_volume_hourly(spark: SparkSession, source, result: str, checkpoint: str,
                            trigger: str | None = DEFAULT_TRIGGER,
                            max_per_trigger: int | None = None) -> StreamingQuery:
    """Messages, words and value bytes per (key, hourly event-time window); nothing is
    dropped for lateness."""
    records = mlog.read_stream(spark, source, max_per_trigger=max_per_trigger)
    v = valid_records(records).select(
        default_key(F.col("key_text"), WHITESPACE_DEFAULT_KEY).alias("key"), "timestamp",
        F.size(tokenize_whitespace(F.col("value_text"))).alias("words"),
        F.octet_length("value").alias("bytes"))
    hourly = v.groupBy("key", F.window("timestamp", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("messages"), F.sum("words").cast("bigint").alias("words"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("value_bytes"))
    flat = hourly.select("key", F.col("w.start").alias("window_start"),
                         F.col("w.end").alias("window_end"), "messages", "words", "value_bytes")
    return _start(flat, UpdateLog(result, checkpoint), checkpoint, trigger, None)


def read_key_volume_hourly(spark: SparkSession, result: str) -> DataFrame:
    return read_latest(spark, result, ["key", "window_start"],
                       "key string, window_start timestamp, window_end timestamp, "
                       "messages bigint, words bigint, value_bytes bigint")


_SESSION_MINUTES = ("key string, minute timestamp, first timestamp, last timestamp, "
                    "messages bigint, words bigint")


def start_key_minutes(spark: SparkSession, source, result: str, checkpoint: str,
                      trigger: str | None = DEFAULT_TRIGGER,
                      max_per_trigger: int | None = None) -> StreamingQuery:
    """Messages, words and time range per (key, minute), the state that sessions are read from."""
    records = mlog.read_stream(spark, source, max_per_trigger=max_per_trigger)
    v = valid_records(records).select(
        default_key(F.col("key_text"), WHITESPACE_DEFAULT_KEY).alias("key"), "timestamp",
        F.size(tokenize_whitespace(F.col("value_text"))).alias("words"))
    minutes = v.groupBy("key", F.date_trunc("minute", "timestamp").alias("minute")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"),
        F.count(F.lit(1)).alias("messages"), F.sum("words").cast("bigint").alias("words"))
    return _start(minutes, UpdateLog(result, checkpoint), checkpoint, trigger, None)


def read_key_sessions(spark: SparkSession, result: str, gap: str = "10 minutes") -> DataFrame:
    """Bursts of activity per key, more than ``gap`` apart.

    Sessions are put together when read, from at most one row per key and minute, so a late
    record joins or starts sessions just as if it had come in time.
    """
    minutes = read_latest(spark, result, ["key", "minute"], _SESSION_MINUTES)
    by_key = Window.partitionBy("key").orderBy("minute")
    quiet = F.col("first") > F.lag("last").over(by_key) + F.expr(f"interval {gap}")
    numbered = minutes.withColumn("starts", F.coalesce(quiet, F.lit(True)).cast("int")).withColumn(
        "session", F.sum("starts").over(by_key))
    return numbered.groupBy("key", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"),
        F.sum("messages").alias("messages"), F.sum("words").alias("words")).drop("session")


# ---------------------------------------------------------------------------
# Answers, silence and newest messages


_ANSWERS = "partition int, offset bigint, timestamp timestamp, answered_at timestamp, seen timestamp"


def start_answers(spark: SparkSession, source, sends: str, result: str, checkpoint: str,
                  trigger: str | None = DEFAULT_TRIGGER,
                  max_per_trigger: int | None = None) -> StreamingQuery:
    """Match input records with the published results that answer them, as both arrive.

    Messages and ``sends`` (attempts to publish results) are read as one stream and folded to the
    earliest message time and the earliest acknowledged answer of each log position. Minima do
    not depend on the order of arrival, so a late answer or message only corrects its own row.
    """
    records = mlog.read_stream(spark, source, max_per_trigger=max_per_trigger).select(
        "partition", "offset", "timestamp", F.lit(None).cast("timestamp").alias("answered_at"),
        F.col("timestamp").alias("seen"))
    reader = spark.readStream.schema(RESULT_SENDS_SCHEMA)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    attempts = reader.parquet(mlog.stream_glob(sends)).select(
        F.col("input_partition").alias("partition"), F.col("input_offset").alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"),
        F.when(F.col("output_offset").isNotNull(), F.col("sent_at")).alias("answered_at"),
        F.col("sent_at").alias("seen"))
    positions = records.unionByName(attempts).groupBy("partition", "offset").agg(
        F.min("timestamp").alias("timestamp"), F.min("answered_at").alias("answered_at"),
        F.max("seen").alias("seen"))
    return _start(positions, UpdateLog(result, checkpoint), checkpoint, trigger, None)


def read_unanswered(spark: SparkSession, result: str, patience: str = "1 hour") -> DataFrame:
    """Input records older than ``patience`` that no result answered within it.

    Can be read while the stream runs: time stands at the latest time stamp seen so far, and a
    record leaves the report when an answer in time arrives late.
    """
    positions = read_latest(spark, result, ["partition", "offset"], _ANSWERS)
    now = positions.agg(F.max("seen")).scalar()
    due = F.col("timestamp") + F.expr(f"interval {patience}")
    answered = F.coalesce(F.col("answered_at") <= due, F.lit(False))
    return positions.where((due < now) & ~answered).select("partition", "offset", "timestamp")


def start_key_times(spark: SparkSession, source, result: str, checkpoint: str,
                    trigger: str | None = DEFAULT_TRIGGER,
                    max_per_trigger: int | None = None) -> StreamingQuery:
    """The distinct times at which each key sent a valid record, the state that silence is read from."""
    records = valid_records(mlog.read_stream(spark, source, max_per_trigger=max_per_trigger))
    times = records.groupBy(default_key(F.col("key_text"), WHITESPACE_DEFAULT_KEY).alias("key"),
                            "timestamp").agg(F.count(F.lit(1)).alias("messages"))
    return _start(times, UpdateLog(result, checkpoint), checkpoint, trigger, None)


def read_silent_keys(spark: SparkSession, result: str, times_usual: float = 5.0,
                     earlier_gaps: int = 10) -> DataFrame:
    """Gaps of a key that last more than ``times_usual`` as long as the mean of its earlier gaps.

    Can be read while the stream runs: a key still silent has a null ``resumed_at``, its silence
    measured up to the latest record of any key. Gaps with fewer than ``earlier_gaps`` before
    them are not judged. The mean of all earlier gaps is the time since the key's first record
    divided by their number, so a record only needs its place in the key's history. That place is
    counted within hours first, which splits the history of a busy key.
    """
    times = read_latest(spark, result, ["key", "timestamp"], "key string, timestamp timestamp, messages bigint")
    times = times.select("key", "timestamp", F.floor(F.unix_micros("timestamp") / HOUR_MICROS).alias("hour"))
    within = Window.partitionBy("key", "hour").orderBy("timestamp")
    placed = times.select("*", F.row_number().over(within).alias("place"), F.lead("timestamp").over(within).alias("next"))
    hours = times.groupBy("key", "hour").agg(F.min("timestamp").alias("first"), F.count(F.lit(1)).alias("held"))
    by_key = Window.partitionBy("key").orderBy("hour")
    hours = hours.select(
        "key", "hour", F.lead("first").over(by_key).alias("next_hour"),
        F.coalesce(F.sum("held").over(by_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.min("first").over(by_key).alias("since"))
    now = times.agg(F.max("timestamp")).scalar()
    resumed = F.coalesce("next", "next_hour")
    earlier = F.col("before") + F.col("place") - 1
    gaps = placed.join(hours, ["key", "hour"]).select(
        "key", F.col("timestamp").alias("silent_since"), resumed.alias("resumed_at"), earlier.alias("earlier"),
        (seconds_between(F.col("since"), F.col("timestamp")) / earlier).alias("usual_seconds"),
        seconds_between(F.col("timestamp"), F.coalesce(resumed, now)).alias("silent_seconds"))
    return gaps.where((F.col("earlier") >= earlier_gaps)
                      & (F.col("silent_seconds") > times_usual * F.col("usual_seconds"))).drop("earlier")


_NEWEST = "key binary, newest struct<timestamp: timestamp, partition: int, offset: bigint, value: binary>"


def start_latest_per_key(spark: SparkSession, source, result: str, checkpoint: str,
                         trigger: str | None = DEFAULT_TRIGGER,
                         max_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the newest record of each key, by time stamp, then partition, then offset.

    Keys are compared as stored bytes; records without a key are left out. A maximum is folded
    before the shuffle, so a busy key weighs no more than another, and an older record that
    arrives late changes nothing.
    """
    records = mlog.read_stream(spark, source, max_per_trigger=max_per_trigger).where(F.col("key").isNotNull())
    newest = records.groupBy("key").agg(
        F.max(F.struct("timestamp", "partition", "offset", "value")).alias("newest"))
    return _start(newest, UpdateLog(result, checkpoint), checkpoint, trigger, None)


def read_latest_per_key(spark: SparkSession, result: str) -> DataFrame:
    return read_latest(spark, result, ["key"], _NEWEST).select(
        "key", "newest.value", "newest.timestamp", "newest.partition", "newest.offset")


# ---------------------------------------------------------------------------
# Deduplication


def start_dedup_redelivered(spark: SparkSession, source, result: str, checkpoint: str,
                            trigger: str | None = DEFAULT_TRIGGER,
                            max_per_trigger: int | None = None) -> StreamingQuery:
    """Append one copy of each (topic, partition, offset) to a Parquet table.

    The file sink commits each micro-batch in its own metadata log, so a restart
    never writes an identity twice.
    """
    records = mlog.read_stream(spark, source, max_per_trigger=max_per_trigger)
    once = records.dropDuplicates(["topic", "partition", "offset"])
    return (once.writeStream.format("parquet").outputMode("append")
            .option("path", result).option("checkpointLocation", checkpoint)
            .trigger(**trigger_options(trigger)).start())


def read_dedup_redelivered(spark: SparkSession, result: str) -> DataFrame:
    return spark.read.parquet(result)
