"""The streaming jobs run once over a stored table, for reports and checks.

Each function follows the table as a stream with ``availableNow`` (process
everything present, then stop), writes below a fresh folder under the
session's checkpoint root, and returns the job's durable result read back.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from ..plans.messages import RESULTS_TOPIC, VALID_RECORD_WORDS_SQL, decode_results
from ..session import scratch_path
from ..sources import log as mlog
from ..sources.tables import table_path
from . import jobs
from .sinks import run_until_done


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    root = scratch_path(spark, name)
    return posixpath.join(root, "result"), posixpath.join(root, "checkpoint")


def top_words_stream_once(spark: SparkSession, data_dir: str, variant: str) -> DataFrame:
    """(key, top_words) as published by the top-words stream over the whole log."""
    root = scratch_path(spark, f"top-words-{variant}")
    out = mlog.MessageLog(topic=RESULTS_TOPIC, path=posixpath.join(root, "log"))
    q = jobs.start_top_words(spark, table_path(data_dir, "inbound_messages"), out,
                             posixpath.join(root, "checkpoint"), variant=variant,
                             rejects=posixpath.join(root, "rejects"), preview_rows=None,
                             trigger="available_now")
    run_until_done(q)
    return decode_results(mlog.read(spark, out)).select("key", "top_words")


def stream_top_words_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_words_stream_once(spark, data_dir, "whitespace")


def stream_top_words_space(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_words_stream_once(spark, data_dir, "space")


def weather_stream_max_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    result, ckpt = _folders(spark, "weather-max-stream")
    src = mlog.stream_glob(table_path(data_dir, "weather_lines"))
    run_until_done(jobs.start_weather_max(spark, src, result, ckpt, trigger="available_now"))
    return jobs.read_weather_max(spark, result)


def sales_stream_daily_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    result, ckpt = _folders(spark, "sales-distinct-stream")
    src = mlog.stream_glob(table_path(data_dir, "product_sales"))
    run_until_done(jobs.start_sales_daily_distinct(spark, src, result, ckpt,
                                                   trigger="available_now"))
    return jobs.read_sales_daily_distinct(spark, result)


def messages_global_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    result, ckpt = _folders(spark, "word-counts-stream")
    run_until_done(jobs.start_global_word_counts(
        spark, table_path(data_dir, "inbound_messages"), result, ckpt, trigger="available_now"))
    return jobs.read_global_word_counts(spark, result)


def messages_top_words_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    result, ckpt = _folders(spark, "key-words-stream")
    run_until_done(jobs.start_top_words_per_key(
        spark, table_path(data_dir, "inbound_messages"), result, ckpt, trigger="available_now"))
    return jobs.read_top_words_per_key(spark, result)


def messages_key_volume_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    result, ckpt = _folders(spark, "key-volume-stream")
    run_until_done(jobs.start_key_volume_hourly(
        spark, table_path(data_dir, "inbound_messages"), result, ckpt, trigger="available_now"))
    return jobs.read_key_volume_hourly(spark, result)


def messages_key_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    result, ckpt = _folders(spark, "key-sessions-stream")
    run_until_done(jobs.start_key_minutes(
        spark, table_path(data_dir, "inbound_messages"), result, ckpt, trigger="available_now"))
    return jobs.read_key_sessions(spark, result)


def messages_dedup_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    result, ckpt = _folders(spark, "dedup-stream")
    run_until_done(jobs.start_dedup_redelivered(
        spark, table_path(data_dir, "inbound_messages"), result, ckpt, trigger="available_now"))
    return jobs.read_dedup_redelivered(spark, result)


def messages_unanswered(spark: SparkSession, data_dir: str) -> DataFrame:
    result, ckpt = _folders(spark, "answers-stream")
    run_until_done(jobs.start_answers(
        spark, table_path(data_dir, "inbound_messages"), table_path(data_dir, "result_sends"),
        result, ckpt, trigger="available_now"))
    return jobs.read_unanswered(spark, result)


def messages_silent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    result, ckpt = _folders(spark, "key-times-stream")
    run_until_done(jobs.start_key_times(
        spark, table_path(data_dir, "inbound_messages"), result, ckpt, trigger="available_now"))
    return jobs.read_silent_keys(spark, result)


def messages_latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    result, ckpt = _folders(spark, "latest-per-key-stream")
    run_until_done(jobs.start_latest_per_key(
        spark, table_path(data_dir, "inbound_messages"), result, ckpt, trigger="available_now"))
    return jobs.read_latest_per_key(spark, result)


# The final results above in DuckDB SQL over a view ``inbound_messages``.

GLOBAL_WORD_COUNTS_SQL = VALID_RECORD_WORDS_SQL + """
, w AS (SELECT rid, unnest(words) AS word FROM r)
SELECT word, count(*) AS occurrences, count(DISTINCT rid) AS messages FROM w GROUP BY word
"""

KEY_VOLUME_HOURLY_SQL = VALID_RECORD_WORDS_SQL + """
SELECT k AS key, date_trunc('hour', timestamp) AS window_start,
       date_trunc('hour', timestamp) + INTERVAL 1 HOUR AS window_end,
       count(*) AS messages, CAST(sum(len(words)) AS BIGINT) AS words,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS value_bytes
FROM r GROUP BY ALL
"""

KEY_SESSIONS_SQL = VALID_RECORD_WORDS_SQL + """
, g AS (SELECT k, timestamp, len(words) AS n,
               coalesce(timestamp > lag(timestamp) OVER (PARTITION BY k ORDER BY timestamp) + INTERVAL 10 MINUTE,
                        true) AS starts FROM r),
s AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY k ORDER BY timestamp) AS session FROM g)
SELECT k AS key, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS messages,
       CAST(sum(n) AS BIGINT) AS words
FROM s GROUP BY k, session
"""

UNANSWERED_SQL = """
WITH m AS (SELECT partition, "offset", min(timestamp) AS timestamp FROM inbound_messages GROUP BY ALL),
now AS (SELECT greatest((SELECT max(timestamp) FROM inbound_messages), (SELECT max(sent_at) FROM result_sends)) AS t)
SELECT partition, "offset", timestamp FROM m, now
WHERE timestamp + INTERVAL 1 HOUR < now.t AND NOT EXISTS (
  SELECT 1 FROM result_sends s WHERE s.input_partition = m.partition AND s.input_offset = m."offset"
    AND s.output_offset IS NOT NULL AND s.sent_at <= m.timestamp + INTERVAL 1 HOUR)
"""

SILENT_KEYS_SQL = VALID_RECORD_WORDS_SQL + """
, t AS (SELECT DISTINCT k, timestamp FROM r),
g AS (SELECT k, timestamp AS since, lead(timestamp) OVER w AS resumed,
             coalesce(lead(timestamp) OVER w, nullif((SELECT max(timestamp) FROM t), timestamp)) AS upto FROM t
      WINDOW w AS (PARTITION BY k ORDER BY timestamp)),
s AS (SELECT *, epoch(upto - since) AS seconds FROM g WHERE upto IS NOT NULL),
u AS (SELECT *, avg(seconds) OVER w AS usual, count(*) OVER w AS earlier FROM s
      WINDOW w AS (PARTITION BY k ORDER BY since ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT k AS key, since AS silent_since, resumed AS resumed_at, usual AS usual_seconds, seconds AS silent_seconds
FROM u WHERE earlier >= 10 AND seconds > 5 * usual
"""

LATEST_PER_KEY_SQL = """
SELECT DISTINCT key, value, timestamp, partition, "offset" FROM inbound_messages WHERE key IS NOT NULL
QUALIFY rank() OVER (PARTITION BY key ORDER BY timestamp DESC, partition DESC, "offset" DESC) = 1
"""
