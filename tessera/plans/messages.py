"""Batch reports over the keyed message log (``inbound_messages``).

Per-record work (UTF-8 checks, tokenizing, top words, JSON rendering) stays
inside the row. Ordered questions within a log partition (late records, resent
records) use bounded windows: fixed-width offset buckets for running maxima, and
single minutes per identical (key, value) for resends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import WS_CLASS_RE2, strip_ws
from ..functions.times import utc_date
from ..functions.wire import top_words_from_json
from ..functions.words import default_key, tokenize_space, tokenize_whitespace, with_top_words, with_word_runs
from ..operators.fence import materialize, spread
from ..operators.messages import (TOP_WORDS, WHITESPACE_DEFAULT_KEY, decode_records,
                                  invalid_records, record_words, to_wire,
                                  top_words_whitespace, valid_records)
from ..operators.ranking import prefix_max_before, top_k_per_group
from ..operators.sketches import approx_distinct_per_group
from ..session import scratch_path
from ..sources import files
from ..sources import log as mlog
from ..sources.tables import load

RESULTS_TOPIC = "output-event"


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "inbound_messages")


def _records_for_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records spread over the cores when stored in fewer splits: tokenizing and
    sorting words is the CPU-heavy part of the word reports."""
    return spread(_records(spark, data_dir))


# ---------------------------------------------------------------------------
# Log health


def partition_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (topic, partition): records, distinct offsets, offset range, time range."""
    return _records(spark, data_dir).groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("offset").alias("distinct_offsets"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"))


PARTITION_PROGRESS_SQL = """
SELECT topic, partition, count(*) AS records, count(DISTINCT "offset") AS distinct_offsets,
       min("offset") AS min_offset, max("offset") AS max_offset,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM inbound_messages GROUP BY topic, partition
"""


def preview_first(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """First ``n`` records in log order (partition, offset, timestamp), bytes as stored."""
    order = [F.asc("partition"), F.asc("offset"), F.asc("timestamp")]
    head = _records(spark, data_dir).orderBy(*order).limit(n)
    return head.select(F.row_number().over(Window.orderBy(*order)).alias("row_number"),
                       "partition", "offset", "timestamp", "key", "value")


PREVIEW_FIRST_SQL = """
SELECT CAST(row_number() OVER w AS INTEGER) AS row_number, partition, "offset", timestamp, key, value
FROM inbound_messages WINDOW w AS (ORDER BY partition, "offset", timestamp)
QUALIFY row_number() OVER w <= 5
"""


def invalid_utf8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose key or value is not valid UTF-8, flagged per side."""
    return invalid_records(_records(spark, data_dir))


INVALID_UTF8_SQL = """
SELECT partition, "offset", timestamp,
       key IS NOT NULL AND TRY(decode(key)) IS NULL AS bad_key,
       value IS NOT NULL AND TRY(decode(value)) IS NULL AS bad_value, key, value
FROM inbound_messages
WHERE (key IS NOT NULL AND TRY(decode(key)) IS NULL)
   OR (value IS NOT NULL AND TRY(decode(value)) IS NULL)
"""


def write_invalid_quarantine(spark: SparkSession, data_dir: str, target: str) -> str:
    """Set the undecodable records aside in ``target``."""
    return files.write_table(invalid_utf8(spark, data_dir), target)


def key_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per decoded key (null, '' and 'invalid' groups included): value health counts."""
    d = decode_records(_records(spark, data_dir))
    k, v = F.col("key"), F.col("value")
    group = (F.when(k.isNull(), F.lit(None).cast("string"))
             .when(~F.col("key_ok"), F.lit("invalid")).otherwise(F.col("key_text")))
    nonempty_valid = v.isNotNull() & (F.octet_length(v) > 0) & F.col("value_ok")

    def count_if(c):
        return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")

    return d.groupBy(group.alias("key")).agg(
        F.count(F.lit(1)).alias("records"),
        count_if(v.isNull()).alias("null_values"),
        count_if(F.octet_length(v) == 0).alias("empty_values"),
        count_if(nonempty_valid & (strip_ws(F.col("value_text")) == "")).alias("blank_values"),
        count_if(~F.col("value_ok")).alias("invalid_values"))


KEY_SUMMARY_SQL = """
WITH d AS (
  SELECT CASE WHEN key IS NULL THEN NULL
              WHEN TRY(decode(key)) IS NULL THEN 'invalid' ELSE TRY(decode(key)) END AS k,
         value, TRY(decode(value)) AS vt
  FROM inbound_messages)
SELECT k AS key, count(*) AS records,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE octet_length(value) = 0) AS empty_values,
       count(*) FILTER (WHERE octet_length(value) > 0 AND vt IS NOT NULL
                        AND regexp_full_match(vt, '%WS%*')) AS blank_values,
       count(*) FILTER (WHERE value IS NOT NULL AND vt IS NULL) AS invalid_values
FROM d GROUP BY k
""".replace("%WS%", WS_CLASS_RE2)


def late_records(spark: SparkSession, data_dir: str, bucket_width: int = 1 << 20) -> DataFrame:
    """Records stamped earlier than some record at a lower offset of the same partition."""
    r = _records(spark, data_dir).select("partition", "offset", "timestamp")
    scanned = prefix_max_before(r, ["partition"], "offset", "timestamp",
                                "max_earlier_timestamp", bucket_width)
    late = scanned.where(F.col("max_earlier_timestamp") > F.col("timestamp"))
    return late.select(
        "partition", "offset", "timestamp", "max_earlier_timestamp",
        ((F.unix_micros("max_earlier_timestamp") - F.unix_micros("timestamp")) / F.lit(1e6))
        .alias("lateness_seconds"))


LATE_RECORDS_SQL = """
WITH m AS (
  SELECT partition, "offset", timestamp,
         max(timestamp) OVER (PARTITION BY partition ORDER BY "offset"
                              RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM inbound_messages)
SELECT partition, "offset", timestamp, prior AS max_earlier_timestamp,
       (epoch_us(prior) - epoch_us(timestamp)) / 1e6 AS lateness_seconds
FROM m WHERE prior > timestamp
"""


def resent_records(spark: SparkSession, data_dir: str, within_minutes: int = 10) -> DataFrame:
    """Records resent by the producer: an identical non-empty (key, value) at a lower
    offset of the same partition, stamped within ``within_minutes``.

    The lowest offset inside the time band around a record is its original
    exactly when it is lower than the record's own offset. All minutes of the band
    but the first and the last lie in it whole, so the lowest offset per minute
    answers for them. In the two edge minutes a running minimum over the seconds
    tells which records are near enough. A message repeated very often is thereby
    split by minute. Only digests of key and value are shuffled, and only those seen
    at two or more offsets get past the per-minute minimum.
    """
    minute = 60 * 1_000_000
    band = within_minutes * minute
    same = ["partition", "digest_1", "digest_2"]
    t = F.unix_micros("timestamp")
    r = (_records(spark, data_dir)
         .where(F.col("value").isNotNull() & (F.octet_length("value") > 0))
         .select("partition", F.xxhash64("key", "value").alias("digest_1"),
                 F.xxhash64(F.lit(1), "value", "key").alias("digest_2"), "offset",
                 F.pmod(t, F.lit(minute)).alias("second"), (t - F.pmod(t, F.lit(minute))).alias("minute")))

    minutes = r.groupBy(*same, "minute").agg(F.min("offset").alias("low"), F.max("offset").alias("high"))
    repeated = minutes.groupBy(*same).agg(F.min("low").alias("first"), F.max("high").alias("last")).where("first < last")
    reach = F.sequence(F.col("minute") - (band - minute), F.col("minute") + (band - minute), F.lit(minute))
    inside = (minutes.join(repeated, same, "left_semi").select(*same, F.explode(reach).alias("minute"), "low")
              .groupBy(*same, "minute").agg(F.min("low").alias("inside")))

    # Each record stands in its own minute and asks in the two edge minutes of its band.
    cells = F.array(*[F.struct(F.lit(side).alias("side"), F.lit(asks).alias("asks"),
                               (F.col("minute") + asks * side * band).alias("cell"), (side * F.col("second")).alias("at"))
                      for side in (-1, 1) for asks in (0, 1)])
    placed = r.join(inside, [*same, "minute"]).select(*same, "offset", "inside", F.inline(cells))
    near = Window.partitionBy(*same, "side", "cell").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    edge = F.min(F.when(F.col("asks") == 0, F.col("offset"))).over(near)
    return (placed.select("partition", "offset", "asks", F.least("inside", edge).alias("original_offset"))
            .where("asks = 1 and original_offset < offset")
            .groupBy("partition", "offset").agg(F.min("original_offset").alias("original_offset")))


RESENT_RECORDS_SQL = """
WITH r AS (SELECT * FROM inbound_messages WHERE value IS NOT NULL AND octet_length(value) > 0)
SELECT a.partition, a."offset", min(b."offset") AS original_offset
FROM r a JOIN r b ON a.partition = b.partition AND a.key IS NOT DISTINCT FROM b.key
  AND a.value = b.value AND b."offset" < a."offset"
  AND abs(epoch_us(a.timestamp) - epoch_us(b.timestamp)) <= 600000000
GROUP BY a.partition, a."offset"
"""


def results_log_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per output partition, how many processed input records have no acknowledged result yet."""
    sends = load(spark, data_dir, "result_sends")
    inputs = sends.groupBy("output_partition", "input_partition", "input_offset").agg(
        F.max(F.col("output_offset").isNotNull()).alias("published"), F.min("sent_at").alias("first_sent_at"))
    progress = inputs.groupBy("output_partition").agg(
        F.count(F.lit(1)).alias("processed_inputs"), F.count_if("published").alias("published_inputs"),
        F.count_if(~F.col("published")).alias("lag"),
        F.min(F.when(~F.col("published"), F.col("first_sent_at"))).alias("oldest_waiting_at"))
    stored = (sends.select("output_partition", "output_offset").distinct().groupBy("output_partition")
              .agg(F.count("output_offset").alias("published_records"), F.max("output_offset").alias("last_output_offset")))
    return progress.join(stored, "output_partition").select(
        "output_partition", "processed_inputs", "published_inputs", "lag", "published_records",
        "last_output_offset", "oldest_waiting_at")


RESULTS_LOG_LAG_SQL = """
WITH i AS (
  SELECT output_partition, input_partition, input_offset, bool_or(output_offset IS NOT NULL) AS done,
         min(sent_at) AS first_sent
  FROM result_sends GROUP BY ALL),
o AS (SELECT output_partition, count(DISTINCT output_offset) AS records, max(output_offset) AS last
      FROM result_sends GROUP BY ALL)
SELECT output_partition, count(*) AS processed_inputs, count(*) FILTER (WHERE done) AS published_inputs,
       count(*) FILTER (WHERE NOT done) AS lag, any_value(records) AS published_records,
       any_value(last) AS last_output_offset, min(first_sent) FILTER (WHERE NOT done) AS oldest_waiting_at
FROM i JOIN o USING (output_partition) GROUP BY output_partition
"""


def results_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input records with fewer or more published results than delivered copies, and why."""
    sends = load(spark, data_dir, "result_sends")
    place = [F.col("input_partition").alias("partition"), F.col("input_offset").alias("offset")]
    published = (sends.where("output_offset is not null").select(*place, "output_partition", "output_offset").distinct()
                 .groupBy("partition", "offset").agg(F.count(F.lit(1)).alias("published")))
    reached = sends.select(*place).groupBy("partition").agg(F.max("offset").alias("reached"))
    expected = _records(spark, data_dir).groupBy("partition", "offset").agg(F.count(F.lit(1)).alias("expected"))
    state = (F.when(F.col("published") > F.col("expected"), "repeated")
             .when(F.coalesce(F.col("offset") <= F.col("reached"), F.lit(False)), "missing").otherwise("unread"))
    return (expected.join(published, ["partition", "offset"], "left").join(reached, "partition", "left")
            .withColumn("published", F.coalesce("published", F.lit(0))).where("published <> expected")
            .select("partition", "offset", "expected", "published", state.alias("state")))


RESULTS_RECONCILE_SQL = """
WITH e AS (SELECT partition, "offset", count(*) AS expected FROM inbound_messages GROUP BY ALL),
p AS (SELECT input_partition, input_offset, count(DISTINCT (output_partition, output_offset)) AS published
      FROM result_sends WHERE output_offset IS NOT NULL GROUP BY ALL),
j AS (SELECT e.*, coalesce(p.published, 0) AS published
      FROM e LEFT JOIN p ON e.partition = p.input_partition AND e."offset" = p.input_offset)
SELECT *, CASE WHEN published > expected THEN 'repeated'
               WHEN EXISTS (SELECT 1 FROM result_sends s WHERE s.input_partition = j.partition
                            AND s.input_offset >= j."offset") THEN 'missing' ELSE 'unread' END AS state
FROM j WHERE published <> expected
"""


# ---------------------------------------------------------------------------
# Words


def top_words_batch(spark: SparkSession, data_dir: str, variant: str = "whitespace",
                    k: int = 3) -> DataFrame:
    """The streaming top-words transform applied to the whole log at once."""
    return TOP_WORDS[variant](_records_for_words(spark, data_dir), k)


def results_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace top words of every valid record in the published wire form (key, value)."""
    return to_wire(top_words_whitespace(_records_for_words(spark, data_dir)))


def tokenizer_disagreement(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Records whose top words differ between the whitespace and single-space splits."""
    v = valid_records(_records_for_words(spark, data_dir)).select(
        "partition", "offset",
        tokenize_whitespace(F.col("value_text")).alias("_ws"),
        tokenize_space(F.col("value_text")).alias("_sp"))
    v = with_top_words(v, "_ws", "_ws_top", k)
    v = with_top_words(v, "_sp", "_sp_top", k)
    v = materialize(v, {"whitespace_top_words": F.col("_ws_top"),
                        "space_top_words": F.col("_sp_top")}, keep=["partition", "offset"])
    return v.where(F.col("whitespace_top_words") != F.col("space_top_words"))


def distinct_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct words per (defaulted) key over all valid records."""
    v = valid_records(_records_for_words(spark, data_dir)).select(
        default_key(F.col("key_text"), WHITESPACE_DEFAULT_KEY).alias("key"),
        F.explode_outer(F.array_distinct(tokenize_whitespace(F.col("value_text")))).alias("word"))
    return approx_distinct_per_group(v, ["key"], "word", "distinct_words")


def heavy_hitters(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Words making up at least ``share`` of all word occurrences, with exact counts.

    Counting is a partial aggregate per word, so frequent words collapse on the
    map side; the total is one scalar.
    """
    words = record_words(_records_for_words(spark, data_dir))
    counts = words.groupBy("word").agg(F.sum("count").alias("occurrences"))
    total = counts.agg(F.sum("occurrences").alias("total"))
    return (counts.join(F.broadcast(total), F.col("occurrences") >= share * F.col("total"))
            .select("word", "occurrences"))


def trending_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each UTC day, the ``k`` words whose use grew most since the day before.

    Growth compares counts raised by one, so a new word has a finite growth. Days whose day
    before has no words are left out.
    """
    records = valid_records(_records_for_words(spark, data_dir)).select(
        utc_date(F.col("timestamp")).alias("date"), tokenize_whitespace(F.col("value_text")).alias("_tokens"))
    words = with_word_runs(records, "_tokens", "_runs").select("date", F.explode_outer("_runs").alias("r"))
    counts = (words.where(F.col("r").isNotNull()).groupBy("date", F.col("r.word").alias("word"))
              .agg(F.sum(-F.col("r.neg_count")).cast("bigint").alias("occurrences")))
    before = counts.select(F.date_add("date", 1).alias("date"), "word", F.col("occurrences").alias("previous"))
    grown = counts.join(before.select("date").distinct(), "date", "left_semi").join(before, ["date", "word"], "left")
    previous = F.coalesce("previous", F.lit(0))
    grown = grown.select("date", "word", "occurrences", previous.alias("previous_occurrences"),
                         ((F.col("occurrences") + 1) / (previous + 1)).alias("growth"))
    top = top_k_per_group(grown, ["date"], [F.desc("growth"), F.desc("occurrences"), F.asc("word")], k)
    return top.select("date", "rank", "word", "occurrences", "previous_occurrences", "growth")


# Valid records with their defaulted key and whitespace-split words, in DuckDB
# SQL over a view ``inbound_messages`` (shared by the word reports' SQL).
VALID_RECORD_WORDS_SQL = """
WITH r AS (
  SELECT row_number() OVER () AS rid, timestamp, value,
         coalesce(nullif(TRY(decode(key)), ''), 'unknown') AS k,
         list_filter(regexp_split_to_array(coalesce(TRY(decode(value)), ''), '%WS%+'),
                     lambda x: x <> '') AS words
  FROM inbound_messages
  WHERE (key IS NULL OR TRY(decode(key)) IS NOT NULL)
    AND (value IS NULL OR TRY(decode(value)) IS NOT NULL))
""".replace("%WS%", WS_CLASS_RE2)


TRENDING_WORDS_SQL = VALID_RECORD_WORDS_SQL + """
, w AS (SELECT CAST(timestamp AS DATE) AS date, unnest(words) AS word FROM r),
c AS (SELECT date, word, count(*) AS occurrences FROM w GROUP BY ALL),
g AS (
  SELECT c.date, c.word, c.occurrences, coalesce(b.occurrences, 0) AS previous_occurrences,
         (c.occurrences + 1) / (coalesce(b.occurrences, 0) + 1) AS growth
  FROM c LEFT JOIN c b ON b.date = c.date - 1 AND b.word = c.word
  WHERE c.date - 1 IN (SELECT date FROM c))
SELECT date, CAST(row_number() OVER k AS INTEGER) AS rank, word, occurrences, previous_occurrences, growth
FROM g WINDOW k AS (PARTITION BY date ORDER BY growth DESC, occurrences DESC, word)
QUALIFY row_number() OVER k <= 10
"""


HEAVY_HITTERS_SQL = VALID_RECORD_WORDS_SQL + """
, w AS (SELECT unnest(words) AS word FROM r),
c AS (SELECT word, count(*) AS occurrences FROM w GROUP BY word)
SELECT word, occurrences FROM c
WHERE occurrences >= 0.01 * (SELECT sum(occurrences) FROM c)
"""


# ---------------------------------------------------------------------------
# Log round trips


def decode_results(records: DataFrame) -> DataFrame:
    """Result log records -> (key, top_words, partition, offset); an empty key reads as null."""
    return records.select(
        F.nullif(F.col("key").cast("string"), F.lit("")).alias("key"),
        top_words_from_json(F.col("value").cast("string"),
                            F.concat_ws(":", F.col("partition").cast("string"),
                                        F.col("offset").cast("string"))).alias("top_words"),
        "partition", "offset")


def publish_messages(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Publish every (key, value) of the log to a new log, then read that log back."""
    out = mlog.MessageLog(topic="published", path=target or scratch_path(spark, "publish"))
    mlog.publish(_records(spark, data_dir).select("key", "value"), out)
    return mlog.read(spark, out).select("key", "value", "partition", "offset")


def replay_results(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the JSON results as a log, then replay it from the earliest record, typed."""
    out = mlog.MessageLog(topic=RESULTS_TOPIC, path=target or scratch_path(spark, "results-log"))
    mlog.publish(results_json(spark, data_dir), out)
    return decode_results(mlog.read(spark, out))


DEDUP_REDELIVERED_SQL = """
SELECT DISTINCT topic, partition, "offset", timestamp, key, value FROM inbound_messages
"""
