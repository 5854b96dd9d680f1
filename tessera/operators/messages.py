"""Transforms over keyed message records ``(topic, partition, offset, timestamp, key, value)``.

They are plain DataFrame -> DataFrame functions, so the same code runs on a
batch read of a log and on each micro-batch of a stream. The per-record top
words are computed inside the row (no shuffle, no state).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.wire import top_words_to_json
from ..functions.words import (TOKENIZERS, WORD_COUNT_TYPE, default_key, tokenize_whitespace,
                               with_top_words, with_word_runs)

WHITESPACE_DEFAULT_KEY = "unknown"
SPACE_DEFAULT_KEY = "unknown_key"
ERROR_KEY = "error"


def decode_records(records: DataFrame) -> DataFrame:
    """Add ``key_ok``/``value_ok`` (null or valid UTF-8) and ``key_text``/``value_text``."""
    k, v = F.col("key"), F.col("value")
    return records.select(
        "*",
        (k.isNull() | F.is_valid_utf8(k)).alias("key_ok"),
        (v.isNull() | F.is_valid_utf8(v)).alias("value_ok"),
        F.when(F.is_valid_utf8(k), k.cast("string")).alias("key_text"),
        F.when(F.is_valid_utf8(v), v.cast("string")).alias("value_text"))


def valid_records(records: DataFrame) -> DataFrame:
    """Decoded records whose key and value are both null or valid UTF-8."""
    return decode_records(records).where(F.col("key_ok") & F.col("value_ok"))


def invalid_records(records: DataFrame) -> DataFrame:
    """Records whose key or value is non-null and not valid UTF-8, flagged per side."""
    d = decode_records(records)
    return d.where(~(F.col("key_ok") & F.col("value_ok"))).select(
        "partition", "offset", "timestamp", (~F.col("key_ok")).alias("bad_key"),
        (~F.col("value_ok")).alias("bad_value"), "key", "value")


def top_words_whitespace(records: DataFrame, k: int = 3, keep: tuple[str, ...] = ()) -> DataFrame:
    """(key, top_words) per valid record, words split on runs of whitespace.

    Records with invalid UTF-8 give no row; a null or empty key becomes 'unknown'.
    """
    d = valid_records(records).select(
        *keep, default_key(F.col("key_text"), WHITESPACE_DEFAULT_KEY).alias("key"),
        tokenize_whitespace(F.col("value_text")).alias("_tokens"))
    return with_top_words(d, "_tokens", "top_words", k).drop("_tokens")


def top_words_space(records: DataFrame, k: int = 3, keep: tuple[str, ...] = ()) -> DataFrame:
    """(key, top_words) per record, words split on single spaces (empty words count).

    A record with invalid UTF-8 in key or value becomes ('error', []); a null or
    empty key becomes 'unknown_key'.
    """
    d = decode_records(records)
    ok = F.col("key_ok") & F.col("value_ok")
    d = d.select(*keep, ok.alias("_ok"),
                 default_key(F.col("key_text"), SPACE_DEFAULT_KEY).alias("_key"),
                 F.when(ok, TOKENIZERS["space"](F.col("value_text")))
                 .otherwise(F.array().cast("array<string>")).alias("_tokens"))
    d = with_top_words(d, "_tokens", "_top", k)
    return d.select(*keep, F.when(F.col("_ok"), F.col("_key")).otherwise(F.lit(ERROR_KEY))
                    .alias("key"),
                    F.when(F.col("_ok"), F.col("_top")).otherwise(
                        F.array().cast(WORD_COUNT_TYPE)).alias("top_words"))


TOP_WORDS = {"whitespace": top_words_whitespace, "space": top_words_space}


def to_wire(results: DataFrame) -> DataFrame:
    """(key, top_words) -> (key, value) with the JSON wire text as value."""
    return results.select("key", top_words_to_json(F.col("top_words")).alias("value"))


def record_words(records: DataFrame, default: str = WHITESPACE_DEFAULT_KEY) -> DataFrame:
    """One row per distinct word of each valid record: (key, word, count).

    Keys are defaulted as in the whitespace variant; words split on whitespace.
    """
    d = valid_records(records).select(
        default_key(F.col("key_text"), default).alias("key"),
        tokenize_whitespace(F.col("value_text")).alias("_tokens"))
    d = with_word_runs(d, "_tokens", "_runs")
    # explode_outer: an inner explode makes the optimizer add a size filter that
    # would evaluate the runs a second time.
    return (d.select("key", F.explode_outer("_runs").alias("r")).where(F.col("r").isNotNull())
            .select("key", F.col("r.word").alias("word"),
                    (-F.col("r.neg_count")).alias("count")))
