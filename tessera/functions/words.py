"""Word tokenizing and per-message word counting as array expressions.

The per-message top-k never leaves the row: tokens are tagged with their
position, sorted, cut into runs of equal words (run length = count, first
element = first appearance), and the runs are sorted by (count desc, first
appearance). That is O(n log n) per message, needs no shuffle and no state, and
works unchanged in batch and streaming plans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import WS_RUN

WORD_COUNT_TYPE = "array<struct<word:string,count:bigint>>"


def tokenize_whitespace(text: Column) -> Column:
    """Split on runs of whitespace; no empty words; null or empty text gives []."""
    return F.coalesce(F.array_remove(F.split(text, WS_RUN, -1), ""),
                      F.array().cast("array<string>"))


def tokenize_space(text: Column) -> Column:
    """Split on every single U+0020 space, keeping empty words; null or '' gives []."""
    return (F.when(text.isNull() | (text == F.lit("")), F.array().cast("array<string>"))
            .otherwise(F.split(text, " ", -1)))


TOKENIZERS = {"whitespace": tokenize_whitespace, "space": tokenize_space}


def default_key(key_text: Column, default: str) -> Column:
    """Replace a null or empty key with ``default``."""
    return F.coalesce(F.nullif(key_text, F.lit("")), F.lit(default))


_STARTS_TYPE = "array<struct<w:string,p:int,i:int,b:boolean>>"
_RUNS_TYPE = "array<struct<neg_count:bigint,first:int,word:string>>"


def with_word_runs(df: DataFrame, tokens: str, out: str) -> DataFrame:
    """Add ``out``: array<struct<neg_count, first, word>> with one entry per distinct token.

    ``neg_count`` is minus the number of occurrences and ``first`` the 0-based
    position of the first occurrence, so sorting the array ascending orders words
    by count descending, then first appearance.

    Every lambda reads only its own element: neighbours are lined up by shifting
    whole arrays (``slice``/``concat``) and pairing them with ``zip_with``. So
    even where the optimizer inlines an intermediate array into a later
    expression, the work per message stays O(n log n).
    """
    sorted_col, starts_col = f"_{out}_sorted", f"_{out}_starts"
    df = df.withColumn(sorted_col, F.array_sort(F.transform(
        F.col(tokens), lambda w, i: F.struct(w.alias("w"), i.alias("p")))))
    s = F.col(sorted_col)
    n = F.size(s)
    indexed = F.transform(s, lambda x, i: F.struct(x["w"].alias("w"), x["p"].alias("p"),
                                                   i.alias("i")))
    previous = F.concat(F.array(F.lit(None).cast("string")),
                        F.slice(F.transform(s, lambda x: x["w"]), 1, F.greatest(n - 1, F.lit(0))))
    starts = F.filter(F.zip_with(indexed, previous, lambda x, pw: F.struct(
        x["w"].alias("w"), x["p"].alias("p"), x["i"].alias("i"),
        (pw.isNull() | (x["w"] != pw)).alias("b"))), lambda e: e["b"])
    df = df.withColumn(starts_col, F.when(n > 0, starts).otherwise(
        F.array().cast(_STARTS_TYPE)))
    st = F.col(starts_col)
    m = F.size(st)
    following = F.concat(F.transform(F.slice(st, 2, F.greatest(m - 1, F.lit(0))),
                                     lambda e: e["i"]), F.array(n))
    runs = F.zip_with(st, following, lambda e, nxt: F.struct(
        (e["i"] - nxt).cast("bigint").alias("neg_count"), e["p"].alias("first"),
        e["w"].alias("word")))
    df = df.withColumn(out, F.when(m > 0, runs).otherwise(F.array().cast(_RUNS_TYPE)))
    return df.drop(sorted_col, starts_col)


def runs_to_top_words(runs: Column, k: int) -> Column:
    """First ``k`` runs in (count desc, first appearance) order as (word, count) pairs."""
    top = F.slice(F.array_sort(runs), 1, k)
    return F.transform(top, lambda r: F.struct(
        r["word"].alias("word"), (-r["neg_count"]).cast("bigint").alias("count")))


def with_top_words(df: DataFrame, tokens: str, out: str, k: int = 3) -> DataFrame:
    """Add ``out``: the ``k`` most frequent tokens of each row, ties by first appearance."""
    runs = f"_{out}_runs"
    df = with_word_runs(df, tokens, runs)
    return df.withColumn(out, runs_to_top_words(F.col(runs), k)).drop(runs)
