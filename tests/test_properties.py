"""Property checks on generated text, and plan shape checks."""

from __future__ import annotations

import json
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions.wire import top_words_from_json, top_words_to_json
from tessera.functions.words import tokenize_space, tokenize_whitespace, with_top_words
from tessera.operators.messages import top_words_whitespace
from tessera.plans import sales, weather

from .conftest import data_dir

# Small alphabets make repeated words, ties and odd separators likely.
_WORD_CHARS = st.sampled_from(list("abAB,é東😀\"\\") + ["\x01", "\x7f"])
_SEPARATORS = st.sampled_from([" ", "  ", "\t", "\n", " ", "　", " ", "\x1c", "\r\n"])
_TEXT = st.lists(st.tuples(st.text(_WORD_CHARS, max_size=3), _SEPARATORS), max_size=25).map(
    lambda parts: "".join(w + s for w, s in parts))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), _TEXT), min_size=1, max_size=60))
def test_top_words_equal_counter_most_common(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    df = df.select("i", tokenize_whitespace(F.col("t")).alias("ws"),
                   tokenize_space(F.col("t")).alias("sp"))
    df = with_top_words(with_top_words(df, "ws", "ws_top"), "sp", "sp_top")
    rows = {r.i: r for r in df.collect()}
    for i, t in enumerate(texts):
        ws = Counter(t.split() if t else []).most_common(3)
        sp = Counter(t.split(" ") if t else []).most_common(3)
        assert [(p.word, p["count"]) for p in rows[i].ws_top] == ws
        assert [(p.word, p["count"]) for p in rows[i].sp_top] == sp


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(st.tuples(st.text(max_size=6), st.integers(0, 10**12)), max_size=4),
                min_size=1, max_size=40))
def test_json_wire_round_trip(spark, lists):
    # Surrogate code points cannot be stored in Spark strings; drop them.
    lists = [[(w, c) for w, c in pairs if not any(0xD800 <= ord(ch) <= 0xDFFF for ch in w)]
             for pairs in lists]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(lists)],
                               "i int, t array<struct<word:string,count:bigint>>")
    out = df.select("i", top_words_to_json(F.col("t")).alias("j"))
    out = out.select("i", "j", top_words_from_json(F.col("j")).alias("back"))
    for r in out.collect():
        assert r.j == json.dumps([[w, c] for w, c in lists[r.i]])
        assert [(p.word, p["count"]) for p in r.back] == lists[r.i]


def test_results_do_not_depend_on_partitioning(spark):
    from tessera.sources.tables import load
    records = load(spark, data_dir("odd"), "inbound_messages")

    def result(df):
        return Counter((r.key, tuple((p.word, p["count"]) for p in r.top_words))
                       for r in top_words_whitespace(df).collect())

    assert result(records.coalesce(1)) == result(records.repartition(7))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_and_no_shuffle_in_message_transform(spark):
    from tessera.sources.tables import load
    records = load(spark, data_dir("odd"), "inbound_messages")
    plan = _plan(top_words_whitespace(records))
    assert "Exchange" not in plan
    for df in (top_words_whitespace(records), weather.max_temp_per_year(spark, data_dir("odd")),
               sales.best_worst_seller(spark, data_dir("odd"))):
        p = _plan(df)
        assert "EvalPython" not in p and "PythonUDF" not in p


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(sales.avg_order_revenue(spark, data_dir("odd")))
    assert "bill_raw_text" not in plan and "product_name" not in plan
    assert "PartialAggregate" in plan or "partial_sum" in plan


def test_spread_only_when_splits_are_fewer_than_cores(spark):
    from tessera.operators.fence import spread
    cores = spark.sparkContext.defaultParallelism
    wide = spark.range(1000).repartition(cores * 2)
    assert spread(wide) is wide
    narrow = spark.range(1000).coalesce(1)
    spread_out = spread(narrow)
    assert spread_out.rdd.getNumPartitions() == cores
    assert sorted(r.id for r in spread_out.collect()) == list(range(1000))
