"""Message jobs against brute-force Python definitions and DuckDB SQL."""

from __future__ import annotations

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tessera.plans import messages as M

from .conftest import assert_same_rows, data_dir, duck_for, rows_of_duck, rows_of_spark

WS_DEFAULT, SP_DEFAULT = "unknown", "unknown_key"


def _decode(b):
    if b is None:
        return True, None
    try:
        return True, bytes(b).decode("utf-8")
    except UnicodeDecodeError:
        return False, None


def _top(text, variant, k=3):
    if not text:
        return []
    words = text.split() if variant == "whitespace" else text.split(" ")
    return [(w, c) for w, c in Counter(words).most_common(k)]


def _records(which):
    return pq.read_table(f"{data_dir(which)}/inbound_messages.parquet").to_pylist()


def _expected_top_words(which, variant):
    out = []
    for r in _records(which):
        kok, key = _decode(r["key"])
        vok, val = _decode(r["value"])
        if not (kok and vok):
            if variant == "space":
                out.append((r["partition"], r["offset"], "error", []))
            continue
        default = WS_DEFAULT if variant == "whitespace" else SP_DEFAULT
        out.append((r["partition"], r["offset"], key or default, _top(val, variant)))
    return out


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
@pytest.mark.parametrize("variant", ["whitespace", "space"])
def test_top_words_match_counter(spark, which, variant):
    df = M.top_words_batch(spark, data_dir(which), variant)
    got = Counter((r.key, tuple((p.word, p["count"]) for p in r.top_words)) for r in df.collect())
    want = Counter((k, tuple(t)) for _, _, k, t in _expected_top_words(which, variant))
    assert got == want


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_results_json_matches_json_dumps(spark, which):
    got = Counter((r.key, r.value) for r in M.results_json(spark, data_dir(which)).collect())
    want = Counter((k, json.dumps([[w, c] for w, c in t]))
                   for _, _, k, t in _expected_top_words(which, "whitespace"))
    assert got == want


def test_json_escapes(spark):
    from pyspark.sql import functions as F
    from tessera.functions.wire import top_words_from_json, top_words_to_json
    # Made-up words covering quotes, controls, non-ASCII and astral characters.
    words = ['plain', 'q"uote', "back\\slash", "tab\tnl\ncr\r", "\x01\x1f\x7f", "café",
             "東京", "emoji😀", "\b\f", "", "ends\n"]
    df = spark.createDataFrame([([(w, i + 1) for i, w in enumerate(words)],)],
                               "t array<struct<word:string,count:bigint>>")
    row = df.select(top_words_to_json(F.col("t")).alias("j")).first()
    assert row.j == json.dumps([[w, i + 1] for i, w in enumerate(words)])
    back = df.select(top_words_from_json(top_words_to_json(F.col("t"))).alias("b")).first().b
    assert [(p.word, p["count"]) for p in back] == [(w, i + 1) for i, w in enumerate(words)]


@pytest.mark.parametrize("bad", ['[["a", 2.5]]', '[[1, 2]]', '{"a": 1}', '[["a"]]', 'not json'])
def test_json_decoder_rejects_malformed(spark, bad):
    from pyspark.sql import functions as F
    from tessera.functions.wire import top_words_from_json
    df = spark.createDataFrame([(bad,)], "v string")
    with pytest.raises(Exception):
        df.select(top_words_from_json(F.col("v"))).collect()


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_invalid_utf8_and_key_summary(spark, which):
    recs = _records(which)
    bad = Counter()
    summary = {}
    for r in recs:
        kok, key = _decode(r["key"])
        vok, val = _decode(r["value"])
        if not (kok and vok):
            bad[(r["partition"], r["offset"], not kok, not vok)] += 1
        g = None if r["key"] is None else ("invalid" if not kok else key)
        s = summary.setdefault(g, [0, 0, 0, 0, 0])
        s[0] += 1
        s[1] += r["value"] is None
        s[2] += r["value"] is not None and len(r["value"]) == 0
        s[3] += bool(r["value"]) and vok and val.split() == [] and len(val) > 0
        s[4] += not vok
    got = Counter((r.partition, r.offset, r.bad_key, r.bad_value)
                  for r in M.invalid_utf8(spark, data_dir(which)).collect())
    assert got == bad
    got_s = {r.key: [r.records, r.null_values, r.empty_values, r.blank_values, r.invalid_values]
             for r in M.key_summary(spark, data_dir(which)).collect()}
    assert got_s == summary


SQL_CASES = [
    (M.partition_progress, M.PARTITION_PROGRESS_SQL),
    (M.preview_first, M.PREVIEW_FIRST_SQL),
    (M.late_records, M.LATE_RECORDS_SQL),
    (M.resent_records, M.RESENT_RECORDS_SQL),
    (M.invalid_utf8, M.INVALID_UTF8_SQL),
    (M.key_summary, M.KEY_SUMMARY_SQL),
]


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
@pytest.mark.parametrize("fn,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, which, fn, sql):
    d = data_dir(which)
    assert_same_rows(rows_of_spark(fn(spark, d)), rows_of_duck(duck_for(d), sql))


def test_late_records_small_buckets(spark):
    d = data_dir("odd")
    got = rows_of_spark(M.late_records(spark, d, bucket_width=7))
    assert_same_rows(got, rows_of_duck(duck_for(d), M.LATE_RECORDS_SQL))


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_tokenizer_disagreement(spark, which):
    ws = {(p, o): t for p, o, _, t in _expected_top_words(which, "whitespace")}
    sp = {(p, o): t for p, o, k, t in _expected_top_words(which, "space") if k != "error"}
    want = Counter((p, o) for r in _records(which)
                   for (p, o) in [(r["partition"], r["offset"])]
                   if (p, o) in ws and ws[(p, o)] != sp[(p, o)])
    got = Counter((r.partition, r.offset)
                  for r in M.tokenizer_disagreement(spark, data_dir(which)).collect())
    assert got == want


def test_word_statistics(spark):
    which = "sf0.01"
    words = Counter()
    per_key = {}
    for r in _records(which):
        kok, key = _decode(r["key"])
        vok, val = _decode(r["value"])
        if not (kok and vok):
            continue
        ws = val.split() if val else []
        words.update(ws)
        per_key.setdefault(key or WS_DEFAULT, set()).update(ws)
    n = sum(words.values())
    got = {r.word: r.occurrences for r in M.heavy_hitters(spark, data_dir(which)).collect()}
    assert got == {w: c for w, c in words.items() if c >= 0.01 * n}
    approx = {r.key: r.distinct_words
              for r in M.distinct_words_approx(spark, data_dir(which)).collect()}
    assert set(approx) == set(per_key)
    for k, s in per_key.items():
        assert (approx[k] == 0) if not s else abs(approx[k] - len(s)) <= 0.05 * len(s)


def test_publish_round_trip(spark, tmp_dir):
    d = data_dir("odd")
    out = M.publish_messages(spark, d, target=f"{tmp_dir}/log").collect()
    want = Counter((r["key"], r["value"]) for r in _records("odd"))
    got = Counter((None if r.key is None else bytes(r.key),
                   None if r.value is None else bytes(r.value)) for r in out)
    assert got == want
    parts = {}
    for r in out:
        if r.key is not None:
            parts.setdefault(bytes(r.key), set()).add(r.partition)
    assert all(len(p) == 1 for p in parts.values())
    by_part = {}
    for r in out:
        by_part.setdefault(r.partition, []).append(r.offset)
    for offs in by_part.values():
        assert len(set(offs)) == len(offs)


def test_replay_equals_top_words(spark, tmp_dir):
    d = data_dir("odd")
    got = Counter((r.key, tuple((p.word, p["count"]) for p in r.top_words))
                  for r in M.replay_results(spark, d, target=f"{tmp_dir}/res").collect())
    want = Counter((k, tuple(t)) for _, _, k, t in _expected_top_words("odd", "whitespace"))
    assert got == want


def test_resent_records_across_time_buckets(spark, tmp_dir):
    import datetime as dt
    import random
    rng = random.Random(7)
    base = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    rows = []
    # Made-up records: a few keys and values repeated many times, stamped at
    # random seconds over three hours, with offsets unrelated to time order, and
    # some positions delivered twice.
    offsets = list(range(400))
    rng.shuffle(offsets)
    for off in offsets:
        key = rng.choice([b"k1", b"k2", None])
        value = rng.choice([b"same", b"other", b""])
        ts = base + dt.timedelta(seconds=rng.randrange(0, 3 * 3600))
        rows.append(("input-event", off % 2, off, ts, key, value))
    # One message resent thousands of times within a few minutes.
    rows += [("input-event", 2, off, base + dt.timedelta(milliseconds=rng.randrange(0, 900_000)), b"k", b"hot")
             for off in range(2000)]
    rows += rows[:20]
    spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, "
                          "key binary, value binary").write.parquet(
        f"{tmp_dir}/inbound_messages.parquet")
    got = {(r.partition, r.offset): r.original_offset
           for r in M.resent_records(spark, tmp_dir).collect()}
    want = {}
    for (_, p, o, ts, k, v) in rows:
        if not v:
            continue
        cands = [o2 for (_, p2, o2, ts2, k2, v2) in rows
                 if p2 == p and k2 == k and v2 == v and o2 < o
                 and abs((ts2 - ts).total_seconds()) <= 600]
        if cands:
            want[(p, o)] = min(cands)
    assert got == want


def test_publishes_never_share_an_offset(spark, tmp_dir):
    from tessera.sources import log as mlog
    # Made-up keyed messages, including null and empty keys and values.
    rows = [(b"a", b"1"), (b"b", b"2"), (None, b"3"), (b"", None), (b"a", b"")] * 7
    df = spark.createDataFrame(rows, "key binary, value binary").repartition(3)
    for spelling in ("log", "log/", "log"):
        mlog.publish(df, mlog.MessageLog(topic="t", path=f"{tmp_dir}/{spelling}", partitions=2))
    back = mlog.read(spark, mlog.MessageLog(topic="t", path=f"{tmp_dir}/log")).collect()
    assert len(back) == len({(r.partition, r.offset) for r in back}) == 3 * len(rows)
    places = {}
    for r in back:
        if r.key is not None:
            places.setdefault(bytes(r.key), set()).add(r.partition)
    assert all(len(found) == 1 for found in places.values())
    assert Counter((None if r.key is None else bytes(r.key),
                    None if r.value is None else bytes(r.value)) for r in back) == \
        Counter(rows * 3)


def test_heavy_hitters_match_sql(spark):
    for which in ("odd", "sf0.01"):
        d = data_dir(which)
        assert_same_rows(rows_of_spark(M.heavy_hitters(spark, d)),
                         rows_of_duck(duck_for(d), M.HEAVY_HITTERS_SQL))


def test_trending_words_use_utc_days_in_any_session(spark):
    want = sorted(map(tuple, M.trending_words(spark, data_dir("odd")).collect()))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert sorted(map(tuple, M.trending_words(spark, data_dir("odd")).collect())) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
