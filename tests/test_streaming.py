"""Streaming jobs: results equal the batch definitions across batches and restarts."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.plans import messages as M
from tessera.plans import sales as S
from tessera.plans import weather as W
from tessera.sources import log as mlog
from tessera.sources.tables import load, table_path
from tessera.streaming import jobs, reports
from tessera.streaming.sinks import run_until_done

from .conftest import data_dir


def _land_in_shares(spark, df, folder, shares, order_col):
    """Write ``df`` as ``shares`` separate landed files, split on ``order_col``."""
    bounded = df.withColumn("_share", F.ntile(shares).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, shares + 1):
        p = f"{folder}/share-{i}"
        bounded.where(F.col("_share") == i).drop("_share").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _copy_files(spark, src_paths, inbox):
    for p in src_paths:
        spark.read.parquet(p).coalesce(1).write.mode("append").parquet(inbox)


def test_top_words_stream_equals_batch(spark):
    d = data_dir("odd")
    for variant in ("whitespace", "space"):
        got = Counter((r.key, tuple((p.word, p["count"]) for p in r.top_words))
                      for r in reports.top_words_stream_once(spark, d, variant).collect())
        want = Counter((r.key, tuple((p.word, p["count"]) for p in r.top_words))
                       for r in M.top_words_batch(spark, d, variant).collect())
        assert got == want


def test_top_words_resume_without_loss_or_repeat(spark, tmp_dir):
    d = data_dir("odd")
    records = load(spark, d, "inbound_messages")
    shares = _land_in_shares(spark, records, f"{tmp_dir}/stage", 3, "offset")
    inbox = f"{tmp_dir}/inbox"
    out = mlog.MessageLog(topic="output-event", path=f"{tmp_dir}/log")
    ckpt = f"{tmp_dir}/ckpt"
    _copy_files(spark, shares[:2], inbox)
    q = jobs.start_top_words(spark, inbox, out, ckpt, preview_rows=None,
                             trigger="available_now", max_per_trigger=1)
    run_until_done(q)
    _copy_files(spark, shares[2:], inbox)
    run_until_done(jobs.start_top_words(spark, inbox, out, ckpt, preview_rows=None,
                                        trigger="available_now", max_per_trigger=1))
    got = Counter((r.key, tuple((p.word, p["count"]) for p in r.top_words))
                  for r in M.decode_results(mlog.read(spark, out)).collect())
    want = Counter((r.key, tuple((p.word, p["count"]) for p in r.top_words))
                   for r in M.top_words_batch(spark, d, "whitespace").collect())
    assert got == want


def test_weather_stream_restart_equals_batch(spark, tmp_dir):
    d = data_dir("odd")
    lines = load(spark, d, "weather_lines")
    shares = _land_in_shares(spark, lines, f"{tmp_dir}/stage", 4, "line_id")
    inbox, result, ckpt = f"{tmp_dir}/inbox", f"{tmp_dir}/result", f"{tmp_dir}/ckpt"
    _copy_files(spark, shares[:2], inbox)
    run_until_done(jobs.start_weather_max(spark, inbox, result, ckpt, trigger="available_now",
                                          max_files_per_trigger=1))
    _copy_files(spark, shares[2:], inbox)
    run_until_done(jobs.start_weather_max(spark, inbox, result, ckpt, trigger="available_now",
                                          max_files_per_trigger=1))
    got = {r.year: r.max_temperature for r in jobs.read_weather_max(spark, result).collect()}
    want = {r.year: r.max_temperature for r in W.max_temp_per_year(spark, d).collect()}
    assert set(got) == set(want)
    assert all(got[y] == v or (math.isnan(got[y]) and math.isnan(v)) for y, v in want.items())


def test_weather_stream_from_text_files(spark, tmp_dir):
    d = data_dir("odd")
    W.ingest_lines(spark, d, target=f"{tmp_dir}/landed")
    run_until_done(jobs.start_weather_max(spark, f"{tmp_dir}/landed",
                                          f"{tmp_dir}/r", f"{tmp_dir}/c", fmt="text",
                                          trigger="available_now"))
    got = {r.year: r.max_temperature for r in jobs.read_weather_max(spark, f"{tmp_dir}/r").collect()}
    want = {r.year: r.max_temperature for r in W.max_temp_per_year(spark, d).collect()}
    assert set(got) == set(want)


def test_sales_stream_restart_equals_batch(spark, tmp_dir):
    d = data_dir("odd")
    sales = load(spark, d, "product_sales")
    shares = _land_in_shares(spark, sales, f"{tmp_dir}/stage", 3, "order_id")
    inbox, result, ckpt = f"{tmp_dir}/inbox", f"{tmp_dir}/result", f"{tmp_dir}/ckpt"
    _copy_files(spark, shares[:1], inbox)
    run_until_done(jobs.start_sales_daily_distinct(spark, inbox, result, ckpt,
                                                   trigger="available_now"))
    _copy_files(spark, shares[1:], inbox)
    run_until_done(jobs.start_sales_daily_distinct(spark, inbox, result, ckpt,
                                                   trigger="available_now",
                                                   max_files_per_trigger=1))
    got = dict(tuple(r) for r in jobs.read_sales_daily_distinct(spark, result).collect())
    want = dict(tuple(r) for r in S.daily_distinct_products(spark, d).collect())
    assert got == want


def _decoded_records(which):
    out = []
    for r in pq.read_table(f"{data_dir(which)}/inbound_messages.parquet").to_pylist():
        try:
            key = None if r["key"] is None else bytes(r["key"]).decode("utf-8")
            val = None if r["value"] is None else bytes(r["value"]).decode("utf-8")
        except UnicodeDecodeError:
            continue
        out.append((r, key or "unknown", val))
    return out


def test_word_count_streams_match_brute_force(spark):
    d = data_dir("odd")
    occ, msgs, per_key, key_msgs, hourly = Counter(), Counter(), {}, Counter(), {}
    for r, key, val in _decoded_records("odd"):
        words = val.split() if val else []
        occ.update(words)
        msgs.update(set(words))
        per_key.setdefault(key, Counter()).update(words)
        key_msgs[key] += 1
        ts = r["timestamp"].replace(tzinfo=None)
        h = ts.replace(minute=0, second=0, microsecond=0)
        e = hourly.setdefault((key, h), [0, 0, 0])
        e[0] += 1
        e[1] += len(words)
        e[2] += len(r["value"]) if r["value"] is not None else 0
    got = {r.word: (r.occurrences, r.messages)
           for r in reports.messages_global_word_counts(spark, d).collect()}
    assert got == {w: (c, msgs[w]) for w, c in occ.items()}
    got_k = {r.key: (r.messages, [(p.word, p["count"]) for p in r.top_words])
             for r in reports.messages_top_words_per_key(spark, d).collect()}
    want_k = {k: (key_msgs[k], sorted(per_key[k].items(), key=lambda x: (-x[1], x[0]))[:3])
              for k in key_msgs}
    assert got_k == want_k
    got_h = {(r.key, r.window_start): [r.messages, r.words, r.value_bytes]
             for r in reports.messages_key_volume_hourly(spark, d).collect()}
    assert got_h == hourly
    for (key, start), _ in list(got_h.items())[:1]:
        assert isinstance(start, dt.datetime)


def test_dedup_stream_keeps_one_copy_per_position(spark, tmp_dir):
    d = data_dir("odd")
    records = load(spark, d, "inbound_messages")
    shares = _land_in_shares(spark, records, f"{tmp_dir}/stage", 3, "timestamp")
    inbox, result, ckpt = f"{tmp_dir}/inbox", f"{tmp_dir}/result", f"{tmp_dir}/ckpt"
    _copy_files(spark, shares[:2], inbox)
    run_until_done(jobs.start_dedup_redelivered(spark, inbox, result, ckpt,
                                                trigger="available_now", max_per_trigger=1))
    _copy_files(spark, shares[2:], inbox)
    run_until_done(jobs.start_dedup_redelivered(spark, inbox, result, ckpt,
                                                trigger="available_now", max_per_trigger=1))
    got = jobs.read_dedup_redelivered(spark, result)
    assert got.count() == records.select("topic", "partition", "offset").distinct().count()
    assert got.count() == got.select("topic", "partition", "offset").distinct().count()
    assert got.exceptAll(records.distinct()).count() == 0


def test_file_source_rejects_latest_start(spark):
    with pytest.raises(ValueError):
        mlog.read_stream(spark, table_path(data_dir("odd"), "inbound_messages"), starting="latest")


def test_update_log_compaction_keeps_latest_values(spark, tmp_dir):
    from tessera.streaming.sinks import compact
    d = data_dir("odd")
    lines = load(spark, d, "weather_lines")
    shares = _land_in_shares(spark, lines, f"{tmp_dir}/stage", 4, "line_id")
    inbox, result, ckpt = f"{tmp_dir}/inbox", f"{tmp_dir}/result", f"{tmp_dir}/ckpt"
    _copy_files(spark, shares[:2], inbox)
    run_until_done(jobs.start_weather_max(spark, inbox, result, ckpt, trigger="available_now",
                                          max_files_per_trigger=1))
    schema = "year bigint, max_temperature double"
    assert compact(spark, result, ["year"], schema) == 1
    _copy_files(spark, shares[2:], inbox)
    run_until_done(jobs.start_weather_max(spark, inbox, result, ckpt, trigger="available_now",
                                          max_files_per_trigger=1))
    assert compact(spark, result, ["year"], schema) == 3
    run_until_done(jobs.start_weather_max(spark, inbox, result, ckpt, trigger="available_now"))
    got = {r.year: r.max_temperature for r in jobs.read_weather_max(spark, result).collect()}
    want = {r.year: r.max_temperature for r in W.max_temp_per_year(spark, d).collect()}
    assert set(got) == set(want)
    assert all(got[y] == v or (math.isnan(got[y]) and math.isnan(v)) for y, v in want.items())
    # A base being written, or left over by a compaction cut short, is passed over.
    for name in ("through=9.new-0a1b", "through=3.replaced-17"):
        spark.range(1).write.parquet(f"{result}/bases/{name}")
    assert jobs.read_weather_max(spark, result).count() == len(want)
    assert compact(spark, result, ["year"], schema) == 3
    # After the last compaction only the base is read.
    assert all("bases" in f for f in jobs.read_weather_max(spark, result).inputFiles() if "epoch=" not in f)


def test_top_words_stream_sets_aside_undecodable_records(spark, tmp_dir):
    from tessera.sources import files
    d = data_dir("odd")
    out = mlog.MessageLog(topic="output-event", path=f"{tmp_dir}/log")
    run_until_done(jobs.start_top_words(spark, table_path(d, "inbound_messages"), out,
                                        f"{tmp_dir}/ckpt", rejects=f"{tmp_dir}/rejects",
                                        preview_rows=None, trigger="available_now"))
    rejected = files.read_epochs(
        spark, f"{tmp_dir}/rejects",
        "partition int, offset bigint, timestamp timestamp, bad_key boolean, bad_value boolean, "
        "key binary, value binary").drop("epoch")
    want = M.invalid_utf8(spark, d)
    assert rejected.count() == want.count() > 0
    assert rejected.exceptAll(want).count() == 0
    published = mlog.read(spark, out).count()
    assert published + rejected.count() == load(spark, d, "inbound_messages").count()


def test_stream_reports_follow_table_folders(spark, tmp_dir):
    d = data_dir("odd")
    for t in ("weather_lines", "product_sales", "inbound_messages"):
        load(spark, d, t).repartition(3).write.parquet(f"{tmp_dir}/{t}.parquet")
    got = {r.year: r.max_temperature
           for r in reports.weather_stream_max_per_year(spark, tmp_dir).collect()}
    want = {r.year: r.max_temperature for r in W.max_temp_per_year(spark, d).collect()}
    assert set(got) == set(want)
    got_s = dict(tuple(r) for r in reports.sales_stream_daily_distinct_products(spark, tmp_dir)
                 .collect())
    assert got_s == dict(tuple(r) for r in S.daily_distinct_products(spark, d).collect())
    n = reports.messages_dedup_redelivered(spark, tmp_dir).count()
    assert n == load(spark, d, "inbound_messages").select(
        "topic", "partition", "offset").distinct().count()


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_word_streams_match_sql(spark, which):
    from .conftest import assert_same_rows, duck_for, rows_of_duck, rows_of_spark
    d = data_dir(which)
    for fn, sql in ((reports.messages_global_word_counts, reports.GLOBAL_WORD_COUNTS_SQL),
                    (reports.messages_key_volume_hourly, reports.KEY_VOLUME_HOURLY_SQL),
                    (reports.messages_key_sessions, reports.KEY_SESSIONS_SQL),
                    (reports.messages_unanswered, reports.UNANSWERED_SQL),
                    (reports.messages_silent_keys, reports.SILENT_KEYS_SQL),
                    (reports.messages_latest_per_key, reports.LATEST_PER_KEY_SQL)):
        assert_same_rows(rows_of_spark(fn(spark, d)), rows_of_duck(duck_for(d), sql))


def test_new_checkpoint_publishes_again_and_replays_replace(spark, tmp_dir):
    source = table_path(data_dir("odd"), "inbound_messages")
    out = mlog.MessageLog(topic="output-event", path=f"{tmp_dir}/log")
    counts = []
    for checkpoint in ("first", "second", "second"):
        run_until_done(jobs.start_top_words(spark, source, out, f"{tmp_dir}/{checkpoint}", preview_rows=None,
                                            trigger="available_now"))
        counts.append(mlog.read(spark, out).count())
    assert counts == [counts[0], 2 * counts[0], 2 * counts[0]] and counts[0] > 0
    rows = spark.createDataFrame([("k", "v")], "key string, value string")
    replayed = mlog.MessageLog(topic="t", path=f"{tmp_dir}/replayed")
    for _ in range(2):
        mlog.publish_epoch(rows, replayed, "run", 0)
    assert mlog.read(spark, replayed).count() == 1


def test_running_totals_refuse_another_checkpoint(spark, tmp_dir):
    source = mlog.stream_glob(table_path(data_dir("odd"), "weather_lines"))
    run_until_done(jobs.start_weather_max(spark, source, f"{tmp_dir}/r", f"{tmp_dir}/a", trigger="available_now"))
    with pytest.raises(Exception, match="another checkpoint"):
        run_until_done(jobs.start_weather_max(spark, source, f"{tmp_dir}/r", f"{tmp_dir}/b",
                                              trigger="available_now"))


def test_preview_shows_ten_results_and_stop_finishes_the_batch(spark, tmp_dir, capsys):
    from tessera.streaming.sinks import stop_gracefully
    source = table_path(data_dir("odd"), "inbound_messages")
    out = mlog.MessageLog(topic="output-event", path=f"{tmp_dir}/log")
    query = jobs.start_top_words(spark, source, out, f"{tmp_dir}/ckpt", variant="space", trigger="1 second")
    query.processAllAvailable()
    stop_gracefully(query)
    assert not query.isActive and query.exception() is None
    assert mlog.read(spark, out).count() == load(spark, data_dir("odd"), "inbound_messages").count()
    table = [line for line in capsys.readouterr().out.splitlines() if line.startswith("|")]
    assert "top_words" in table[0] and len(table) == 11


RECORD = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"


def _minute(n):
    return dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=n)


def _land(spark, folder, rows, schema=RECORD):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_unanswered_report_is_withdrawn_when_the_answer_arrives_late(spark, tmp_dir):
    inbox, sends, result, ckpt = (f"{tmp_dir}/{n}" for n in ("inbox", "sends", "result", "ckpt"))
    send = ("send_id bigint, input_partition int, input_offset bigint, output_partition int, "
            "output_offset bigint, sent_at timestamp")

    def overdue():
        run_until_done(jobs.start_answers(spark, inbox, sends, result, ckpt, trigger="available_now"))
        return {r.offset for r in jobs.read_unanswered(spark, result).collect()}

    _land(spark, inbox, [("t", 0, n, _minute(m), None, None) for n, m in ((1, 0), (2, 0), (3, 0), (4, 95), (5, 0))])
    _land(spark, sends, [(1, 0, 2, 0, 7, _minute(60)), (2, 0, 3, 0, 8, _minute(61)), (3, 0, 5, 0, None, _minute(1)),
                         (4, 0, 6, 0, 9, _minute(100))], send)
    # 2 was answered just in time, 3 too late, 5 without acknowledgement; 4 is young; 6 has not been seen yet.
    assert overdue() == {1, 3, 5}
    _land(spark, sends, [(5, 0, 1, 0, 10, _minute(30)), (6, 0, 4, 0, 11, _minute(300))], send)
    _land(spark, inbox, [("t", 0, 6, _minute(2), None, None)])
    # 1 turns out to be answered; 4 is overdue by now; 6 arrives after its late answer.
    assert overdue() == {3, 4, 5, 6}


def test_silence_is_reported_while_it_lasts_and_corrected_by_late_records(spark, tmp_dir):
    inbox, result, ckpt = (f"{tmp_dir}/{n}" for n in ("inbox", "result", "ckpt"))

    def silent():
        run_until_done(jobs.start_key_times(spark, inbox, result, ckpt, trigger="available_now"))
        return {(r.key, r.silent_since.astimezone(dt.timezone.utc), r.resumed_at and r.resumed_at.astimezone(
            dt.timezone.utc), r.usual_seconds, r.silent_seconds) for r in jobs.read_silent_keys(spark, result).collect()}

    # One key sends every minute and stops; another goes on. Repeated records change nothing.
    steady = [("t", 0, n, _minute(n), b"steady", b"a") for n in range(11)]
    _land(spark, inbox, [*steady, *steady, ("t", 1, 0, _minute(15), None, None)])
    assert silent() == set()
    _land(spark, inbox, [("t", 1, 1, _minute(90), b"other", b"b")])
    assert silent() == {("steady", _minute(10), None, 60.0, 4800.0)}
    _land(spark, inbox, [("t", 0, 20, _minute(80), b"steady", b"a")])
    assert silent() == {("steady", _minute(10), _minute(80), 60.0, 4200.0)}
    _land(spark, inbox, [("t", 0, 12 + n, _minute(15 + 5 * n), b"steady", b"a") for n in range(13)])
    assert silent() == set()


def test_newest_message_of_a_key_is_kept_whatever_arrives_later(spark, tmp_dir):
    inbox, result, ckpt = (f"{tmp_dir}/{n}" for n in ("inbox", "result", "ckpt"))

    def newest():
        run_until_done(jobs.start_latest_per_key(spark, inbox, result, ckpt, trigger="available_now"))
        return {bytes(r.key): (r.value and bytes(r.value), r.partition, r.offset)
                for r in jobs.read_latest_per_key(spark, result).collect()}

    _land(spark, inbox, [("t", 0, 5, _minute(5), b"a", b"old"), ("t", 1, 2, _minute(5), b"a", b"tie"),
                         ("t", 0, 6, _minute(1), b"", b"empty key"), ("t", 0, 7, _minute(9), None, b"no key"),
                         ("t", 0, 8, _minute(1), b"A", b"other case")])
    assert newest() == {b"a": (b"tie", 1, 2), b"": (b"empty key", 0, 6), b"A": (b"other case", 0, 8)}
    _land(spark, inbox, [("t", 2, 1, _minute(4), b"a", b"late"), ("t", 0, 9, _minute(2), b"A", None)])
    assert newest() == {b"a": (b"tie", 1, 2), b"": (b"empty key", 0, 6), b"A": (None, 0, 9)}
