"""Training-data operators against brute force, exact round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import time
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import (byte_bpe, decontamination, language_id, line_dedup, quality, sharding, simhash, token_store,
                         toxicity, vector_dedup)
from tessera.llm.components import connected_components

TOKENIZERS = os.environ["TOKENIZER_DIR"]
DOCS = "doc_id bigint, text string, lang string, source string, fp string, `row` int"
WORDS = "the cat sat on a mat while seven dogs ran far over green hills and back home again before night fell".split()


def sentence(seed: int, size: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, size))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, near copies, odd and very long texts, nulls, and columns with clashing names."""
    base = sentence(1, 300)
    texts = [base, base, base.replace("seven", "eight", 1), None, "", " \n\t ", "one", "Ünïcödé 123 <|endoftext|> x",
             "a " * 40_000, sentence(2, 20), "\x00\x01", "日本語 のテキスト", "I'll don't\r\n  twice  ", sentence(3, 250)]
    rows = [(k * 7 - 10, text, "en", f"s{k % 3}", "f", k) for k, text in enumerate(texts)]
    return spark.createDataFrame([*rows, (500, None, None, None, None, None)], DOCS).repartition(3).cache()


def components(pairs, nodes):
    low = {n: n for n in nodes}
    for _ in nodes:
        for a, b in pairs:
            low[a] = low[b] = min(low[a], low[b])
    return low


def test_components_of_chains_and_stars(spark):
    pairs = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7), (100, 101)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()}
    assert got == {**{k: 0 for k in range(41)}, **{k: 100 for k in range(100, 140)}}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((12, 16))
    rows = [(k, (centres[k % 12] + 0.12 * (k % 5) * rng.standard_normal(16)).astype("f4").tolist(), k % 2) for k in range(240)]
    rows += [(300 + k, rows[3][1], 1) for k in range(90)]
    odd = [(400, None, 1), (401, [0.0] * 16, 1), (402, [float("nan")] * 16, 1), (403, rows[0][1], None),
           (404, [float("inf")] + [1.0] * 15, 1), (405, [], 1), (406, [1.0, None], 1), (407, [1.0, 2.0], 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, label int").withColumn("a", F.lit(1))
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_dedup.near_duplicate_vectors(frame).collect()}
    units = {i: np.array(v, float) / np.linalg.norm(np.array(v, float)) for i, v, _ in rows}
    pairs = [(a[0], b[0]) for n, a in enumerate(rows) for b in rows[:n]
             if a[2] == b[2] and units[a[0]] @ units[b[0]] >= 0.98]
    links = defaultdict(int)
    for pair in pairs:
        for end in pair:
            links[end] += 1
    low = components(pairs, list(units))
    want = {i: (links[i], low[i], low[i] == i) for i in units} | {i: (0, i, True) for i, *_ in odd}
    assert got == want
    assert vector_dedup.near_duplicate_vectors(frame.limit(0)).count() == 0


def test_dense_run_of_vectors_is_counted_whole(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", 500)  # several blocks
    rng = np.random.default_rng(6)
    values = (rng.standard_normal(16) + 0.1 * rng.standard_normal((3000, 16))).astype("f4")
    values[2500:] = rng.standard_normal((500, 16))
    frame = spark.createDataFrame([(k, v, 1) for k, v in enumerate(values.tolist())] + [(3000, values[0].tolist(), 1)],
                                  "vec_id bigint, embedding array<float>, label int")
    units = np.concatenate((values, values[:1])).astype(float)
    units /= np.linalg.norm(units, axis=1)[:, None]
    want = (units @ units.T >= 0.98).sum(axis=1) - 1
    batch_rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch_rows)
    spark.conf.set(batch_rows, 300)  # the run spreads over several batches
    try:
        got = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(frame).collect()}
    finally:
        spark.conf.set(batch_rows, before)
    assert [got[k].n_links for k in range(3001)] == want.tolist()
    assert {got[k].component_id for k in range(2500) if want[k]} == {0}


def test_isolated_pairs_are_found_in_large_groups(spark):
    rng = np.random.default_rng(8)
    one, other = rng.standard_normal((2, 3000, 64))
    one /= np.linalg.norm(one, axis=1)[:, None]
    other -= (one * other).sum(axis=1)[:, None] * one
    other = 0.805 * one + (1 - 0.805**2) ** 0.5 * other / np.linalg.norm(other, axis=1)[:, None]
    frame = spark.createDataFrame([(k, v, 1) for k, v in enumerate(np.concatenate((one, other)).tolist())],
                                  "vec_id bigint, embedding array<double>, label int")
    found = vector_dedup.near_duplicate_vectors(frame, least_cosine=0.8).filter("n_links > 0").count() / 2
    assert found >= 0.995 * 3000


def plain_simhash(text, size):
    import xxhash
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + size]) for k in range(max(len(words) - size, 0) + 1)] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_simhash_matches_all_pairs(docs):
    got = {r.doc_id: (r.fp % 2**64, r.component_id) for r in simhash.near_duplicates(docs, 4, 4).collect()}
    prints = {r.doc_id: plain_simhash(r.text, 4) for r in docs.collect()}
    low = components([(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4], list(prints))
    assert got == {i: (fp, low[i]) for i, fp in prints.items()}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_dense_groups_of_fingerprints_stay_connected(spark):
    rng = np.random.default_rng(3)
    walk = np.cumsum(1 << rng.integers(0, 62, 400).astype(np.int64)) ^ np.int64(12345)
    prints = sorted({int(x) & (2**63 - 1) for x in walk} | {int(walk[0]) ^ (1 << k) for k in range(60)})
    frame = spark.createDataFrame([(k, fp) for k, fp in enumerate(prints)], "id bigint, fp bigint")
    got = components([(r.a, r.b) for r in simhash.fingerprint_links(frame, 3).collect()], range(len(prints)))
    want = components([(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 3],
                      range(len(prints)))
    assert got == want


def test_quality_rejects_junk_and_keeps_text(spark, docs):
    good = [(k, sentence(k, 120).capitalize() + ".") for k in range(300)]
    junk = [(1000 + k, " ".join(f"{w}***" for w in sentence(k, 90).split())) for k in range(20)]
    junk += [(1100 + k, sentence(k, 90).upper().replace(" ", "!! ")) for k in range(20)]
    junk += [(1200 + k, " ".join(f"{w} " * 9 for w in sentence(k, 9).split())) for k in range(20)]
    frame = spark.createDataFrame(good + junk, "doc_id bigint, text string").withColumn("votes", F.lit("clash"))
    kept = quality.keep_good(frame)
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == frame.columns and ids == {k for k, _ in good}
    scores = [r.s for r in docs.select(quality.quality_score(F.col("text"), quality.learn_quality(docs)).alias("s")).collect()]
    assert all(0 <= s <= 1 for s in scores)
    assert quality.keep_good(frame.limit(0)).count() == 0


def test_high_votes_overrule_a_labeller_that_stands_alone():
    # Made-up counts: one labeller votes low on a third of the clean rows.
    junk = {"0111011": 350, "0110011": 340, "1101101": 235, "1101100": 43, "00110-1": 136, "11011-1": 16}
    clean = {"1111111": 8400, "11-1111": 160, "111111-": 70, "1111110": 4000}
    found = quality.label_model({**clean, **junk})
    assert all(found[name] > 0.9 for name in clean)
    assert all(found[name] < 0.1 for name in junk)


def test_boilerplate_lines_go_and_copies_stay_whole(spark):
    footer, body = "All rights reserved.", "\n".join(sentence(k, 12) for k in range(9))
    rows = [(k, f"{sentence(100 + k, 40)}\n\n  {footer.upper()} ", f"s{k}") for k in range(8)]
    rows += [(20 + k, body, f"s{k}") for k in range(8)] + [(30, None, None), (31, "", "s1"), (None, f"x y z\n{footer}", "s1")]
    rows += [(40 + k, f"{sentence(200 + k, 40)}\nonly one site", "s1") for k in range(9)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, source string").withColumn("line", F.lit(1))
    got = line_dedup.remove_spread_lines(frame, min_sites=5)
    assert got.columns == frame.columns
    want = [(i, t if i is None or not 0 < i < 8 else t.rsplit("\n", 1)[0], s) for i, t, s in rows]
    assert sorted(map(repr, want)) == sorted(repr(tuple(r)[:3]) for r in got.collect())
    assert line_dedup.remove_spread_lines(frame.limit(0)).count() == 0


def test_short_pages_lose_boilerplate_of_any_share(spark):
    # Made-up pages.
    banner, body = sentence(300, 30), "\n".join(sentence(310 + k, 12) for k in range(9))
    rows = [(0, f"{sentence(301, 90)}\n{banner}", "s0")] + [(k, f"{banner}\npage {k}", f"s{k}") for k in range(1, 7)]
    rows += [(10, banner, "s1")] + [(20 + k, f"{body}\nedited {k}", f"s{k}") for k in range(7)]
    got = {r.doc_id: r.text for r in line_dedup.remove_spread_lines(
        spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    assert got == {i: f"page {i}" if 0 < i < 7 else "" if i == 10 else text for i, text, _ in rows}


def test_sites_near_the_threshold_are_counted_exactly(spark):
    rows = [(f"{n}", f"site {k}", k) for n in (4, 5, 6, 40) for k in range(n) for _ in range(3)]
    lines = spark.createDataFrame(rows, "line string, site string, doc bigint").select(F.xxhash64("line").alias("line"), "site", "doc")
    assert line_dedup.spread_lines(lines, 5).count() == 3


def test_token_shards_round_trip(spark, docs, tmp_dir):
    rules = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    plain = Tokenizer.from_file(rules)
    plain.encode_special_tokens = True
    twice = docs.unionByName(docs.filter("doc_id = 4")).unionByName(docs.filter("doc_id = 4").withColumn("doc_id", F.lit(None)))
    token_store.write_shards(twice, f"{tmp_dir}/shards", rules, end_id=1, shards=3)
    rows = sorted(token_store.read_shards(spark, f"{tmp_dir}/shards").collect(), key=lambda r: r.start)
    want = sorted(((r.doc_id, [*plain.encode(r.text or "", add_special_tokens=False).ids, 1]) for r in twice.collect()),
                  key=lambda x: (x[0] is not None, x[0] or 0))
    assert [(r.key, np.frombuffer(r.ids, "<u4").tolist()) for r in rows] == want
    assert [r.start for r in rows] == np.cumsum([0, *(len(ids) for _, ids in want)])[:-1].tolist()
    asked = token_store.read_shards(spark, f"{tmp_dir}/shards", wanted=[4, 11, 12345]).collect()
    assert sorted(r.key for r in asked) == [4, 4, 11]


def test_perfect_hash_gives_every_key_its_own_slot():
    keys = np.random.default_rng(1).integers(-2**63, 2**63 - 1, 50_000)
    prints = token_store.fingerprints(np.unique(keys))
    index = token_store.PerfectHash.over(prints)
    assert sorted(index.slots(prints).tolist()) == list(range(len(prints)))


def test_lookups_open_only_shards_that_may_hold_the_key(spark, docs, tmp_dir):
    rules = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    token_store.write_shards(docs, f"{tmp_dir}/shards", rules, end_id=1, shards=5)
    ranges = spark.read.parquet(f"{tmp_dir}/shards/directory").orderBy("shard").collect()
    assert len(ranges) == 5 and all(a.high < b.low for a, b in zip(ranges, ranges[1:]))
    # With the other shards broken on purpose, a key of the second one is still found.
    for name in os.listdir(f"{tmp_dir}/shards/shards"):
        if name.startswith("part-") and not name.startswith("part-00001"):
            with open(f"{tmp_dir}/shards/shards/{name}", "r+b") as f:
                f.truncate(3)
            os.remove(f"{tmp_dir}/shards/shards/.{name}.crc")
    found = token_store.read_shards(spark, f"{tmp_dir}/shards", wanted=[ranges[1].low, ranges[1].high])
    assert {r.key for r in found.collect()} == {ranges[1].low, ranges[1].high}
    assert token_store.read_shards(spark, f"{tmp_dir}/shards", wanted=[ranges[0].low - 1]).count() == 0


def test_token_shards_of_an_empty_table(spark, docs, tmp_dir):
    rules = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    token_store.write_shards(docs.limit(0), f"{tmp_dir}/shards", rules, end_id=1)
    assert token_store.read_shards(spark, f"{tmp_dir}/shards").count() == 0
    assert token_store.read_shards(spark, f"{tmp_dir}/shards", wanted=[1]).count() == 0


def test_languages_of_unseen_texts(spark, docs):
    # Made-up words of two languages with letters of their own.
    words = {"aa": "lirum larum loffel stiel", "bb": "krzyk szczur żaba źdźbło"}
    rng = np.random.default_rng(2)
    rows = [(" ".join(rng.choice(text.split(), 30)), lang) for lang, text in words.items() for _ in range(20)]
    learned = language_id.learn_prototypes(spark.createDataFrame([*rows, ("x", None), (None, "aa")], "text string, lang string"))
    assert set(learned) == {"aa", "bb"}
    asked = spark.createDataFrame([("larum stiel", "aa"), ("szczur i żaba", "bb"), (None, "und"), ("12 !", "und")], "text string, lang string")
    for r in asked.select("lang", language_id.predict_language(F.col("text"), learned).alias("p")).collect():
        assert r.p.lang == r.lang and 0 <= r.p.score <= 1
    found = docs.select(language_id.predict_language(F.col("text"), language_id.learn_prototypes(docs.limit(0))).alias("p"))
    assert {r.p.lang for r in found.collect()} == {"und"}


def test_contamination_matches_word_windows(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 60)  # several blocks
    items = [(k, sentence(50 + k, size)) for k, size in enumerate([40, 13, 12, 3, 0, 25])] + [(9, None), (None, "Ünique-word")]
    texts = [items[0][1], f"{sentence(7, 50)} {items[0][1][:90]}", items[3][1].upper().replace(" ", "--"), sentence(8, 400),
             None, "", f"x {items[1][1]} y " * 3, "so ünique word", " ".join(t for _, t in items if t), items[2][1]]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("found", F.lit(1))

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    keep = set()
    found = {r.doc_id: r.o for r in frame.select("doc_id", decontamination.overlap(F.col("text"), bench).alias("o")).collect()}
    for number, text in enumerate(texts):
        have, hit, names = words(text), set(), set()
        for name, item in items:
            want = words(item)
            size = min(13, len(want))
            windows = {tuple(want[k:k + size]) for k in range(len(want) - size + 1)} if want else set()
            for at in range(len(have) - size + 1 if want else 0):
                if tuple(have[at:at + size]) in windows:
                    hit.update(range(at, at + size))
                    names.add("" if name is None else str(name))
        one = found[number]
        assert (one.n_words, one.n_hit, {m.item for m in one.matches}) == (len(have), len(hit), names)
        for match in one.matches:
            source = words(dict((("" if i is None else str(i)), t) for i, t in items)[match.item])
            assert source[match.item_word:match.item_word + match.words] == have[match.word:match.word + match.words]
        if not (hit and 20 * len(hit) >= len(have)):
            keep.add(number)
    assert {r.doc_id for r in decontamination.remove_contaminated(frame, bench).collect()} == keep
    assert decontamination.remove_contaminated(frame, bench.limit(0)).count() == len(texts)


def test_smallest_capacity_is_minimal():
    rng = np.random.default_rng(4)
    for _ in range(50):
        sizes, shards = rng.integers(1, 50, rng.integers(1, 12)), int(rng.integers(1, 5))

        def least(at, left):  # every way to cut
            if left == 1:
                return int(sizes[at:].sum())
            return min(max(int(sizes[at:cut].sum()), least(cut, left - 1)) for cut in range(at, len(sizes) + 1))

        best = least(0, shards)
        assert sharding.smallest_capacity(sizes, shards) == best
        placed = sharding.cut_evenly(sizes, shards)
        assert (np.diff(placed) >= 0).all() and placed.max() < shards
        assert max(np.bincount(placed, sizes)) == best


def test_shards_hold_copies_together(docs):
    rows = sharding.assign_shards(docs, 4).collect()
    assert len(rows) == docs.count()
    slots, shard_of = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        shard_of[r.text_crc32, r.size].add(r.shard)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert all(len(found) == 1 for found in shard_of.values())
    assert sharding.assign_shards(docs.limit(0), 4).count() == 0


def test_byte_bpe_equals_the_reference_encoder(docs):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    pieces = byte_bpe.read_ranks(path)
    rows = docs.select("text", byte_bpe.encode(F.col("text"), pieces).alias("ids"))
    for r in rows.withColumn("back", byte_bpe.decode(F.col("ids"), pieces)).collect():
        assert r.ids == plain.encode_ordinary(r.text or "")
        assert bytes(r.back) == (r.text or "").encode()


def test_decoding_is_cheaper_than_an_object_per_id():
    pieces = byte_bpe.read_ranks(os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"))
    ids = pa.array(np.random.default_rng(4).integers(0, 500, 200_000, np.int32))

    def least_seconds(work) -> float:
        spent = []
        for _ in range(7):
            start = time.process_time()
            work()
            spent.append(time.process_time() - start)
        return min(spent)

    assert least_seconds(lambda: byte_bpe.spell(ids, pieces)) < least_seconds(ids.to_pylist) / 1.5
    assert byte_bpe.spell(ids, pieces) == b"".join(pieces[k] for k in ids.to_pylist())
    assert byte_bpe.spell(ids[:0], pieces) == b""


def test_toxicity_on_unseen_documents(spark, docs):
    # Made-up abusive and clean texts; abuse comes in two kinds, each with words of its own.
    kinds = [["idiot", "moron", "dunce"], ["vilewort", "grubkin", "scum"]]
    rows = []
    for k in range(900):
        words = kinds[k % 3 == 0]
        bad = f"{words[k % 3 - 1]} {words[k % 2]} {words[2]}"
        rows.append((k, f"{sentence(k, 30)} {bad} {sentence(k + 1, 5)}" if k % 5 == 0 else sentence(k, 36), int(k % 5 == 0)))
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, mark int")
    marks = frame.filter("doc_id < 600").select("doc_id", F.col("mark").alias("toxic"))
    marks = marks.unionByName(spark.createDataFrame([(None, 1), (700, None)], "doc_id bigint, toxic int"))
    # A repeated row and a repeated mark change nothing.
    chain = toxicity.learn_toxicity(frame.unionByName(frame.limit(1)), marks.unionByName(marks.limit(1)), kinds=2)
    scored = frame.filter("doc_id >= 600").select("text", "mark", toxicity.category_scores(F.col("text"), chain).alias("s"))
    for r in scored.collect():
        assert (r.s[2] >= 0.5) == bool(r.mark)
        assert (r.s[0] >= 0.5) == ("dunce" in r.text) and (r.s[1] >= 0.5) == ("scum" in r.text)
    none = toxicity.learn_toxicity(docs, marks.limit(0))
    assert all(r.s[-1] < 0.5 for r in docs.select(toxicity.category_scores(F.col("text"), none).alias("s")).collect())


def test_kinds_of_few_or_equal_toxic_texts():
    rows = [np.array([slot, 9]) for slot in (1, 1, 2, 3)]
    assert toxicity.toxic_kinds(rows, np.zeros(4, bool)).sum() == 0
    assert toxicity.toxic_kinds([], np.zeros(0, bool)).shape == (0, toxicity.KINDS)
    same = toxicity.toxic_kinds(rows, np.array([True, True, False, False]))
    assert same.tolist() == [[1, 0, 0, 0], [1, 0, 0, 0], [0, 0, 0, 0], [0, 0, 0, 0]]


def test_digests_follow_the_texts(spark, tmp_dir, docs):
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    for r in byte_bpe.document_token_digests(spark, tmp_dir).collect():
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id]).hexdigest()
    for r in sharding.document_shards(spark, tmp_dir).collect():
        assert (r.size, r.text_crc32) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id]))
