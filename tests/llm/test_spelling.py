"""Spelling variants against a comparison of all pairs, on made-up words."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import spelling

COLUMNS = ["word", "form", "root", "n", "n_near", "form_n"]


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def expected(counts: dict[str, int], times: int = 10) -> set[tuple]:
    near = {w: sorted((-counts[x], x) for x in counts if one_edit(w, x)) for w in counts}
    form = {w: found[0][1] if found and -found[0][0] >= times * counts[w] else None for w, found in near.items()}
    rows = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, counts[word], len(near[word]), counts[form[word]] if form[word] else None))
    return rows


@pytest.mark.parametrize("alphabet,block", [("ab", 300_000), ("abcé", 300_000), ("ab", 900)])
def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, alphabet, block):
    """Dense and sparse vocabularies; small blocks split the letters that many words share."""
    monkeypatch.setattr(spelling, "INDEX_LETTERS", block)
    rng = np.random.default_rng(3)
    words = {"".join(rng.choice(list(alphabet), rng.integers(7, 11))) for _ in range(500)} | {"a" * 3000, "a" * 3001}
    counts = {word: int(10 ** rng.uniform(0.4, 5)) for word in sorted(words)}
    frame = spark.createDataFrame([*counts.items(), ("short", 9), (None, 9)], "word string, n bigint")
    got = spelling.spelling_variants(frame.withColumn("key", F.lit(1)).withColumn("part", F.lit("x")))
    assert got.columns == COLUMNS
    assert {tuple(r) for r in got.collect()} == expected(counts)


def test_no_words_give_no_rows(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n bigint")).count() == 0


def test_words_of_documents(spark, tmp_dir):
    """Case, accents, digits between letters, nulls, an empty and a very long text, repeated rows."""
    texts = ["Éclairage ÉCLAIRAGE éclairage", "sunflower SunFlower sunflowers x9sunflower9", None, "", "1 2 3",
             "marathon " * 20_000, "maratho marathon", "maratho"]
    rows = [(k, t) for k, t in enumerate(texts * 9)] + [(1, texts[1])]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_dir}/documents.parquet")
    counts = Counter()
    for key, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]+", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{key}:{run}".encode())
            counts[run if h % 31 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    want = expected({w: n for w, n in counts.items() if n >= 2 and len(w) >= 7})
    assert {tuple(r) for r in spelling.document_spellings(spark, tmp_dir).collect()} == want
