"""Boilerplate removal against a version that walks over all rows, on made-up pages."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

from tessera.llm import line_dedup

PAGES = "doc_id bigint, text string, source string, line string, salt int"


def clean(line: str) -> str:
    return line.strip(" ").lower()


def expected(rows, min_sites: int) -> list[tuple]:
    sites, first = defaultdict(set), {}
    for key, text, site in rows:
        for line in set(map(clean, (text or "").split("\n"))) - {""}:
            sites[line].add(site)
            first[line] = min(first.get(line, key), key)
    spread = {line for line, held in sites.items() if len(held - {None}) >= min_sites}
    texts = {key: text for key, text, _ in rows}
    result = []
    for key, text, site in rows:
        if text is None:
            result.append((key, None, site))
            continue
        lines = text.split("\n")
        goes = [clean(line) in spread and first[clean(line)] < key for line in lines]
        if 2 * sum(len(line) for line, gone in zip(lines, goes) if gone) > len(text):
            lost = Counter()
            for line, gone in zip(lines, goes):
                lost[first[clean(line)] if gone else None] += len(line) if gone else 0
            keeper = max((chars, other) for other, chars in lost.items() if other is not None)[1]
            own, kept = (set(map(clean, t.split("\n"))) for t in (text, texts[keeper]))
            if sum(map(len, own & kept)) >= 0.8 * max(sum(map(len, own)), sum(map(len, kept))):
                goes = [False] * len(lines)
        result.append((key, "\n".join(line for line, gone in zip(lines, goes) if not gone), site))
    return sorted(result, key=str)


def test_equals_a_walk_over_all_rows(spark):
    """Shared and own lines in all mixtures; copies, nulls, empty texts and blank lines."""
    rng = np.random.default_rng(11)
    shared = [f"{'Share ' * (k % 4)}this page {k}" for k in range(30)]
    rows = []
    for key in range(300):
        lines = [*rng.choice(shared, rng.integers(0, 6)), *[f"own words {key} {k}" for k in range(rng.integers(0, 4))], ""]
        rows.append((key, "\n".join(rng.permutation(lines)), None if key % 17 == 0 else f"site {rng.integers(0, 12)}"))
    page = "\n".join(shared[:12])
    rows += [(400 + k, page + "\nlast" * (k % 2), f"site {k}") for k in range(9)] + [(500, None, "a"), (501, "", "b")]
    frame = spark.createDataFrame([(*row, "x", 1) for row in rows], PAGES).repartition(5)
    got = line_dedup.remove_spread_lines(frame)
    assert got.columns == frame.columns
    assert sorted((tuple(r[:3]) for r in got.collect()), key=str) == expected(rows, 5)


def test_texts_of_very_many_shared_lines(spark):
    lines = [f"clause {k} of the terms" for k in range(30_000)]
    rows = [(k, "\n".join(["own words", *lines, f"page {k}"] if k else lines), f"s{k}") for k in range(6)]
    rows.append((7, "\n".join(lines[::2] + [f"line {k} of my own" for k in range(30_000)]), "s7"))
    got = dict(line_dedup.remove_spread_lines(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
               .select("doc_id", "text").collect())
    assert got == {key: text for key, text, _ in expected(rows, 5)}
