"""Nearest vectors against a full comparison, on made-up vectors."""

from __future__ import annotations

import numpy as np

from tessera.llm import neighbours

VECTORS = "vec_id bigint, embedding array<float>, label int, shard int, `rank` int"


def frame(spark, rows):
    return spark.createDataFrame([(key, None if v is None else [None if x is None else float(x) for x in v], 1, 2, 3)
                                  for key, v in rows], VECTORS).repartition(3)


def nearest(rows, query: int, k: int) -> list[tuple[int, int, float]]:
    point = dict(rows)[query]
    apart = sorted((float(np.sqrt(((np.float32(v).astype(float) - np.float32(point).astype(float)) ** 2).sum())), key)
                   for key, v in rows if key != query and len(v) == len(point))
    return [(place + 1, key, score) for place, (score, key) in enumerate(apart[:k])]


def answers(found) -> dict[int, list]:
    by_query = {}
    for row in found.collect():
        by_query.setdefault(row.query_id, []).append((row["rank"], row.vec_id, row.score))
    return {query: sorted(rows) for query, rows in by_query.items()}


def test_small_tables_are_answered_exactly(spark):
    """Odd vectors take no part; many copies share a node; ties go to the smaller id; two lengths never meet."""
    rng = np.random.default_rng(4)
    rows = [(k, rng.normal(size=8)) for k in range(60)] + [(100 + k, np.ones(8)) for k in range(40)]
    rows += [(200, [1e18] * 8), (201, [-1e-18] * 8), (300, [1.0, 2.0]), (301, [2.0, 2.0])]
    odd = [(400, None), (401, []), (402, np.zeros(8)), (403, [np.nan] * 8), (404, [np.inf] * 8), (405, [None] + [1.0] * 7)]
    table = frame(spark, rows + odd)
    for shards in (None, 3):
        graphs = neighbours.build_graphs(table, 10, shards=shards).checkpoint()
        got = answers(neighbours.nearest_vectors(graphs, table, 10))
        assert set(got) == {key for key, _ in rows}
        for query in got:
            want = nearest(rows, query, 10)
            assert [row[:2] for row in got[query]] == [row[:2] for row in want]
            assert np.allclose([row[2] for row in got[query]], [row[2] for row in want], rtol=1e-12, atol=0)


def test_empty_tables(spark):
    empty = frame(spark, [])
    graphs = neighbours.build_graphs(empty, 10).checkpoint()
    assert graphs.count() == neighbours.nearest_vectors(graphs, frame(spark, [(1, np.ones(4))]), 10).count() == 0


def test_recall_in_dense_groups_and_scattered_vectors(spark):
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(12, 32))
    points = np.concatenate([centres[rng.integers(0, 12, 3000)] + 0.02 * rng.normal(size=(3000, 32)), rng.normal(size=(3000, 32))])
    rows = list(enumerate(points))
    table = frame(spark, rows)
    graphs = neighbours.build_graphs(table, 10, shards=2).checkpoint()
    got = answers(neighbours.nearest_vectors(graphs, table.where("vec_id % 50 = 0"), 10))
    hits = sum(len({row[1] for row in got[query]} & {row[1] for row in nearest(rows, query, 10)}) for query in got)
    assert len(got) == 120 and hits >= 0.95 * 1200
