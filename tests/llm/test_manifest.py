"""The Merkle manifest against trees hashed one by one."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from tessera.llm import manifest

from ..conftest import data_dir

ROWS = "doc_id bigint, text string, source string, place bigint, tree string, last bigint"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(*values) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def hash_tree(nodes: list[str]) -> tuple[str, list[list]]:
    """The root and, for every leaf, the (left, right) siblings of each level."""
    paths, below = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        parents, leaves = [], []
        for start in range(0, len(nodes), 3):
            run = nodes[start:start + 3]
            for k in range(len(run)):
                for leaf in below[start + k]:
                    paths[leaf].append(("".join(run[:k]), "".join(run[k + 1:])))
            parents.append(digest("".join(run)))
            leaves.append(sum(below[start:start + 3], []))
        nodes, below = parents, leaves
    return nodes[0], paths


def expected(rows) -> list[tuple]:
    trees = defaultdict(list)
    for row in rows:
        trees[row[2]].append((row[0], leaf_of(row[0], row[1])))
    names = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    built = [hash_tree([leaf for _, leaf in sorted(trees[name])]) for name in names]
    root, above = hash_tree([subroot for subroot, _ in built])
    return sorted((key, leaf, subroot, root, path + upper) for name, (subroot, paths), upper in zip(names, built, above)
                  for (key, leaf), path in zip(sorted(trees[name]), paths))


@pytest.mark.parametrize("sizes", [[1], [2], [3], [4], [10, 1], [28, 9, 3, 1, 5]])
def test_manifest_equals_trees_hashed_one_by_one(spark, sizes):
    """Full and partial runs, lone leaves, a null source, repeated rows, null texts and clashing column names."""
    names = [None, "", "b", "Ü", "a b"]
    rows = [(7 * k % 31, None if k % 5 == 0 else f"t{k % 4}\n", names[number], k, "x", 0)
            for number, size in enumerate(sizes) for k in range(size)]
    rows += rows[-1:] if len(sizes) == 5 else []
    frame = spark.createDataFrame(rows, ROWS).repartition(4)
    proven = manifest.merkle_manifest(frame.withColumn("leaf", manifest.row_digest(["doc_id", "text"])), "source", ["doc_id"], "leaf")
    assert proven.columns == [*frame.columns, "leaf", "subroot", "root", "path"]
    checked = proven.withColumn("folded", manifest.fold(proven.leaf, proven.path)).withColumn(
        "proof", manifest.proof_digest(proven.path)).collect()
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in checked) == expected(rows)
    assert all(r.folded == r.root and r.proof == digest("".join(a + b for a, b in r.path)) for r in checked)
    assert sorted(map(tuple, (r[:6] for r in checked)), key=str) == sorted(rows, key=str)


def test_empty_table_gives_no_rows(spark):
    frame = spark.createDataFrame([], ROWS).withColumn("leaf", manifest.row_digest(["doc_id"]))
    assert manifest.merkle_manifest(frame, "source", ["doc_id"], "leaf").count() == 0


def test_only_documents_that_lost_line_feeds_fail(spark):
    rows = manifest.document_manifest(spark, data_dir("odd"))
    texts = spark.read.parquet(f"{data_dir('odd')}/documents.parquet").selectExpr(
        "doc_id", "crc32(string(doc_id)) % 2 = 0 and coalesce(contains(text, '\n'), false) as altered")
    assert rows.join(texts, "doc_id").where("verified = altered").count() == 0
    assert 0 < rows.where("verified").count() < rows.count()
