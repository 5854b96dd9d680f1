"""The corpus pipeline as a whole, on stored documents."""

from __future__ import annotations

import os

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_keep_columns_and_drop_rows(spark):
    folder = data_dir("odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns and 0 < docs.count() <= before
        before = docs.count()
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len(tokens) == len(texts) and all(r.text == texts[r.doc_id] for r in tokens)


def test_run_takes_an_empty_table(spark, tmp_dir):
    folder = data_dir("odd")
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_dir}/{name}.parquet")
    assert corpus_pipeline.run(spark, tmp_dir).count() == 0
