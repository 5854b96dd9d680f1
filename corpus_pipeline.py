"""From raw documents to token ids: the corpus preparation pipeline.

Each stage takes (spark, docs, data_dir), works on all documents the stage before it kept and
returns a DataFrame. Stages before the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import byte_bpe, decontamination, line_dedup, quality, simhash
from tessera.session import scratch_path
from tessera.sources.tables import read_raw, table_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the documents that the quality classifier rejects."""
    return quality.keep_good(docs)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without lines that spread over many sources; ``n_chars`` follows the text."""
    return line_dedup.remove_spread_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the lowest id, of each group of near duplicates."""
    found = simhash.near_duplicates(docs, shingle_words=4, max_bits=4)
    copies = found.filter("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the documents that repeat benchmark passages."""
    return decontamination.remove_contaminated(docs, read_raw(spark, data_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document, with the text they decode to."""
    pieces = byte_bpe.read_ranks(os.path.join(byte_bpe.tokenizer_folder(), "byte_bpe_50k.tiktoken"))
    ids = docs.select("doc_id", "lang", "source", byte_bpe.encode(F.col("text"), pieces).alias("ids"))
    return ids.withColumn("text", byte_bpe.decode(F.col("ids"), pieces).cast("string"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", cut_boilerplate),
    ("near-duplicate documents", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents; each result is written below the shared checkpoint folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
