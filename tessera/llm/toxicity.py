"""Toxicity categories by a classifier chain.

The finer categories are found in the data: texts marked as toxic are grouped by the telling words
they hold. The categories are then predicted one after the other, toxicity itself last, by linear
models on hashed words and word beginnings. Each model also sees the probabilities of the categories before it. In training
these come from models that have not seen the row (out-of-fold), as they will in use.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_raw
from .decontamination import words_of
from .linear import LinearScorer, fit, hashed

FOLDS = 3
SAMPLE_ROWS = 8000
KINDS = 4
_REMEMBERED = 150_000


def word_slots(word: bytes) -> list[int]:
    return [hashed(word), *(hashed(b"^" + word[:size]) for size in (4, 5, 6) if len(word) >= size)]


def text_slots(text: str | None) -> np.ndarray:
    """The distinct slots of a whole text's words and their first bytes."""
    return np.array(sorted({slot for word in set(words_of((text or "").lower())) for slot in word_slots(word)}), np.int64)


def toxic_kinds(rows: list[np.ndarray], marks: np.ndarray, kinds: int = KINDS, telling: int = 400,
                rounds: int = 50) -> np.ndarray:
    """One column per kind of toxic text: 1 where a marked row belongs to it, else 0.

    Marked rows are grouped by k-means on those slots that a linear scorer finds most telling of the
    mark, so that neither topic nor length decides. Larger kinds come first. With fewer different
    marked rows than ``kinds``, the last kinds are empty.
    """
    groups = np.zeros((len(rows), kinds))
    marked = np.flatnonzero(marks)
    weights = fit(rows, marks.astype(float)).weights
    slots = np.array(sorted((slot for slot in weights if weights[slot] > 0), key=lambda slot: (-weights[slot], slot))[:telling])
    if not len(slots) or not len(marked):
        return groups
    points = np.array([np.isin(slots, rows[k]) for k in marked], float)
    points /= np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)
    centres = points[:1]
    while len(centres) < kinds:  # the row least like all centres so far starts the next kind
        centres = np.vstack((centres, points[np.argmin((points @ centres.T).max(axis=1))]))
    for _ in range(rounds):
        nearest = np.argmin((centres ** 2).sum(axis=1) - 2 * points @ centres.T, axis=1)
        centres = np.array([points[nearest == k].mean(axis=0) if (nearest == k).any() else centres[k] for k in range(kinds)])
    order = np.argsort(-np.bincount(nearest, minlength=kinds), kind="stable")
    groups[marked] = nearest[:, None] == order
    return groups


def fit_chain(rows: list[np.ndarray], labels: np.ndarray, folds: int = FOLDS) -> list[LinearScorer]:
    """One scorer per column of ``labels`` (0 or 1), in that order."""
    fold = np.arange(len(rows)) % folds
    before = np.zeros((len(rows), 0))
    chain = []
    for target in labels.T.astype(float):
        chain.append(fit(rows, target, before))
        unseen = np.zeros(len(rows))
        for one in range(folds if len(chain) < labels.shape[1] else 0):
            learn, rest = np.flatnonzero(fold != one), np.flatnonzero(fold == one)
            scorer = fit([rows[k] for k in learn], target[learn], before[learn])
            unseen[rest] = [scorer.probability(rows[k].tolist(), before[k]) for k in rest]
        before = np.column_stack((before, unseen))
    return chain


class _Relevant(dict):
    """Word to those of its slots that any scorer of the chain has a weight for; bounded."""

    def __init__(self, chain: list[LinearScorer]):
        self.weighted = set().union(*(scorer.weights for scorer in chain))

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        if len(self) >= _REMEMBERED:
            self.clear()
        self[word] = slots = tuple(slot for slot in word_slots(word) if slot in self.weighted)
        return slots


def category_scores(text: Column, chain: list[LinearScorer]) -> Column:
    """The probability of each category, as ``array<double>``. Null and wordless texts are scored too."""
    @F.arrow_udf("array<double>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        relevant = _Relevant(chain)
        for texts in batches:
            scores = []
            for t in texts:
                present = set().union(*map(relevant.__getitem__, set(words_of((t.as_py() or "").lower()))))
                known = np.zeros(0)
                for scorer in chain:
                    known = np.append(known, scorer.probability(present, known))
                scores.append(known)
            yield pa.array(scores, pa.list_(pa.float64()))

    return score(text)


def learn_toxicity(docs: DataFrame, labels: DataFrame, kinds: int = KINDS, key: str = "doc_id",
                   text: str = "text", label: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> list[LinearScorer]:
    """A chain over ``kinds`` categories found among the rows marked 1 and, last, ``label`` itself.

    ``labels`` holds 0 or 1 in ``label`` for some keys. The chain is fitted on about ``sample_rows`` labelled
    rows chosen by a hash of the key, half of them marked 1 if there are as many. Null labels and
    keys are passed over; no labelled rows give a chain that finds nothing toxic.
    """
    marks = labels.filter(F.col(label).isNotNull()).select(F.col(key).alias("id"), (F.col(label) > 0).alias("mark"))
    counts = {row.mark: row.n for row in marks.groupBy("mark").agg(F.count("*").alias("n")).collect()}
    part = F.when(F.col("mark"), sample_rows / 2 / counts.get(True, 1)).otherwise(sample_rows / 2 / counts.get(False, 1))
    chosen = marks.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30) < part)

    @F.arrow_udf("array<int>")
    def slots(texts: pa.Array) -> pa.Array:
        return pa.array([text_slots(t.as_py()) for t in texts], pa.list_(pa.int32()))

    # Fetched as Arrow columns: as Python numbers the slots would take several times the memory.
    sample = (docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
              .select("id", "mark", slots(F.col("text")).alias("slots")).orderBy("id").select("mark", "slots").toArrow())
    found = [one.values.to_numpy() for one in sample["slots"]]
    marks = sample["mark"].to_numpy().astype(bool)
    return fit_chain(found, np.column_stack((toxic_kinds(found, marks, kinds), marks)))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of each kind of toxicity and of any for every document, and whether it is toxic."""
    docs = read_raw(spark, data_dir, "documents")
    chain = learn_toxicity(docs, read_raw(spark, data_dir, "labels"))
    scored = docs.select("doc_id", category_scores(F.col("text"), chain).alias("scores"))
    return scored.select("doc_id", *[F.col("scores")[k].alias(f"kind_{k + 1}") for k in range(KINDS)],
                         F.col("scores")[KINDS].alias("toxicity"), (F.col("scores")[KINDS] >= 0.5).alias("toxic"))
