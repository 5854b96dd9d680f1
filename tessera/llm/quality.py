"""Text quality by weak supervision: heuristic labellers, a label model, a linear scorer.

Several heuristics vote on every text: low, high or no opinion. Expectation-maximisation over
the counts of vote patterns of all rows estimates how often each heuristic is right and, from
that, the probability that a text with a given pattern is of high quality. A linear scorer on
hashed features of the text is then trained on these posterior labels and decides.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_raw
from .linear import LinearScorer, fit, hashed

# Letters, digits and bytes of non-ASCII characters by class, for the shape of a word.
_SHAPE = bytes(65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b >= 128 else 48 if 48 <= b <= 57 else b
               for b in range(256))
_PLAIN = b".,;:?'\"()-"
_USUAL_ENDS = _PLAIN + b"0Aa"
# Per labeller: the measure it reads, the bound beyond which a text is low, the bound within which it is high.
LABELLERS = (("symbols", 0.08, 0.02), ("capitals", 0.35, 0.15), ("repeats", 0.2, 0.02),
             ("wordless", 0.15, 0.03), ("odd_endings", 0.3, 0.05), ("sameness", 0.85, 0.5), ("line_copies", 0.5, 0.2))
SAMPLE_ROWS = 6000
_REMEMBERED = 150_000


class _Shapes(dict):
    """Word to its shape: character classes with runs written once."""

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= _REMEMBERED:
            self.clear()
        self[word] = shape = bytes(code for code, _ in groupby(word.translate(_SHAPE)))[:12]
        return shape


def measure(text: str | None, shapes: _Shapes) -> tuple[dict[str, float], set[bytes]]:
    """Shares that the labellers read, and the features of the scorer."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return dict.fromkeys((name for name, *_ in LABELLERS), 1.0), {b"no words"}
    classes = np.bincount(np.frombuffer(raw.translate(_SHAPE), np.uint8), minlength=128)
    letters = max(classes[65] + classes[97], 1)
    plain = classes[48] + classes[65] + classes[97] + sum(classes[b] for b in _PLAIN)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    kinds = Counter(map(shapes.__getitem__, words))
    shares = {
        "symbols": 1 - plain / max(classes[33:].sum(), 1),
        "capitals": classes[65] / letters,
        "repeats": sum(a == b for a, b in zip(words, words[1:])) / len(words),
        "wordless": sum(n for kind, n in kinds.items() if not set(kind) & {48, 65, 97}) / len(words),
        "odd_endings": sum(n for kind, n in kinds.items() if kind[-1] not in _USUAL_ENDS) / len(words),
        "sameness": 1 - sum(len(set(words[at:at + 100])) for at in range(0, len(words), 100)) / len(words),
        "line_copies": 1 - len(set(lines)) / len(lines),
    }
    features = {b"shape %s %d" % (kind, step) for kind, n in kinds.items()
                for step, bound in enumerate((0.02, 0.05, 0.1, 0.2, 0.4)) if n >= bound * len(words)}
    features |= {b"%s %d" % (name.encode(), step) for name, share in shares.items()
                 for step in range(int(share * 10) + 1)}
    return shares, features


def votes(shares: dict[str, float]) -> str:
    """One character per labeller: 0 low quality, 1 high quality, - no opinion."""
    return "".join("0" if shares[name] > low else "1" if shares[name] <= high else "-"
                   for name, low, high in LABELLERS)


def label_model(patterns: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """The probability of high quality per vote pattern, by expectation-maximisation.

    A text is good or has one of several faults, one for each labeller; one fault for all would let
    the most frequent kind of junk hide the rarer ones. How frequent each case is, and how each
    labeller votes in it, is estimated from the counts alone; ten imagined texts a case only say what
    its votes look like while no text shows it. The first guess takes a lone low vote as seriously as
    others confirm that labeller's low votes. No patterns give an empty result.
    """
    if not patterns:
        return {}
    names = sorted(patterns)
    counts = np.array([patterns[name] for name in names], float)
    cast = np.array([[["01-".index(vote) == k for k in range(3)] for vote in name] for name in names], float)
    low = cast[:, :, 0]
    several = low.sum(axis=1, keepdims=True) > 1
    confirmed = counts @ (low * several) / np.maximum(counts @ low, 1)
    fault = np.where(several, 1, (low @ confirmed)[:, None])
    share = np.column_stack((1 - fault, fault * low / np.maximum(low.sum(axis=1, keepdims=True), 1)))  # column 0: good
    imagined = np.full((low.shape[1] + 1, low.shape[1], 3), 0.5)
    imagined[0] = 0.5, 8.5, 1
    imagined[np.arange(1, len(imagined)), np.arange(low.shape[1])] = 9, 0.5, 0.5
    for _ in range(rounds):
        chance = np.einsum("pc,plk->clk", counts[:, None] * share, cast) + imagined
        chance /= chance.sum(axis=2, keepdims=True)
        logs = np.log(counts @ share + 1) + np.einsum("plk,clk->pc", cast, np.log(chance))
        share = np.exp(logs - logs.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
    return dict(zip(names, share[:, 0].tolist()))


def examine(text: Column) -> Column:
    """The ``votes`` on a whole text and the hashed ``slots`` of its features."""
    @F.arrow_udf("struct<votes:string, slots:array<int>>")
    def look(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shapes = _Shapes()
        for texts in batches:
            found = [measure(t.as_py(), shapes) for t in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([votes(shares) for shares, _ in found], pa.string()),
                 pa.array([sorted(set(map(hashed, features))) for _, features in found], pa.list_(pa.int32()))],
                names=["votes", "slots"])

    return look(text)


def learn_quality(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  sample_rows: int = SAMPLE_ROWS) -> LinearScorer:
    """A scorer trained on the posterior labels of ``docs``.

    The label model counts the votes on all rows. The scorer is fitted on about ``sample_rows``
    rows chosen by a hash of key and text, half of them with a low vote if there are as many. An
    empty table gives a scorer that accepts everything.
    """
    looked = docs.select(examine(F.col(text)).alias("found"),
                         (F.pmod(F.xxhash64(key, text), F.lit(1 << 30)) / float(1 << 30)).alias("at"))
    patterns = {row.votes: row.n for row in looked.groupBy("found.votes").agg(F.count("*").alias("n")).collect()}
    if not patterns:
        return LinearScorer({}, 50.0, np.zeros(0))
    posterior = label_model(patterns)
    n_low = sum(n for name, n in patterns.items() if "0" in name)
    of_low, of_rest = (sample_rows / 2 / max(n, 1) for n in (n_low, sum(patterns.values()) - n_low))
    part = F.when(F.contains("found.votes", F.lit("0")), of_low).otherwise(of_rest)
    rows = looked.filter(F.col("at") < max(of_low, of_rest)).filter(F.col("at") < part).select("found.*").collect()
    return fit([np.array(row.slots) for row in rows], np.array([posterior[row.votes] for row in rows]))


def quality_score(text: Column, scorer: LinearScorer) -> Column:
    """The probability, 0 to 1, that a whole text is of high quality. Null and wordless texts are scored too."""
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shapes = _Shapes()
        for texts in batches:
            yield pa.array([scorer.probability({hashed(f) for f in measure(t.as_py(), shapes)[1]}) for t in texts],
                           pa.float64())

    return score(text)


def keep_good(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.5) -> DataFrame:
    """``docs`` with all their columns, without the rows that the learned scorer rejects."""
    return docs.filter(quality_score(F.col(text), learn_quality(docs, key, text)) >= least)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and keep decision of every document."""
    docs = read_raw(spark, data_dir, "documents")
    scored = docs.select("doc_id", quality_score(F.col("text"), learn_quality(docs)).alias("score"))
    return scored.withColumn("keep", F.col("score") >= 0.5)
