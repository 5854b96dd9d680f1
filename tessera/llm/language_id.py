"""Language identification with hyperdimensional profiles.

Every letter has a random vector of signs. A letter n-gram's vector binds (multiplies) the
vectors of its letters, each permuted by its place in the n-gram; a text's vector bundles
(sums) those of all its n-grams, and a language's prototype bundles its training texts. A
text gets the language whose prototype has the highest cosine with the text's vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_raw

DIMENSIONS = 1024
GRAM = 3
SYMBOLS = 64
UNKNOWN = "und"
_REMEMBERED = 16_384


@lru_cache(maxsize=1)
def _symbol_table() -> np.ndarray:
    """Code point to symbol: 0 ends a word, a-z have their own, other letters share the rest."""
    table = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            low = ord(char.lower()[0])
            table[code] = low - 96 if 97 <= low <= 122 else 27 + low % (SYMBOLS - 27)
    return table


class GramVectors:
    """Vectors of n-gram codes, made when first met; a bounded number is kept."""

    def __init__(self):
        letters = np.random.default_rng(11).choice(np.array([-1, 1], np.float32), (SYMBOLS, DIMENSIONS))
        self.letters = [np.roll(letters, place, axis=1) for place in range(GRAM)]
        self.place = np.full(SYMBOLS ** GRAM, -1, np.int32)
        self.kept = np.empty((_REMEMBERED, DIMENSIONS), np.float32)
        self.used = 0

    def make(self, codes: np.ndarray) -> np.ndarray:
        bound = np.ones((len(codes), DIMENSIONS), np.float32)
        for place in range(GRAM):
            bound *= self.letters[place][codes // SYMBOLS ** place % SYMBOLS]
        return bound

    def bundle(self, codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The sum of the codes' vectors, each ``counts`` times."""
        new = codes[self.place[codes] < 0][:_REMEMBERED - self.used]
        if len(new):
            self.kept[self.used:self.used + len(new)] = self.make(new)
            self.place[new] = np.arange(self.used, self.used + len(new))
            self.used += len(new)
        place, counts = self.place[codes], counts.astype(np.float32)
        known = place >= 0
        total = counts[known] @ self.kept[place[known]]
        return total if known.all() else total + counts[~known] @ self.make(codes[~known])


def text_vector(text: str | None, grams: GramVectors) -> np.ndarray | None:
    """The unit vector of a whole text; None if it has no letters."""
    symbols = _symbol_table()[np.frombuffer((text or "").encode("utf-32-le"), np.uint32)].astype(np.int64)
    if not symbols.any():
        return None
    symbols = np.concatenate(([0], symbols, [0]))
    symbols = symbols[(symbols != 0) | (np.concatenate(([1], symbols[:-1])) != 0)]  # one gap between words
    size = len(symbols) - GRAM + 1
    codes, counts = np.unique(sum(symbols[place:place + size] * SYMBOLS ** place for place in range(GRAM)),
                              return_counts=True)
    # By the root of its count, so that a line repeated often doesn't drown the rest of the text.
    vector = grams.bundle(codes, np.sqrt(counts)).astype(np.float64)
    length = np.sqrt(vector @ vector)
    return vector / length if length else None


def learn_prototypes(texts: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """A unit prototype per non-null ``lang`` from all rows of ``texts``.

    Each task bundles its rows per language; the driver receives one sum per language. Texts
    without letters are passed over. An empty table gives no prototypes.
    """
    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, sums = GramVectors(), {}
        for batch in batches:
            for body, name in zip(batch.column("text"), batch.column("lang").to_pylist()):
                vector = text_vector(body.as_py(), grams)
                if vector is not None:
                    sums[name] = sums.get(name, 0) + vector
        rows = [(name, place, float(value)) for name, total in sums.items() for place, value in enumerate(total)]
        names, places, values = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array(places, pa.int32()), pa.array(values, pa.float64())],
            names=["lang", "place", "value"])

    known = texts.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).filter("lang is not null")
    sums = (known.mapInArrow(bundle, "lang string, place int, value double").groupBy("lang", "place")
            .agg(F.sum("value").alias("value")).groupBy("lang")
            .agg(F.array_sort(F.collect_list(F.struct("place", "value"))).value.alias("total")))
    found = {row.lang: np.array(row.total) for row in sums.orderBy("lang").toLocalIterator()}
    return {name: total / np.sqrt(total @ total) for name, total in found.items()}


def predict_language(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """``lang`` and ``score`` (the cosine, at least 0) of every whole text.

    Null texts and texts without letters get ``und`` and 0, as does every text if there are no
    prototypes. Equal cosines go to the first language by name.
    """
    names = sorted(prototypes)
    matrix = np.array([prototypes[name] for name in names]).reshape(len(names), DIMENSIONS)

    @F.arrow_udf("struct<lang:string, score:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        grams = GramVectors()
        for texts in batches:
            langs, scores = [], []
            for body in texts:
                vector = text_vector(body.as_py(), grams) if names else None
                cosines = matrix @ vector if vector is not None else np.zeros(1)
                best = int(cosines.argmax())
                langs.append(names[best] if vector is not None else UNKNOWN)
                scores.append(min(max(float(cosines[best]), 0.0), 1.0))
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             names=["lang", "score"])

    return predict(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a quarter of the ids is held out from learning."""
    docs = read_raw(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = predict_language(F.col("text"), learn_prototypes(docs.filter(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
