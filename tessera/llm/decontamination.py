"""Removal of documents that repeat benchmark passages, by suffix arrays.

The words of the documents in each task's batches are numbered and their suffixes sorted.
Every suffix of every benchmark item is binary-searched in that array; the range found
holds all places where at least a window of it occurs verbatim. Neighbouring places on the
same diagonal are one longer match, reported with its location. Only suffixes that start
with a run of benchmark words can match, so only those are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_raw

WINDOW = 13
BLOCK_WORDS = 2_000_000
# Texts per suffix array, to bound a task's memory.
ARRAY_TEXTS = 1000
# ASCII letters in lower case, digits and all other bytes from 0x80 on are kept; the rest splits words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                    for b in range(256))
FOUND = ("struct<n_words:bigint, spans:array<struct<first:bigint, last:bigint>>, "
         "matches:array<struct<item:string, item_word:bigint, word:bigint, words:bigint>>>")


def words_of(text: str | None) -> list[bytes]:
    return text.encode().translate(_WORD_BYTES).split() if text else []


class BenchmarkSuffixes:
    """The items of one benchmark block as sorted-array queries."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.numbers: dict[bytes, int] = {}
        self.names = [name for name, _ in items]
        self.window = window
        keys, item, place, size = [], [], [], []
        for number, (_, words) in enumerate(items):
            ids = [self.numbers.setdefault(word, len(self.numbers) + 1) for word in words]
            length = min(window, len(ids))
            for start in range(len(ids) - length + 1 if length else 0):
                keys.append(ids[start:start + length] + [0] * (window - length))
                item.append(number)
                place.append(start)
                size.append(length)
        keys = np.array(keys, np.uint32).reshape(-1, window)
        self.item, self.place, self.size = (np.array(x, np.int64) for x in (item, place, size))
        self.low = self._sortable(keys)
        after = keys.copy()
        after[np.arange(len(keys)), self.size - 1] += 1
        self.high = self._sortable(after)
        self.shortest = int(self.size.min()) if len(keys) else 0

    def _sortable(self, keys: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(keys.astype(">u4")).view(f"S{4 * self.window}").ravel()

    def number(self, words: list[bytes]) -> np.ndarray:
        """Benchmark word numbers; 0 for words that no item has."""
        get = self.numbers.get
        return np.fromiter((get(word, 0) for word in words), np.uint32, len(words))

    def search(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences in ``ids``: positions there, and which query each one is."""
        stops = np.flatnonzero(np.concatenate((ids, [0])) == 0)
        run = np.repeat(stops, np.diff(stops, prepend=-1))[:len(ids)] - np.arange(len(ids))
        starts = np.flatnonzero(run >= self.shortest) if self.shortest else stops[:0]
        padded = np.concatenate((ids, np.zeros(self.window, np.uint32)))
        suffixes = self._sortable(padded[starts[:, None] + np.arange(self.window)])
        order = np.argsort(suffixes, kind="stable")
        suffixes, starts = suffixes[order], starts[order]
        low, high = np.searchsorted(suffixes, self.low), np.searchsorted(suffixes, self.high)
        count = high - low
        query = np.repeat(np.arange(len(count)), count)
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return starts[np.repeat(low, count) + within], query


def _runs(begins_new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run, given where runs begin."""
    first = np.flatnonzero(begins_new)
    return first, np.concatenate((first[1:], [len(begins_new)]))[:len(first)] - 1


def _describe(texts: pa.Array, bench: BenchmarkSuffixes) -> list[dict]:
    """``FOUND`` of every text, from one suffix array over all of them."""
    numbered = [bench.number(words_of(text.as_py())) for text in texts]
    gap = np.zeros(1, np.uint32)
    where, query = bench.search(np.concatenate([part for ids in numbered for part in (ids, gap)] or [gap]))
    begins = np.cumsum([0, *(len(ids) + 1 for ids in numbered)])
    result = [{"n_words": len(ids), "spans": [], "matches": []} for ids in numbered]
    item, place, size = bench.item[query], bench.place[query], bench.size[query]
    order = np.lexsort((where, where - place, item))
    where, item, place, size = where[order], item[order], place[order], size[order]
    first, last = _runs((np.diff(where, prepend=-2) != 1) | (np.diff(item, prepend=-1) != 0)
                        | (np.diff(place, prepend=-2) != 1))
    where, item, place, words = where[first], item[first], place[first], where[last] + size[last] - where[first]
    order = np.lexsort((item, where))
    doc = np.searchsorted(begins, where, side="right") - 1
    for k in order.tolist():
        one, at, length = result[doc[k]], int(where[k] - begins[doc[k]]), int(words[k])
        one["matches"].append({"item": bench.names[item[k]], "item_word": int(place[k]), "word": at, "words": length})
        if one["spans"] and at <= one["spans"][-1]["last"] + 1:
            one["spans"][-1]["last"] = max(one["spans"][-1]["last"], at + length - 1)
        else:
            one["spans"].append({"first": at, "last": at + length - 1})
    return result


def _blocks(benchmark: DataFrame, key: str, text: str, window: int) -> Iterator[BenchmarkSuffixes]:
    """The benchmark as query blocks of bounded size."""
    block, held = [], 0
    for name, body in benchmark.select(F.col(key).cast("string"), F.col(text)).toLocalIterator():
        words = words_of(body)
        block.append(("" if name is None else name, words))
        held += len(words)
        if held >= BLOCK_WORDS:
            yield BenchmarkSuffixes(block, window)
            block, held = [], 0
    yield BenchmarkSuffixes(block, window)


def overlap(text: Column, benchmark: DataFrame, window: int = WINDOW, key: str = "item_id",
            item_text: str = "text") -> Column:
    """What of ``text`` repeats ``benchmark``: ``n_words``, ``n_hit`` words and the ``matches``.

    A word is hit if it lies in a verbatim occurrence of ``window`` consecutive words of an item;
    an item of fewer words must occur whole. ``matches`` lists the longest runs with the item, the
    word numbers (from 0) in the item and the text, and the length. Null and wordless texts and
    items match nothing. An item with a null key counts under the empty name. The benchmark is a
    query set: it is searched in blocks of about two million words.
    """
    def finder(bench: BenchmarkSuffixes):
        @F.arrow_udf(FOUND)
        def find(texts: pa.Array) -> pa.Array:
            kind = pa.struct([("n_words", pa.int64()),
                              ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
                              ("matches", pa.list_(pa.struct([("item", pa.string()), ("item_word", pa.int64()),
                                                              ("word", pa.int64()), ("words", pa.int64())])))])
            parts = [_describe(texts.slice(at, ARRAY_TEXTS), bench) for at in range(0, len(texts), ARRAY_TEXTS)]
            return pa.array([one for part in parts for one in part], kind)

        return find(text)

    found = F.array(*[finder(bench) for bench in _blocks(benchmark, key, item_text, window)])
    spans = F.array_sort(F.flatten(F.transform(found, lambda one: one.spans)))
    start = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(-1).cast("long").alias("last"))
    joined = F.aggregate(spans, start, lambda done, span: F.struct(
        (done.hit + F.greatest(F.lit(0), span["last"] - F.greatest(span["first"] - 1, done["last"]))).alias("hit"),
        F.greatest(done["last"], span["last"]).alias("last")))
    return F.struct(found[0].n_words.alias("n_words"), joined.hit.alias("n_hit"),
                    F.flatten(F.transform(found, lambda one: one.matches)).alias("matches"))


def is_contaminated(found: Column, part: int = 20) -> Column:
    """Whether at least one word in ``part`` is hit."""
    return (found.n_hit > 0) & (part * found.n_hit >= found.n_words)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with all their columns, without those that repeat the benchmark.

    An empty table gives an empty result; an empty benchmark removes nothing.
    """
    return docs.filter(~is_contaminated(overlap(F.col(text), benchmark)))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its words, the words hit by benchmark passages, and the items they are from."""
    found = overlap(F.col("text"), read_raw(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.col("found.matches.item")))
    return (read_raw(spark, data_dir, "documents").select("doc_id", found.alias("found"))
            .select("doc_id", "found.n_words", "found.n_hit", F.size(items).cast("long").alias("n_items"),
                    F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                    is_contaminated(F.col("found")).alias("contaminated"), "found.matches"))
