"""Spelling variants: words one edit apart, found by search schemes over an FM-index.

A single edit leaves one half of a word intact. A search therefore matches one half exactly and
extends across the other while it allows one error: to the right of an intact first half, and to
the left of an intact second half. The index that makes both possible is a pair of FM-indexes over
the delimited vocabulary, one for each direction. A partial match is an interval of suffix ranks,
and extending it by a letter takes two look-ups in a table of letter counts.

Words that share an intact half agree in their first or last letters. The vocabulary is dealt out by
these letters, so each task indexes and searches a bounded part of it. Letters shared by very many
words are indexed in several blocks, and each word is looked up in all of them.
"""

from __future__ import annotations

import math
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_raw

LETTERS = r"A-Za-zÀ-ÿ"
# Letters held by one index at the least; a letter count of every position is kept for each of them.
INDEX_LETTERS = 300_000
# Words searched at a time.
BATCH_WORDS = 8192


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``text``, small non-negative codes, in sorted order."""
    width = int(text.max()).bit_length() + 1
    step = 62 // width
    key = np.zeros(len(text), np.int64)
    for ahead in range(step):
        key <<= width
        key[:len(text) - ahead] += text[ahead:] + 1
    while True:
        order = np.argsort(key)
        ranks = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
        if ranks[-1] == len(text) - 1:
            return order
        key[order] = ranks
        later = np.zeros(len(text), np.int64)
        later[:-step] = key[step:] + 1
        key = key * (len(text) + 1) + later
        step *= 2


class DelimitedIndex:
    """FM-index over words between delimiters (code 0); matches grow by one letter at a time."""

    def __init__(self, text: np.ndarray, letters: int):
        self.order = suffix_order(text)
        before = text[self.order - 1]
        self.counts = np.zeros((len(text) + 1, letters), np.int32)
        self.counts[np.arange(1, len(text) + 1), before] = 1
        np.cumsum(self.counts, axis=0, out=self.counts)
        self.first = np.concatenate([[0], np.cumsum(self.counts[-1])])
        self.word = np.cumsum(text == 0) - 1

    def extend(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank intervals after one more letter each; empty where it does not follow."""
        return self.first[letter] + self.counts[low, letter], self.first[letter] + self.counts[high, letter]

    def choices(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, letter) for every letter, delimiters aside, that can follow an interval."""
        row, letter = np.nonzero(self.counts[high, 1:] > self.counts[low, 1:])
        return row, letter + 1


def _one_edit(index: DelimitedIndex, codes: np.ndarray, start: np.ndarray, length: np.ndarray,
              intact: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(asked word, indexed word) exactly one edit apart whose first ``intact`` letters are equal."""
    found = []
    exact = (asked, np.full(len(asked), index.first[0]), np.full(len(asked), index.first[1]))
    edited = tuple(np.zeros(0, np.int64) for _ in range(3))
    place = 0
    while len(exact[0]) or len(edited[0]):
        word, low, high = exact
        open_ = place >= intact[word]
        row, letter = index.choices(low[open_], high[open_])
        source = np.flatnonzero(open_)[row]
        lows, highs = index.extend(low[source], high[source], letter)
        words = word[source]
        ended = length[words] <= place
        other = ~ended & (codes[np.minimum(start[words] + place, len(codes) - 1)] != letter)
        # An inserted letter stands before the current one; a replaced or deleted one takes its place.
        edited = tuple(np.concatenate(p) for p in zip(edited, (words, lows, highs)))
        skipped = open_ & (length[word] > place)
        following = [(words[other], lows[other], highs[other]), (word[skipped], low[skipped], high[skipped])]

        word, low, high = edited
        ended = length[word] <= place
        lows, highs = index.extend(low[ended], high[ended], np.zeros(ended.sum(), np.int64))
        whole = lows < highs
        found.append((word[ended][whole], index.word[index.order[lows[whole]]]))
        going = []
        for word, low, high in (tuple(p[~ended] for p in edited), tuple(p[length[exact[0]] > place] for p in exact)):
            low, high = index.extend(low, high, codes[start[word] + place])
            alive = low < high
            going.append((word[alive], low[alive], high[alive]))
        edited = tuple(np.concatenate(p) for p in zip(going[0], *following))
        exact = going[1]
        place += 1
    return tuple(np.concatenate(p) for p in zip(*found))


def _best_near(table: pa.Table) -> pa.Table:
    """Per word: how many indexed words are near, and the commonest of them."""
    forward = table["forward"][0].as_py()
    # A word stands here once for each block of its letters, and is in the index of one of them at most.
    table = table.group_by("word").aggregate([("n", "min"), ("held", "max")]).sort_by("word")
    words, n = table["word"].to_pylist(), table["n_min"].to_numpy()
    held = np.flatnonzero(table["held_max"].to_numpy(zero_copy_only=False))
    length = np.array([len(word) for word in words])
    read = words if forward else [word[::-1] for word in words]
    points = np.frombuffer("".join(read).encode("utf-32-le"), np.uint32)
    alphabet, codes = np.unique(points, return_inverse=True)
    codes, start = codes + 1, np.cumsum(length) - length
    # The text is searched from its end, so words stand in it against their reading direction.
    text = np.zeros(length[held].sum() + len(held) + 1, np.int64)
    at = np.cumsum(length[held] + 1)
    owner = np.repeat(np.arange(len(held)), length[held])
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(length[held]) - length[held], length[held])
    text[at[owner] - 1 - offset] = codes[start[held][owner] + offset]
    index = DelimitedIndex(text, len(alphabet) + 1)
    half = length // 2
    counted, best = np.zeros(len(words), np.int64), np.full(len(words), -1)
    for begin in range(0, len(words), BATCH_WORDS):
        asked = np.arange(begin, min(begin + BATCH_WORDS, len(words)))
        a, b = _one_edit(index, codes, start, length, half if forward else length - half, asked)
        a, b = np.divmod(np.unique(a * len(words) + held[b]), len(words))
        if not forward:
            # Those with an intact first half are found from the other side.
            same = np.array([words[x][:half[x]] == words[y][:half[x]] for x, y in zip(a, b)], bool)
            a, b = a[~same], b[~same]
        np.add.at(counted, a, 1)
        ranked = np.lexsort((b, -n[b], a))
        a, firsts = np.unique(a[ranked], return_index=True)
        best[a] = b[ranked][firsts]
    near = np.flatnonzero(counted)
    chosen = pa.array(best[near])
    return pa.table({"word": table["word"].take(pa.array(near)), "n_near": counted[near],
                     "near_n": n[best[near]], "near": table["word"].take(chosen)}).cast(_NEAR_ARROW)


_NEAR = "word string, n_near bigint, near_n bigint, near string"
_NEAR_ARROW = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("near_n", pa.int64()), ("near", pa.string())])


def near_words(words: DataFrame, shortest: int) -> DataFrame:
    """``(word, n_near, near_n, near)`` for each of the distinct ``words(word, n)`` with words one edit away.

    ``near`` is the one with the largest ``near_n``, the first in code-point order among equals. All
    words have at least ``shortest`` letters.
    """
    sides = []
    for forward, key in ((True, F.substring("word", 1, shortest // 2)),
                         (False, F.expr(f"right(word, {shortest - shortest // 2})"))):
        keyed = words.select("word", "n", key.alias("key"))
        # Only letters that fill more than one index are listed, one for every INDEX_LETTERS of the vocabulary at most.
        crowded = keyed.groupBy("key").agg(
            F.ceil(F.sum(F.length("word") + 1) / INDEX_LETTERS).cast("int").alias("blocks")).where("blocks > 1")
        dealt = keyed.join(F.broadcast(crowded), "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).select(
            "word", "n", "key", F.pmod(F.xxhash64("word"), "blocks").alias("own"),
            F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
        sides.append(dealt.select("word", "n", F.lit(forward).alias("forward"), (F.col("own") == F.col("block")).alias("held"),
                                  F.xxhash64("key", "block").alias("part")))
    letters = words.agg(F.sum(F.length("word") + 1)).first()[0] or 0
    parts = math.ceil(letters / INDEX_LETTERS) + 1
    dealt = sides[0].unionByName(sides[1]).withColumn("part", F.pmod("part", F.lit(parts)))
    found = dealt.groupBy("forward", "part").applyInArrow(_best_near, _NEAR)
    best = F.min(F.struct(F.negative("near_n").alias("rarity"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.negative("best.rarity").alias("near_n"), "best.near")


def spelling_variants(words: DataFrame, shortest: int = 7, times: int = 10) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for each of the distinct ``words(word, n)``.

    The ``form`` of a word is its commonest near word, if that occurs at least ``times`` as often;
    ``root`` follows forms to the last one and is the word itself without any. Words are near if
    they differ by one inserted, deleted or replaced code point. Null words and words shorter than
    ``shortest`` code points are left out. An empty table gives an empty result.
    """
    words = words.where(F.length("word") >= shortest).select("word", "n").checkpoint()
    near = near_words(words, shortest)
    fits = F.col("near_n") >= times * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", F.when(fits, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(fits, F.col("near_n")).alias("form_n")).checkpoint()
    # Each form is ``times`` as common as the word before it, so chains are short; every join doubles the way.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    longest = math.log(max(words.agg(F.max("n")).first()[0] or 1, 2), times) + 1
    for _ in range(math.ceil(math.log2(longest))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def long_runs(text: Column, shortest: int) -> Column:
    """All maximal runs of at least ``shortest`` letters in a text."""
    return F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))


def document_spellings(spark: SparkSession, data_dir: str, shortest: int = 7, misprint_every: int = 31) -> DataFrame:
    """Spelling variants among the words of all stored documents, made harder by dropped letters.

    Only A-Z are lower-cased. A run whose checksum, taken with its document's id, is divisible by
    ``misprint_every`` loses one letter first. Words occur at least twice.
    """
    runs = read_raw(spark, data_dir, "documents").select("doc_id", F.explode(long_runs(F.col("text"), shortest)).alias("run"))
    runs = runs.select("doc_id", F.translate("run", string.ascii_uppercase, string.ascii_lowercase).alias("run"))
    runs = runs.select("run", F.crc32(F.concat_ws(":", F.col("doc_id").cast("string"), "run")).alias("h"))
    lost = (F.col("h") % F.length("run")).cast("int")
    word = F.when(F.col("h") % misprint_every == 0,
                  F.concat(F.col("run").substr(F.lit(1), lost), F.col("run").substr(lost + 2, F.length("run"))))
    words = runs.select(F.coalesce(word, "run").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return spelling_variants(words.where("n >= 2"), shortest)
