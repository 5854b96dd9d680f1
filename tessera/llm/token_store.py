"""Token ids in raw binary shards with a keyed index.

Below ``shards``, one file per shard, written by Spark's own file writer and committer:

- payload: the ids of all documents in key order, little-endian unsigned integers of
  ``item`` bytes (2 if the vocabulary allows it, else 4), each document closed by the end id;
- index: a minimal perfect hash of the shard's distinct keys, and per slot the key's
  fingerprint, the number of its first document and of documents with that key; then the
  payload position of every document;
- a fixed tail that says where these parts lie, and one more end id.

Below ``directory``, a table of the shards' lowest and highest keys and numbers of ids.

A key is found in constant time: the directory names its shard, a hash its slot; compare the
fingerprint, read the position. The fingerprint is a reversible mix of the key's 64 bits, so an
absent key is never taken for a stored one.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain
from typing import NamedTuple
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import scratch_path
from ..sources.tables import read_raw

MAGIC = 0x31305849444E4B54
TAIL = np.dtype([("shard", "<u8"), ("item", "<u8"), ("payload", "<u8"), ("docs", "<u8"), ("unkeyed", "<u8"),
                 ("keys", "<u8"), ("levels", "<u8"), ("magic", "<u8")])
_REMEMBERED = 400_000
# ASCII signs but the apostrophe, with which the tokenizer splits off endings.
_SIGNS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit keys (multiply and xor-shift steps)."""
    x = keys.astype(np.int64).view(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _places(prints: np.ndarray, level: int, size: int) -> np.ndarray:
    return (fingerprints(prints + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)


class PerfectHash(NamedTuple):
    """A minimal perfect hash: a key's slot is the rank of the first set bit it meets, level by level."""

    sizes: np.ndarray  # places on each level, multiples of 64
    words: np.ndarray  # the bits of all levels, 64 to a word
    ranks: np.ndarray  # set bits before each word

    @classmethod
    def over(cls, prints: np.ndarray) -> PerfectHash:
        """On each level a key that has its place to itself sets the bit; the others go to the next."""
        levels = []
        while len(prints):
            size = -(-2 * len(prints) // 64) * 64
            places = _places(prints, len(levels), size)
            alone = np.bincount(places, minlength=size) == 1
            levels.append(alone)
            prints = prints[~alone[places]]
        bits = np.concatenate([np.zeros(0, bool), *levels])
        words = np.packbits(bits, bitorder="little").view("<u8")
        counts = np.bitwise_count(words).astype(np.int64)
        return cls(np.array([len(level) for level in levels], "<u8"), words, (np.cumsum(counts) - counts).astype("<u8"))

    def slots(self, prints: np.ndarray) -> np.ndarray:
        """The slot of every fingerprint; -1 where no level has a bit for it. Reads one word a level and key."""
        found, open_, base = np.full(len(prints), -1), np.arange(len(prints)), 0
        for number, size in enumerate(self.sizes.tolist()):
            place = base + _places(prints[open_], number, size)
            word, bit = self.words[place >> 6], np.uint64(1) << (place & 63).astype(np.uint64)
            hit = (word & bit) > 0
            rank = self.ranks[place >> 6].astype(np.int64) + np.bitwise_count(word & (bit - np.uint64(1)))
            found[open_[hit]] = rank[hit]
            open_, base = open_[~hit], base + size
        return found


def index_bytes(keys: list[int | None], lengths: list[int], item: int, shard: int) -> bytes:
    """The index and tail of a shard whose documents, in order, have these keys and id counts."""
    unkeyed = sum(k is None for k in keys)
    distinct, first, copies = np.unique(np.array(keys[unkeyed:], np.int64), return_index=True, return_counts=True)
    prints = fingerprints(distinct)
    index = PerfectHash.over(prints)
    order = np.argsort(index.slots(prints))
    starts = np.cumsum([0, *lengths]).astype("<u8")
    tail = np.array([(shard, item, int(starts[-1]) * item, len(keys), unkeyed, len(distinct), len(index.sizes), MAGIC)], TAIL)
    parts = [*index, prints[order].astype("<u8"), (first[order] + unkeyed).astype("<u8"), copies[order].astype("<u8"), starts, tail]
    return b"".join(part.tobytes() for part in parts)


class Shard:
    """One shard file's content, with keyed access to its documents."""

    def __init__(self, content: bytes):
        item = next((i for i in (2, 4) if self._tail(content, i)["magic"] == MAGIC), None)
        if item is None:
            raise ValueError("not a token shard: its tail is missing")
        self.tail = self._tail(content, item)
        self.ids = np.frombuffer(content, f"<u{item}", int(self.tail["payload"]) // item)
        at = int(self.tail["payload"])

        def take(count: int, kind: str = "<u8") -> np.ndarray:
            nonlocal at
            part = np.frombuffer(content, kind, count, at)
            at += part.nbytes
            return part

        keys, docs = int(self.tail["keys"]), int(self.tail["docs"])
        sizes = take(int(self.tail["levels"]))
        words = int(sizes.sum()) // 64
        self.index = PerfectHash(sizes, take(words), take(words))
        self.prints, self.first, self.copies = take(keys), take(keys).astype(np.int64), take(keys).astype(np.int64)
        self.starts = take(docs + 1).astype(np.int64)

    @staticmethod
    def _tail(content: bytes, item: int) -> np.void:
        at = len(content) - item - TAIL.itemsize
        return np.frombuffer(content, TAIL, 1, at)[0] if at >= 0 else np.zeros(1, TAIL)[0]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each distinct key asked for, the documents it has here: positions in ``keys``, document numbers."""
        prints = fingerprints(keys)
        slot = self.index.slots(prints)
        known = np.flatnonzero(slot >= 0)
        known = known[self.prints[slot[known]] == prints[known]]
        copies = self.copies[slot[known]]
        within = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        return np.repeat(known, copies), np.repeat(self.first[slot[known]], copies) + within

    def keys(self) -> np.ndarray:
        """All distinct keys, from their fingerprints, in slot order."""
        x = self.prints.copy()
        for shift, factor in ((31, 0x319642B2D24D8EC3), (27, 0x96DE1B173F119089), (30, 1)):
            y = x
            for _ in range(64 // shift):
                y = x ^ (y >> np.uint64(shift))
            x = y * np.uint64(factor)
        return x.view(np.int64)


class WordEncoder:
    """Ids of texts, word by word (a word has no spaces or line feeds), as ``item``-byte integers.

    The first words met, mostly the frequent ones, are remembered. The letters and signs of the
    others are encoded together, many in one text, and told apart by the vocabulary entries that
    end a word part.
    """

    def __init__(self, rules: str, item: int):
        self.tokenizer = Tokenizer.from_str(rules)
        self.tokenizer.encode_special_tokens = True
        self.kind, self.item = f"<u{item}", item
        self.known: dict[str, bytes] = {"": b""}
        self.closes = np.zeros(self.tokenizer.get_vocab_size(), bool)
        suffix = json.loads(rules)["model"].get("end_of_word_suffix") or "\0"
        self.closes[[number for entry, number in self.tokenizer.get_vocab().items() if entry.endswith(suffix)]] = True

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.kind)

    @staticmethod
    def _parts(word: str) -> list[str]:
        """The letters of a plain word and the signs after them, which the tokenizer splits; none if unsure."""
        letters = word.rstrip(_SIGNS)
        if letters.isascii():
            letters = letters.lower()
        if letters and not (letters.lower().isalpha() and is_normalized("NFC", letters)):
            return []
        return [part for part in (letters, word[len(letters):]) if part]

    def _encode_together(self, parts: list[str]) -> dict[str, bytes]:
        ids = self._ids(" ".join(parts))
        ends = np.flatnonzero(self.closes[ids]) + 1
        if len(ends) != len(parts):
            return {part: self._ids(part).tobytes() for part in parts}
        raw, places = ids.tobytes(), [0, *(ends * self.item).tolist()]
        return {part: raw[a:b] for part, a, b in zip(parts, places, places[1:])}

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [text.replace("\n", " ").split(" ") for text in texts]
        new = {word: self._parts(word) for word in dict.fromkeys(chain.from_iterable(split)) if word not in self.known}
        parts = [part for part in dict.fromkeys(chain.from_iterable(new.values())) if part not in self.known]
        for at in range(0, len(parts), 200):
            self.known |= self._encode_together(parts[at:at + 200])
        for word, own in new.items():
            self.known[word] = b"".join([self.known[part] for part in own]) if own else self._ids(word).tobytes()
        rows = [b"".join(map(self.known.__getitem__, words)) for words in split]
        while len(self.known) > _REMEMBERED:
            self.known.popitem()
        return rows


@lru_cache(maxsize=1)
def _encoder(rules: str, item: int) -> WordEncoder:
    """One encoder per worker process, so that its words outlive a task."""
    return WordEncoder(rules, item)


def write_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id",
                 text: str = "text", shards: int | None = None) -> None:
    """Encode every whole text and write the shards to the new folder ``path``, in key order.

    ``tokenizer`` is a tokenizer file whose pre-tokens never span white space. Strings of
    special tokens inside a text are ordinary text. A null or empty text has only the end id.
    Rows with a null key come first and can be read but not looked up; rows with a repeated
    key are all kept and found together. Other columns are not read. An empty table gives
    one empty shard or none. Without ``shards`` the session's shuffle partitions decide; each
    must fit a task's memory.
    """
    with open(tokenizer) as f:
        rules = f.read()
    item = 2 if Tokenizer.from_str(rules).get_vocab_size() <= 1 << 16 else 4
    end = end_id.to_bytes(item, "little")
    if max(end) > 127:
        raise ValueError(f"end id {end_id} can't close a row: its bytes must be below 128")
    columns = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    spread = columns.repartitionByRange(shards, "key") if shards else columns.repartitionByRange("key")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(rules, item)
        keys: list[int | None] = []
        lengths: list[int] = []
        for batch in batches:
            texts = batch.column("text")
            rows = [row for at in range(0, len(texts), 500)
                    for row in encoder.encode([t or "" for t in texts.slice(at, 500).to_pylist()])]
            keys += batch.column("key").to_pylist()
            lengths += [len(row) // item + 1 for row in rows]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), pa.nulls(len(rows), entry)],
                                             names=["value", "entry"])
        shard = TaskContext.get().partitionId()
        known = [k for k in keys if k is not None]
        about = {"shard": shard, "tokens": sum(lengths), "low": min(known, default=None), "high": max(known, default=None)}
        yield pa.RecordBatch.from_arrays([pa.array([index_bytes(keys, lengths, item, shard)], pa.binary()),
                                          pa.array([about], entry)], names=["value", "entry"])

    entry = pa.struct([(name, pa.int64()) for name in ("shard", "tokens", "low", "high")])
    written = Observation()
    # The writer closes each row with the line separator, which here is the end id.
    (spread.sortWithinPartitions("key")
     .mapInArrow(encode, "value binary, entry struct<shard: bigint, tokens: bigint, low: bigint, high: bigint>")
     .observe(written, F.to_json(F.collect_list("entry")).alias("entries"))
     .select(F.col("value").cast("string")).write.option("lineSep", end.decode("ascii")).text(f"{path}/shards"))
    # One entry a shard; a task that ran twice reports twice.
    entries = sorted({tuple(map(one.get, entry.names)) for one in json.loads(written.get["entries"])})
    starts = accumulate((tokens for _, tokens, _, _ in entries), initial=0)
    rows = [(shard, start, low, high) for (shard, _, low, high), start in zip(entries, starts)]
    (docs.sparkSession.createDataFrame(rows, "shard bigint, base bigint, low bigint, high bigint")
     .coalesce(1).write.parquet(f"{path}/directory"))


def read_shards(spark: SparkSession, path: str, wanted: list[int] | None = None) -> DataFrame:
    """``(key, start, n_tokens, ids)`` of every stored document, or of those with ``wanted`` keys.

    ``start`` counts the ids of all documents before it over all shards; ``ids`` holds its ids,
    end id included, as little-endian unsigned 32-bit integers. Each document is found through
    the index by its key. Only shards whose range of keys holds a wanted one are opened; Spark
    loads such a file as a whole, so many small shards suit lookups best.
    """
    directory = spark.read.parquet(f"{path}/directory")
    files = "part-*"
    if wanted is not None:
        asked_for = np.unique(np.array(wanted, np.int64))
        ranges = directory.filter("low IS NOT NULL").collect()
        holds = [r.shard for r in ranges
                 if np.searchsorted(asked_for, r.low) < np.searchsorted(asked_for, r.high, side="right")]
        files = "part-{%s}-*" % ",".join(f"{shard:05d}" for shard in holds) if holds else "none"

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in chain.from_iterable(batch.column("content") for batch in batches):
            shard = Shard(content.as_buffer())
            keys = shard.keys() if wanted is None else asked_for
            asked, number = shard.find(keys)
            unkeyed = int(shard.tail["unkeyed"]) if wanted is None else 0
            number = np.concatenate((np.arange(unkeyed), number))
            key = pa.concat_arrays([pa.nulls(unkeyed, pa.int64()), pa.array(keys[asked])])
            for at in range(0, len(number), 2000):
                part = number[at:at + 2000]
                start, size = shard.starts[part], shard.starts[part + 1] - shard.starts[part]
                ids = [shard.ids[a:a + n].astype("<u4").tobytes() for a, n in zip(start.tolist(), size.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(part), int(shard.tail["shard"]))), key[at:at + 2000], pa.array(start),
                     pa.array(size), pa.array(ids, pa.binary())], names=["shard", "key", "place", "n_tokens", "ids"])

    stored = (spark.read.format("binaryFile").option("pathGlobFilter", files).load(f"{path}/shards").select("content")
              .mapInArrow(documents, "shard bigint, key bigint, place bigint, n_tokens bigint, ids binary"))
    return stored.join(F.broadcast(directory), "shard").select(
        "key", (F.col("base") + F.col("place")).alias("start"), "n_tokens", "ids")


def document_token_shards(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode all documents into token shards, read these back, and describe each document's ids.

    ``tokenizer`` is by default ``word_bpe_49k.json`` in the folder TOKENIZER_DIR. The shards stay
    below the shared checkpoint folder.
    """
    path = scratch_path(spark, "token-shards")
    rules = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_shards(read_raw(spark, data_dir, "documents"), path, rules, end_id=1)
    return read_shards(spark, path).select(F.col("key").alias("doc_id"), "start", "n_tokens",
                                           F.crc32("ids").alias("ids_crc32"))
