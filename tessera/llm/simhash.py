"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A document's fingerprint has one bit per bit of a 64-bit hash, set where more than
half of its word shingles set it. Equal fingerprints are collapsed first. Two
fingerprints within ``max_bits`` differing bits agree on at least two of
``max_bits + 2`` bit blocks, so each fingerprint is dealt to one cell per pair of
blocks and no link can be missed. Inside a cell, a table of Hamming distances to
reference fingerprints (pivots) discards pairs: by the triangle inequality a pair
within ``max_bits`` differs by at most that much in every pivot coordinate. What
survives is verified on the fingerprints themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_raw
from .components import connected_components

BITS = 64
HASH_SEED = 42
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 24, dtype=np.uint64)
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_LAGS = 32


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The unsigned fingerprint of one text; 0 if it is null or has no words."""
    words = text.encode().translate(_LOWER).split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    size = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[:-1]))[:len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, (ends[size - 1:] - 1).tolist())],
                      dtype="<u8")
    counts = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        block = hashes[part:part + (1 << 16)]
        counts += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little")


def fingerprint(text: Column, shingle_words: int = 5) -> Column:
    """The SimHash of ``text`` as a bigint holding its 64 bits.

    ASCII letters are lower-cased and words are split at ASCII white space. A text of
    fewer words than a shingle is one shingle; a null or wordless text gives 0.
    """
    @F.arrow_udf("bigint")
    def of_texts(texts: pa.Array) -> pa.Array:
        prints = np.array([text_fingerprint(t.as_py(), shingle_words) for t in texts], dtype=np.uint64)
        return pa.array(prints.view(np.int64))

    return of_texts(text)


def _neighbours(prints: np.ndarray, table: np.ndarray, i: np.ndarray, j: np.ndarray, max_bits: int) -> np.ndarray:
    """Which pairs (i, j) are within ``max_bits``: pivot coordinates first, then the bits."""
    near = np.flatnonzero((np.abs(table[i] - table[j]) <= max_bits).all(axis=1))
    i, j = (np.broadcast_to(x, np.broadcast_shapes(np.shape(i), np.shape(j)))[near] for x in (i, j))
    return near[np.bitwise_count(prints[i] ^ prints[j]) <= max_bits]


def _spanning_links(cell: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs that connect, within each run of equal ``cell``, all that its links connect.

    Small cells compare all their pairs. A cell of many members is searched outwards from
    one member at a time against those not yet reached, so a dense group of near copies
    costs about one comparison per member and gives one link per member.
    """
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    edges = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1], [True])))
    sizes = np.diff(edges)
    end_of = np.repeat(edges[1:], sizes)
    small = np.repeat(sizes <= _LAGS, sizes)
    left, right = [], []
    for lag in range(1, _LAGS):
        i = np.flatnonzero(small & (np.arange(len(cell)) + lag < end_of))
        if not len(i):
            break
        hit = _neighbours(prints, table, i, i + lag, max_bits)
        left.append(i[hit])
        right.append(i[hit] + lag)
    for start, size in zip(edges[:-1][sizes > _LAGS].tolist(), sizes[sizes > _LAGS].tolist()):
        waiting = np.arange(start, start + size)
        reached: list[int] = []
        while len(waiting):
            if not reached:
                reached, waiting = [int(waiting[0])], waiting[1:]
                continue
            centre = reached.pop()
            hit = _neighbours(prints, table, np.array(centre), waiting, max_bits)
            found = waiting[hit]
            left.append(np.full(len(found), centre))
            right.append(found)
            reached.extend(found.tolist())
            waiting = np.delete(waiting, hit)
    none = [np.empty(0, np.int64)]
    return np.concatenate(left or none), np.concatenate(right or none)


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` between ids of ``prints(id, fp)`` (distinct fingerprints).

    The links connect everything that all pairs of at most ``max_bits`` differing bits
    would connect; inside large cells only connecting links are returned, not all pairs.
    """
    blocks = np.array_split(np.arange(BITS), max_bits + 2)
    masks = [sum(1 << int(bit) for block in pair for bit in block) for pair in combinations(blocks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    cells = F.array(*[F.struct(F.lit(k).cast("long").alias("grid"), F.col("fp").bitwiseAND(F.lit(m)).alias("part"))
                      for k, m in enumerate(signed)])
    dealt = (prints.select("id", "fp", F.inline(cells)).repartition("grid", "part")
             .sortWithinPartitions("grid", "part", "fp"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = np.stack([batch.column(k).to_numpy(zero_copy_only=False)
                             for k in ("grid", "part", "fp", "id")])
            rows = rows if held is None else np.concatenate((held, rows), axis=1)
            last = np.flatnonzero((rows[0] != rows[0, -1]) | (rows[1] != rows[1, -1])) if rows.shape[1] else []
            cut = last[-1] + 1 if len(last) else 0
            held = rows[:, cut:]
            yield from linked(rows[:, :cut])
        if held is not None:
            yield from linked(held)

    def linked(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        if rows.shape[1] > 1:
            new = np.concatenate(([True], (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)))
            i, j = _spanning_links(np.cumsum(new), rows[2].view(np.uint64), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(rows[3, i]), pa.array(rows[3, j])], names=["a", "b"])

    return dealt.mapInArrow(link, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, max_bits: int = 3,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, fp, component_id)`` per document; the component is its smallest reachable key.

    Only ``key`` (an integer) and ``text`` are read, so other columns never clash. Null and
    wordless texts share fingerprint 0 and are linked like any other. Repeated rows each keep
    their row. A row with a null key stays, with the component of the keys that share its
    fingerprint (null if there are none). An empty table gives an empty result.
    """
    prints = docs.select(F.col(key).cast("long").alias("id"),
                         fingerprint(F.col(text), shingle_words).alias("fp")).checkpoint()
    unique = prints.filter("id is not null").groupBy("fp").agg(F.min("id").alias("id")).checkpoint()
    parts = connected_components(fingerprint_links(unique, max_bits))
    classes = (unique.join(parts, unique.id == parts.node, "left")
               .select(F.col("fp").alias("class_fp"), F.coalesce("component", "id").alias("component_id")))
    return (prints.join(classes, F.col("fp") == F.col("class_fp"), "left")
            .select(F.col("id").alias(key), "fp", "component_id"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate class of every document, on four-word
    shingles and up to four differing bits."""
    found = near_duplicates(read_raw(spark, data_dir, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
