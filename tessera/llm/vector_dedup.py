"""Near-duplicate vectors by sorted projection passes.

Each pass gives every vector a signature, the signs of many random projections
strung together, and sorts all vectors of a group by it: vectors at a small angle
agree in most signs and usually come to lie close together. Every vector is then
compared with its neighbours in a window, and the pairs that pass the exact cosine
test are united over all passes. The chance to miss a pair shrinks with every pass.

In a dense run, many distinct vectors that are nearly equal, links are too many to list. A
vector that still links far from its place is compared with its whole group instead, block
by block; only its number of links and enough links to connect the blocks are passed on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_raw
from .components import connected_components

SIGNS = 48
# A vector is in a dense run if it still links after so many windows, or at the start of a
# partition after so many links.
REACH = 4
EDGE_LINKS = 8
BLOCK_ROWS = 4096


def _signatures(vectors: np.ndarray, passes: int) -> np.ndarray:
    """One integer per vector and pass; its leading bits are the first projections' signs."""
    planes = np.random.default_rng(vectors.shape[1]).standard_normal((vectors.shape[1], passes * SIGNS))
    signs = (vectors @ planes > 0).reshape(len(vectors), passes, SIGNS)
    return signs @ (1 << np.arange(SIGNS - 1, -1, -1, dtype=np.int64))


def needed_passes(rows: int, least_cosine: float, window: int, missed: float = 0.001) -> int:
    """Passes after which about the share ``missed`` of isolated pairs at ``least_cosine`` is unseen.

    Two vectors meet in a pass if their signatures agree until no more than a window of the
    group's ``rows`` is left between them, one halving for each sign.
    """
    agree = 1 - np.arccos(np.clip(least_cosine, -1, 1)) / np.pi
    met = agree ** np.log2(max(rows / window, 1))
    return int(np.ceil(np.log(missed) / np.log1p(-min(met, 1 - missed))))


def _units(values: np.ndarray) -> np.ndarray:
    """The rows of ``values``, none of them zero, at length one."""
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt(np.einsum("ij,ij->i", values, values))[:, None]


def _window_pairs(group: np.ndarray, unit: np.ndarray, fresh: int, window: int, least: float):
    """Verified pairs whose later row is at ``fresh`` or after, as row numbers.

    Every row meets its ``window`` predecessors of the same group. A row that still finds
    links at the far end of its window goes on. One that would go on beyond ``REACH`` windows
    or the first row is paired with itself, to mark it as part of a dense run.
    """
    rows, lag = np.arange(max(fresh, 1), len(group)), 0
    recent, links = np.full(len(rows), window), np.zeros(len(rows), int)
    while len(rows):
        lag += 1
        dense = rows[(recent > 0) & ((lag > REACH * window) | (rows < lag) & (links >= EDGE_LINKS))]
        yield dense, dense
        keep = (rows >= lag) & (recent > 0) & (lag <= REACH * window)
        rows, recent, links = rows[keep], recent[keep], links[keep]
        keep = group[rows] == group[rows - lag]
        rows, recent, links = rows[keep], recent[keep], links[keep]
        hit = np.einsum("ij,ij->i", unit[rows], unit[rows - lag]) >= least
        yield rows[hit] - lag, rows[hit]
        recent, links = np.where(hit, window, recent - 1), links + hit


def _forest(hits: np.ndarray) -> tuple[list[int], list[int]]:
    """Rows and columns of those true cells that connect all that ``hits`` connects."""
    rows, columns = [], []
    waiting, free = hits.any(axis=1), np.ones(hits.shape[1], bool)
    for first in np.flatnonzero(waiting).tolist():
        queue = [first] if waiting[first] else []
        waiting[first] = False
        while queue:
            row = queue.pop()
            found = np.flatnonzero(hits[row] & free)
            free[found] = False
            rows += [row] * len(found)
            columns += found.tolist()
            reached = np.flatnonzero(waiting)
            shared = hits[np.ix_(reached, found)]
            reached, shared = reached[shared.any(axis=1)], shared[shared.any(axis=1)]
            if len(reached):
                waiting[reached] = False
                rows += reached.tolist()
                columns += found[shared.argmax(axis=1)].tolist()
                queue += reached.tolist()
    return rows, columns


def dense_links(vectors: DataFrame, dense: DataFrame, least_cosine: float) -> DataFrame:
    """Links of the ``dense(id)`` rows of ``vectors(id, vector, group, copies)`` with all of their group.

    Rows ``(a, b, others)``: with a null ``b``, ``others`` is a part of the number of links of
    ``a``, copies included; otherwise ``(a, b)`` is one of the links that connect the rows. Each
    pair of blocks of a group is a unit of work of its own.
    """
    rows = (vectors.withColumn("size", F.size("vector"))
            .join(dense.withColumn("dense", F.lit(True)), "id", "left").fillna(False, "dense"))
    blocks = (rows.groupBy("group", "size").agg(F.ceil(F.count_if("dense") / BLOCK_ROWS).alias("tall"),
                                                F.ceil(F.count("*") / BLOCK_ROWS).alias("wide"))
              .filter("tall > 0"))
    rows = rows.join(F.broadcast(blocks), ["group", "size"])
    place = F.xxhash64("id")
    left = rows.filter("dense").withColumn("i", F.pmod(place, "tall")).withColumn(
        "j", F.explode(F.sequence(F.lit(0).cast("long"), F.col("wide") - 1)))
    right = rows.withColumn("j", F.pmod(place, "wide")).withColumn(
        "i", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tall") - 1)))

    def compare(block: pa.Table) -> pa.Table:
        one, other = block.filter(block.column("first")), block.filter(pc.invert(block.column("first")))
        ids, copies, units = [], [], []
        for side in (one, other):
            ids.append(side.column("id").to_numpy())
            copies.append(side.column("copies").to_numpy())
            flat = side.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
            units.append(_units(flat.astype(np.float64).reshape(len(side), -1)) if len(side) else None)
        a, b, others = [], [], []
        if len(one) and len(other):
            hits = np.concatenate([units[0][at:at + 256] @ units[1].T >= least_cosine for at in range(0, len(one), 256)])
            hits &= ids[0][:, None] != ids[1]
            loose = ~other.column("dense").to_numpy()
            a = np.concatenate((ids[0], ids[1][loose]))
            others = np.concatenate(([copies[1][row].sum() for row in hits],
                                     [copies[0][column].sum() for column in hits.T[loose]])).astype(np.int64)
            rows, columns = _forest(hits)
            a, b = np.concatenate((a, ids[0][rows])), [None] * len(a) + ids[1][columns].tolist()
            others = others.tolist() + [None] * len(rows)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "others": pa.array(others, pa.int64())})

    kept, keys = ["id", "vector", "copies", "dense"], ["group", "size", "i", "j"]
    return (left.select(*keys, *kept, F.lit(True).alias("first"))
            .unionByName(right.select(*keys, *kept, F.lit(False).alias("first")))
            .groupBy(*keys).applyInArrow(compare, "a bigint, b bigint, others bigint"))


def vector_links(vectors: DataFrame, least_cosine: float, passes: int, window: int) -> DataFrame:
    """Distinct pairs ``(a, b)``, a <= b, of ``vectors(id, vector, group)`` found in any pass.

    Both vectors of a pair have the same group and length and a cosine, in double
    precision, of at least ``least_cosine``. A pair ``(a, a)`` marks a vector in a dense run,
    whose links are not all listed.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
            flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            starts = np.cumsum(sizes) - sizes
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                found = _signatures(flat[starts[rows][:, None] + np.arange(size)], passes)
                for k in range(passes):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), k)), pa.array(found[:, k]), *batch.take(pa.array(rows)).columns],
                        names=["pass", "signature", *batch.schema.names])

    order = ["pass", "group", "size", "signature", "id"]
    columns = vectors.select("id", "vector", F.col("group").cast("long").alias("group"),
                             F.size("vector").alias("size"))
    types = dict(columns.dtypes)
    signed = columns.mapInArrow(sign, "pass bigint, signature bigint, " + ", ".join(
        f"`{c}` {types[c]}" for c in columns.columns))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple | None = None
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            width = int(sizes.max()) if len(sizes) else 0
            if not width:
                continue
            values = np.zeros((len(sizes), width))
            values[np.arange(width) < sizes[:, None]] = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
            values = _units(values)
            keys = np.stack([batch.column(c).to_numpy() for c in ("pass", "group", "size", "id")])
            fresh = 0
            if held is not None:
                fresh, span = held[0].shape[1], max(width, held[1].shape[1])
                keys = np.concatenate((held[0], keys), axis=1)
                values = np.concatenate([np.pad(v, ((0, 0), (0, span - v.shape[1]))) for v in (held[1], values)])
            group = np.concatenate(([0], np.cumsum((keys[:3, 1:] != keys[:3, :-1]).any(axis=0))))
            ids = keys[3]
            for i, j in _window_pairs(group, values, fresh, window, least_cosine):
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(ids[i], ids[j])),
                                                  pa.array(np.maximum(ids[i], ids[j]))], names=["a", "b"])
            held = (keys[:, -REACH * window:], values[-REACH * window:])

    return (signed.repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(compare, "a bigint, b bigint").distinct())


def near_duplicate_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                           group: str = "label", least_cosine: float = 0.98, passes: int = 12,
                           window: int = 48) -> DataFrame:
    """``(key, n_links, component_id, kept)`` per row of ``vectors``.

    ``passes`` is the least number of passes; a large group gets as many as it needs.
    Only rows of the same non-null ``group`` (an integer) are compared. A vector that is
    null, empty, zero or holds a null or non-finite value links with nothing, nor does a
    row with a null key; each is its own component. ``n_links`` counts the other rows
    linked directly; equal vectors are compared once and counted as often as they occur.
    Other columns are not read. An empty table gives an empty result.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (F.col(key).isNotNull() & F.col(group).isNotNull() & F.coalesce(finite, F.lit(False))
              & F.coalesce(F.exists(vector, lambda x: x != 0), F.lit(False)))
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.when(usable, F.col(vector)).alias("vector"),
                          F.when(usable, F.col(group)).alias("group"))
    same = ["group", "hash_1", "hash_2"]
    rows = rows.select("*", F.xxhash64("vector").alias("hash_1"), F.xxhash64(F.lit(1), "vector").alias("hash_2"))
    unique = (rows.filter("vector is not null").groupBy(*same)
              .agg(F.min("id").alias("rep"), F.count("*").alias("copies"), F.any_value("vector").alias("vector"))
              .checkpoint())
    single = unique.select(F.col("rep").alias("id"), "vector", "group", "copies")
    largest = unique.groupBy("group").count().agg(F.max("count")).first()[0] or 0
    passes = max(passes, needed_passes(largest, least_cosine, window))
    links = vector_links(single.drop("copies"), least_cosine, passes, window).checkpoint()
    dense = links.filter("a = b").select(F.col("a").alias("id"))
    links = links.filter("a < b")
    counted = None
    if not dense.isEmpty():
        counted = dense_links(single, dense, least_cosine).checkpoint()
        for end in ("a", "b"):
            links = links.join(dense.withColumnRenamed("id", end), end, "left_anti")
    ends = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    counts = unique.select("rep", "copies")
    linked = ends.join(counts.withColumnRenamed("rep", "b"), "b").select(F.col("a").alias("rep"), "copies")
    if counted is not None:
        linked = linked.unionByName(counted.filter("b is null").select(F.col("a").alias("rep"), F.col("others").alias("copies")))
        links = links.select("a", "b").unionByName(counted.filter("b is not null").select("a", "b"))
    linked = linked.groupBy("rep").agg(F.sum("copies").alias("others"))
    parts = connected_components(links).withColumnRenamed("node", "rep")
    classes = (unique.drop("vector").join(linked, "rep", "left").join(parts, "rep", "left")
               .select(*same, (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "rep").alias("component_id")))
    return (rows.drop("vector").join(classes, same, "left")
            .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True))))


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, component and keep decision of every stored embedding at a cosine of 0.98."""
    return near_duplicate_vectors(read_raw(spark, data_dir, "embeddings"))
