"""Nearest vectors by hierarchical navigable small-world graphs, one per shard.

Each shard numbers its vectors in random order. Layer 0 of its graph links all of them, each
layer above only the first sixteenth of the one below, so a layer is one flat array with a row of
neighbours per vector. A search walks from the top layer down: it keeps the nearest vectors seen so
far and looks at the neighbours of those it has not yet left. The graph of a layer grows by inserting
vectors in batches with the same search.

The graphs are stored as a table. A search deals each query to every shard and merges what the
shards return. Shards grow with the square root of the table, and so does their number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import top_k_per_group
from ..session import scratch_path
from ..sources import files
from ..sources.tables import read_raw

LINKS = 24
SHRINK = 16
TOP_NODES = 32
BEAM = 256
BATCH = 256
# Vectors left at a time by each walk.
STRIDE = 4
LEAST_SHARD_ROWS = 4096
MOST_SHARD_ROWS = 1 << 20


def shard_count(rows: int) -> int:
    """Shards for a table: both their number and their size grow with its square root, up to a million rows each."""
    size = min(max(50 * math.isqrt(rows), LEAST_SHARD_ROWS), MOST_SHARD_ROWS)
    return max(math.ceil(rows / size), 1)


def _nearest(ids: np.ndarray, distances: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``keep`` nearest distinct ids of each row, nearest first; -1 at infinity fills short rows."""
    by_id = np.argsort(ids, axis=1, kind="stable")
    ids, distances = np.take_along_axis(ids, by_id, 1), np.take_along_axis(distances, by_id, 1)
    repeated = np.zeros(ids.shape, bool)
    repeated[:, 1:] = ids[:, 1:] == ids[:, :-1]
    distances = np.where(repeated | (ids < 0), np.inf, distances)
    order = np.argsort(distances, axis=1, kind="stable")[:, :keep]
    distances = np.take_along_axis(distances, order, 1)
    return np.where(np.isinf(distances), -1, np.take_along_axis(ids, order, 1)), distances


def _distances(vectors: np.ndarray, points: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Squared distance of each row's point to each of its ids; infinite for -1."""
    apart = vectors[ids]
    apart -= points[:, None, :]
    return np.where(ids < 0, np.inf, np.einsum("ijk,ijk->ij", apart, apart))


def walk(vectors: np.ndarray, links: np.ndarray, points: np.ndarray, entry: np.ndarray,
         beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest vectors that a walk over ``links`` from ``entry`` finds for each point."""
    ids, distances = _nearest(entry, _distances(vectors, points, entry), beam)
    ids = np.pad(ids, ((0, 0), (0, beam - ids.shape[1])), constant_values=-1)
    distances = np.pad(distances, ((0, 0), (0, beam - distances.shape[1])), constant_values=np.inf)
    left = np.zeros(ids.shape, bool)
    moving = np.arange(len(points))
    while len(moving):
        near, far, gone = ids[moving], distances[moving], left[moving]
        # Rows are sorted, so the first ones not yet left are the nearest.
        open_ = ~gone & (near >= 0)
        chosen = open_ & (np.cumsum(open_, axis=1) <= STRIDE)
        going = chosen.any(axis=1)
        moving, near, far, gone, chosen = (part[going] for part in (moving, near, far, gone, chosen))
        if not len(moving):
            break
        gone |= chosen
        first = np.argsort(~chosen, axis=1, kind="stable")[:, :STRIDE]
        steps = np.where(np.take_along_axis(chosen, first, 1), np.take_along_axis(near, first, 1), -1)
        seen = np.where(steps[:, :, None] < 0, -1, links[steps]).reshape(len(moving), -1)
        found = np.concatenate([near, seen], axis=1)
        reach = np.concatenate([far, _distances(vectors, points[moving], seen)], axis=1)
        merged, reach = _nearest(found, reach, beam)
        ids[moving], distances[moving] = merged, reach
        # A vector stays left if it is still in the beam.
        was = np.sort(np.where(gone, near, -1), axis=1)
        shift = np.arange(len(moving))[:, None] * (len(vectors) + 1)
        left[moving] = np.isin(merged + 1 + shift, (was + 1 + shift)[was >= 0])
    return ids, distances


def _spread_links(vectors: np.ndarray, ids: np.ndarray, distances: np.ndarray) -> np.ndarray:
    """At most ``LINKS`` of each row's candidates, nearest first: those nearer to the row's vector than to
    any chosen before, so that links lead in all directions, then the nearest others."""
    held = vectors[ids]
    norms = np.einsum("ijk,ijk->ij", held, held)
    between = norms[:, :, None] + norms[:, None, :] - 2 * held @ held.transpose(0, 2, 1)
    chosen = np.zeros(ids.shape, bool)
    for place in range(ids.shape[1]):
        hidden = (chosen & (between[:, place] < distances[:, place, None])).any(axis=1)
        chosen[:, place] = ~hidden & (ids[:, place] >= 0) & (chosen.sum(axis=1) < LINKS)
    order = np.argsort(~chosen, axis=1, kind="stable")[:, :LINKS]
    links = np.take_along_axis(ids, order, 1)
    return np.pad(links, ((0, 0), (0, LINKS - links.shape[1])), constant_values=-1)


def _link_back(vectors: np.ndarray, links: np.ndarray, new: np.ndarray) -> None:
    """Let the neighbours of ``new`` vectors link to them too, where they are among the best links."""
    source, target = np.repeat(new, LINKS), links[new].ravel()
    source, target = source[target >= 0], target[target >= 0]
    apart = vectors[source] - vectors[target]
    order = np.lexsort((np.einsum("ij,ij->i", apart, apart), target))
    source, target = source[order], target[order]
    ends, first, count = np.unique(target, return_index=True, return_counts=True)
    place = np.arange(len(target)) - np.repeat(first, count)
    near = place < LINKS
    offered = np.full((len(ends), LINKS), -1)
    offered[np.repeat(np.arange(len(ends)), count)[near], place[near]] = source[near]
    for begin in range(0, len(ends), BATCH):
        some = ends[begin:begin + BATCH]
        ids = np.concatenate([links[some], offered[begin:begin + BATCH]], axis=1)
        links[some] = _spread_links(vectors, *_nearest(ids, _distances(vectors, vectors[some], ids), 2 * LINKS))


def build_layers(vectors: np.ndarray) -> list[np.ndarray]:
    """The neighbour arrays of all layers, the top one first; ``vectors`` stand in random order."""
    sizes = [len(vectors)]
    while sizes[-1] > TOP_NODES:
        sizes.append(math.ceil(sizes[-1] / SHRINK))
    layers: list[np.ndarray] = []
    for size in reversed(sizes):
        links = np.full((size, LINKS), -1)
        done = 0
        while done < size:
            new = np.arange(done, min(size, done + min(max(done, TOP_NODES), BATCH)))
            fellows = np.where(new[None, :] == new[:, None], -1, new[None, :])
            ids, distances = _nearest(fellows, _distances(vectors, vectors[new], fellows), 2 * LINKS)
            if done:
                entry = np.minimum(descend(vectors, layers, vectors[new]), done - 1)
                old, far = walk(vectors, links[:done], vectors[new], entry, 2 * LINKS)
                ids, distances = _nearest(np.concatenate([ids, old], 1), np.concatenate([distances, far], 1), 2 * LINKS)
            links[new] = _spread_links(vectors, ids, distances)
            _link_back(vectors, links, new)
            done += len(new)
        layers.append(links)
    return layers


def descend(vectors: np.ndarray, layers: list[np.ndarray], points: np.ndarray) -> np.ndarray:
    """Where to enter the layer below ``layers``: a few near vectors for each point."""
    entry = np.zeros((len(points), 1), np.int64)
    for links in layers:
        entry = walk(vectors, links, points, entry, STRIDE)[0]
        entry = np.where(entry < 0, entry[:, :1], entry)
    return entry


def search_layers(vectors: np.ndarray, layers: list[np.ndarray], points: np.ndarray,
                  beam: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids, squared distances) of the nearest vectors found for each point."""
    return walk(vectors, layers[-1], points, descend(vectors, layers[:-1], points), beam)


def _light(vectors: np.ndarray, scale: float) -> np.ndarray:
    """Scaled to single precision, for walks; what they find is measured in double precision."""
    return (vectors / scale).astype(np.float32)


_GRAPH = "dims int, shard int, node int, layer int, neighbours array<int>, ids array<bigint>, vector array<double>"
_GRAPH_ARROW = pa.schema([
    ("dims", pa.int32()), ("shard", pa.int32()), ("node", pa.int32()), ("layer", pa.int32()),
    ("neighbours", pa.list_(pa.int32())), ("ids", pa.list_(pa.int64())), ("vector", pa.list_(pa.float64()))])


def _rows(values: pa.ChunkedArray) -> np.ndarray:
    """A list column of equally long lists as a matrix."""
    flat = values.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _graph_of_shard(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by([("hash_1", "ascending"), ("hash_2", "ascending")])
    vectors, stored = _rows(shard["vector"]), []
    for number, links in enumerate(reversed(build_layers(_light(vectors, np.abs(vectors).max())))):
        part, size = shard.slice(0, len(links)), len(links)
        flat = pa.ListArray.from_arrays(pa.array(np.arange(size + 1) * LINKS, pa.int32()), pa.array(links.ravel(), pa.int32()))
        none = pa.nulls(size)
        stored.append(pa.table({
            "dims": part["dims"], "shard": part["shard"], "node": np.arange(size), "layer": np.full(size, number),
            "neighbours": flat, "ids": part["ids"] if number == 0 else none,
            "vector": part["vector"] if number == 0 else none}).cast(_GRAPH_ARROW))
    return pa.concat_tables(stored)


def usable_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """``(id, vector, dims)`` without vectors that are null, empty, zero or hold null or non-finite values."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col(key).isNotNull() & finite & F.exists(vector, lambda x: x != 0)).select(
        F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
        F.size(vector).alias("dims"))


def build_graphs(rows: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding",
                 shards: int | None = None) -> DataFrame:
    """The stored form of the graphs over all usable vectors, for searches of up to ``k`` neighbours.

    Equal vectors are one node with the ``k + 1`` smallest of their ids, more of which no
    search can return. Vectors of different lengths are never compared and lie in different graphs.
    """
    hashed = usable_vectors(rows, key, vector).select(
        "*", F.xxhash64("vector").alias("hash_1"), F.xxhash64(F.lit(1), "vector").alias("hash_2"))
    same = ["dims", "hash_1", "hash_2"]
    nodes = top_k_per_group(hashed, same, [F.col("id")], k + 1).groupBy(*same).agg(
        F.sort_array(F.collect_list("id")).alias("ids"), F.first("vector").alias("vector")).checkpoint()
    shards = shards or shard_count(nodes.count())
    dealt = nodes.withColumn("shard", F.pmod("hash_2", F.lit(shards)).cast("int"))
    return dealt.groupBy("dims", "shard").applyInArrow(_graph_of_shard, _GRAPH)


_FOUND = "query_id bigint, vec_id bigint, score double"


def _searcher(k: int, beam: int):
    """Reads sorted rows, the graph of a shard before its queries, and searches as the queries come."""

    def answer(vectors, light, ids, layers, queries: pa.RecordBatch) -> pa.RecordBatch:
        points, query_id = _rows(pa.chunked_array([queries["vector"]])), queries["query_id"].to_numpy()
        found, _ = search_layers(light, layers, _light(points, np.abs(vectors).max()), beam)
        row, place = np.nonzero(found >= 0)
        node = found[row, place]
        # Measured anew from the vectors themselves, as the caller would.
        score = np.sqrt(np.square(vectors[node] - points[row]).sum(axis=1))
        held = ids.take(pa.array(node))
        copies = np.diff(held.offsets.to_numpy())
        vec_id = held.flatten().to_numpy()
        row, score = np.repeat(row, copies), np.repeat(score, copies)
        other = vec_id != query_id[row]
        row, score, vec_id = row[other], score[other], vec_id[other]
        order = np.lexsort((vec_id, score, row))
        row, score, vec_id = row[order], score[order], vec_id[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        return pa.record_batch({"query_id": query_id[row[best]], "vec_id": vec_id[best], "score": score[best]})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, graph = None, [], None
        for batch in batches:
            marks = np.stack([batch[name].to_numpy() for name in ("dims", "shard", "layer")], axis=1)
            cuts = np.flatnonzero((marks[1:] != marks[:-1]).any(axis=1)) + 1
            for begin, end in zip([0, *cuts], [*cuts, len(marks)]):
                if begin == end:
                    continue
                part = batch.slice(begin, end - begin)
                if shard != tuple(marks[begin][:2]):
                    shard, parts, graph = tuple(marks[begin][:2]), [], None
                if marks[begin][2] < QUERIES:
                    parts.append(part)
                    continue
                if not parts and graph is None:
                    continue
                if graph is None:
                    table, parts = pa.Table.from_batches(parts), []
                    layer = table["layer"].to_numpy()
                    ends = np.flatnonzero(np.diff(layer, append=-1)) + 1
                    base = table.slice(0, ends[0])
                    layers = [_rows(table["neighbours"].slice(a, b - a)) for a, b in zip([0, *ends[:-1]], ends)]
                    vectors = _rows(base["vector"])
                    light = _light(vectors, np.abs(vectors).max())
                    graph = vectors, light, base["ids"].combine_chunks(), layers[::-1]
                for first in range(0, part.num_rows, BATCH):
                    yield answer(*graph, part.slice(first, BATCH))

    return search


# Queries stand behind all layers of a shard.
QUERIES = 1 << 20


def nearest_vectors(graphs: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id",
                    vector: str = "embedding", beam: int = BEAM) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest other vectors found for each query.

    ``graphs`` comes from ``build_graphs``. The score is the Euclidean distance in double precision;
    ties go to the smaller id. A query that is null, empty, zero or not finite gets no rows, and one with fewer
    candidates gets all of them. A row is never its own neighbour; equal vectors of other rows are.
    """
    asked = usable_vectors(queries, key, vector)
    shards = graphs.select("dims", "shard").distinct()
    asked = asked.join(shards, "dims").select(
        "dims", "shard", F.lit(0).alias("node"), F.lit(QUERIES).alias("layer"), "vector", F.col("id").alias("query_id"))
    order = ["dims", "shard", "layer", "node"]
    both = graphs.unionByName(asked, allowMissingColumns=True)
    found = both.repartition("dims", "shard").sortWithinPartitions(*order).mapInArrow(_searcher(k, beam), _FOUND)
    return top_k_per_group(found, ["query_id"], [F.col("score"), F.col("vec_id")], k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 10, every: int = 100) -> DataFrame:
    """The nearest stored embeddings of every embedding whose id is divisible by ``every``."""
    vectors = read_raw(spark, data_dir, "embeddings")
    graphs = files.read_back(build_graphs(vectors, k), scratch_path(spark, "vector-graphs"))
    return nearest_vectors(graphs, vectors.where(F.col("vec_id") % every == 0), k)
