"""K-means with exact integer distances, summed from dictionaries of subvectors.

Components are turned into integers, and vectors are cut into pairs of
dimensions. A chunk of some ten thousand vectors holds each distinct pair once,
in a dictionary per block, and a two-byte code per vector and block, as column
files do. Nothing is lost by that. A round then computes the distance of every
dictionary entry to every centroid once, and a vector's distance is the sum of
the partial distances that its codes name. New centroids come from counts of
the codes per cluster.

The encoded chunks are written once and each round scans them. Tasks return
sums per cluster only, so no round shuffles vectors, and clusters or copies of
any size cost nothing extra.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.common import stored

#: Vectors that share their dictionaries; at most 65,536, as codes have two bytes.
CHUNK_VECTORS = 32_768
#: Integers beyond this are set to it, so that a squared distance over 64 dimensions always fits a long.
LARGEST = 2**27
PAIR = 2

ENCODED = "vec_ids array<long>, codes array<binary>, entries array<binary>"
#: Sums of a round per cluster: of each dimension, then these two.
COUNT, DISTANCE = -1, -2


def usable(embedding: Column, dims: int) -> Column:
    """True for vectors of ``dims`` components, none of them null or non-finite."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return F.coalesce((F.size(embedding) == dims) & finite, F.lit(False))


def to_integers(values: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every component."""
    return np.clip(np.floor(scale * values.astype(np.float64)), -LARGEST, LARGEST).astype(np.int64)


def encode(vectors: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """The codes and the dictionary of each pair of dimensions."""
    codes, entries = [], []
    for start in range(0, vectors.shape[1], PAIR):
        block = vectors[:, start : start + PAIR] + LARGEST
        distinct, code = np.unique((block[:, 0] << 32) | block[:, -1], return_inverse=True)
        pairs = np.stack([distinct >> 32, distinct & 0xFFFFFFFF], axis=1)[:, -block.shape[1] :] - LARGEST
        codes.append(code.astype("<u2").tobytes())
        entries.append(pairs.astype("<i4").tobytes())
    return codes, entries


def decode(codes: list[bytes], entries: list[bytes], dims: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Code per vector and distinct subvectors of each block."""
    widths = [min(PAIR, dims - start) for start in range(0, dims, PAIR)]
    return [(np.frombuffer(c, "<u2"), np.frombuffer(e, "<i4").reshape(-1, w).astype(np.int64)) for c, e, w in zip(codes, entries, widths)]


def nearest(blocks: list[tuple[np.ndarray, np.ndarray]], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the smallest among equals) and squared distance of each vector."""
    total = np.zeros((len(blocks[0][0]), len(centroids)), np.int64)
    for number, (codes, entries) in enumerate(blocks):
        apart = entries[:, None, :] - centroids[None, :, PAIR * number : PAIR * number + entries.shape[1]]
        total += (apart * apart).sum(axis=2)[codes]
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(total)), cluster]


def encoded_chunks(vectors: DataFrame, dims: int, scale: int) -> DataFrame:
    """The usable vectors as rows of ``ENCODED``, one per chunk."""

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts, held = [], [], 0

        def chunk(all_ids: pa.Array, rows: np.ndarray) -> pa.RecordBatch:
            codes, entries = encode(rows)
            columns = [pa.array([all_ids], pa.list_(pa.int64())), pa.array([codes], pa.list_(pa.binary())), pa.array([entries], pa.list_(pa.binary()))]
            return pa.RecordBatch.from_arrays(columns, ["vec_ids", "codes", "entries"])

        for batch in batches:
            if not batch.num_rows:
                continue
            ids.append(batch.column(0))
            parts.append(to_integers(batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, dims), scale))
            held += batch.num_rows
            while held >= CHUNK_VECTORS:
                all_ids, rows = pa.concat_arrays(ids), np.concatenate(parts)
                yield chunk(all_ids[:CHUNK_VECTORS], rows[:CHUNK_VECTORS])
                ids, parts, held = [all_ids[CHUNK_VECTORS:]], [rows[CHUNK_VECTORS:]], held - CHUNK_VECTORS
        if held:
            yield chunk(pa.concat_arrays(ids), np.concatenate(parts))

    kept = vectors.where(usable(F.col("embedding"), dims)).select(F.col("vec_id").cast("long"), "embedding")
    return kept.mapInArrow(chunks, ENCODED)


def first_centroids(vectors: DataFrame, clusters: int, dims: int, scale: int) -> np.ndarray:
    """The usable vectors whose ids have the smallest hashes, in that order."""
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    chosen = vectors.where(usable(F.col("embedding"), dims)).orderBy(order, "embedding").limit(clusters).select("embedding").collect()
    return to_integers(np.array([row.embedding for row in chosen], np.float64).reshape(-1, dims), scale)


def cluster_sums(chunks: DataFrame, centroids: np.ndarray) -> dict[tuple[int, int], int]:
    """Sums over the vectors nearest to each centroid: (cluster, dimension, ``COUNT`` or ``DISTANCE``) -> sum."""
    clusters, dims = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((clusters, dims + 2), object)  # whole numbers of any size
        for batch in batches:
            for codes, entries in zip(batch.column(1), batch.column(2)):
                blocks = decode(codes.as_py(), entries.as_py(), dims)
                cluster, distance = nearest(blocks, centroids)
                for number, (code, pairs) in enumerate(blocks):
                    uses = np.bincount(cluster * len(pairs) + code, minlength=clusters * len(pairs)).reshape(clusters, -1)
                    totals[:, PAIR * number : PAIR * number + pairs.shape[1]] += uses @ pairs
                totals[:, COUNT] += np.bincount(cluster, minlength=clusters)
                for own in range(clusters):
                    of_own = distance[cluster == own]
                    totals[own, DISTANCE] += (int((of_own >> 32).sum()) << 32) + int((of_own & 0xFFFFFFFF).sum())
        keys = [(own, dim) for own in range(clusters) for dim in [*range(dims), DISTANCE, COUNT]]
        columns = [pa.array([k[0] for k in keys], pa.int32()), pa.array([k[1] for k in keys], pa.int32()), pa.array([str(int(t)) for t in totals.ravel()])]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "dim", "total"])

    partial = chunks.mapInArrow(sums, "cluster int, dim int, total string")
    rows = partial.groupBy("cluster", "dim").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    return {(row.cluster, row.dim): int(row.total) for row in rows}


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dims: int = 64, scale: int = 64) -> DataFrame:
    """The cluster of every usable vector after ``rounds`` rounds of k-means over ``floor(scale * x)``.

    Needs ``vec_id`` and ``embedding``; other columns are ignored. Returns
    vec_id, cluster, distance (squared), cluster_inertia, inertia and
    centroid_sha256, the hash of the final centroid's components.

    - Vectors of another size, or with a null or non-finite component, are left out.
    - Equally near centroids: the smaller number wins. A centroid without vectors stays where it is.
    - Fewer vectors than clusters: as many clusters as vectors. An empty table gives no rows.
    - Repeated rows count as vectors of their own.
    - Integers beyond ``LARGEST`` are set to it. An inertia too large for a long is NULL.
    """
    centroids = first_centroids(vectors, clusters, dims, scale)
    chunks = stored(encoded_chunks(vectors, dims, scale), "vector-chunks")
    for _ in range(rounds if len(centroids) else 0):
        sums = cluster_sums(chunks, centroids)
        for own in range(len(centroids)):
            if count := sums.get((own, COUNT)):
                centroids[own] = [sums[own, dim] // count for dim in range(dims)]
    return assigned(chunks, centroids, cluster_sums(chunks, centroids) if len(centroids) else {})


def assigned(chunks: DataFrame, centroids: np.ndarray, sums: dict[tuple[int, int], int]) -> DataFrame:
    """Each encoded vector with its cluster and the figures of the cluster."""
    dims = centroids.shape[1]
    inertias = [sums.get((own, DISTANCE), 0) for own in range(len(centroids))]
    total = sum(inertias)
    of_cluster = pa.array([i if i < 2**63 else None for i in inertias], pa.int64())
    of_all = total if total < 2**63 else None
    hashes = pa.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()], pa.string())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, codes, entries in zip(*batch.columns):
                cluster, distance = nearest(decode(codes.as_py(), entries.as_py(), dims), centroids)
                own = pa.array(cluster.astype(np.int32))
                columns = [ids.values, own, pa.array(distance), of_cluster.take(own), pa.array([of_all] * len(own), pa.int64()), hashes.take(own)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])

    return chunks.mapInArrow(rows, "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
