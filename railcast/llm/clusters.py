"""Exact k-means over vectors that are stored as codes of distinct subvectors.

Vectors are kept in packs. Within a pack, each block of dimensions is a dictionary of its distinct subvectors and one
code for each vector. A round computes the distances of a dictionary's entries to the centroids once and adds
them up by code; the sums for new centroids come from counts of codes. All numbers are whole, so results are exact and
don't depend on how rows are spread. Only the centroids pass through the driver.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.llm.tables import map_batches, read_table, written

DIMENSIONS = 64
CLUSTERS = 8
ROUNDS = 10
SCALE = 1024
SEED = 3
#: Beyond this a squared distance may not fit 64 bits.
LARGEST = 2**27
#: Vectors in a pack, which has dictionaries of its own.
PACK = 16384
#: A block starts this wide, and is halved while it has more distinct subvectors than a quarter of the pack.
WIDEST = 16


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """vec_id and v, the components times ``scale``, rounded down.

    Vectors of another length, or with null, non-finite or very large components, are left out.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST // scale, F.lit(False)))
    right = vectors.where(F.size("embedding") == dimensions).where(usable)
    return right.select(F.col("vec_id").cast("bigint").alias("vec_id"), scaled.alias("v"))


def _blocks(vectors: np.ndarray, start: int, width: int):
    """A pack's blocks: first dimension, distinct subvectors, and each vector's code."""
    part = np.ascontiguousarray(vectors[:, start : start + width])
    rows = part.view(np.dtype((np.void, part.itemsize * part.shape[1]))).ravel()
    _, first, codes = np.unique(rows, return_index=True, return_inverse=True)
    if width > 1 and len(first) > len(vectors) // 4:
        yield from _blocks(vectors, start, width // 2)
        yield from _blocks(vectors, start + width // 2, width - width // 2)
    else:
        yield start, part[first], codes.astype(np.min_scalar_type(len(first)))


def pack(whole: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Packs of vectors as dictionaries and codes: ids, and per block start, width, code_bytes, entries and codes."""

    def encode(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, PACK):
                part = batch.slice(at, PACK)
                vectors = part.column("v").flatten().to_numpy(zero_copy_only=False).astype("<i4").reshape(-1, dimensions)
                blocks = [b for start in range(0, dimensions, WIDEST) for b in _blocks(vectors, start, min(WIDEST, dimensions - start))]
                rows = [dict(start=s, width=e.shape[1], code_bytes=c.itemsize, entries=e.tobytes(), codes=c.tobytes()) for s, e, c in blocks]
                yield pa.RecordBatch.from_pylist([{"ids": part.column("vec_id").to_numpy().astype("<i8").tobytes(), "blocks": rows}], pa.schema(packed))

    block = pa.struct([("start", pa.int32()), ("width", pa.int32()), ("code_bytes", pa.int32()), ("entries", pa.binary()), ("codes", pa.binary())])
    packed = [("ids", pa.binary()), ("blocks", pa.list_(block))]
    schema = "ids binary, blocks array<struct<start int, width int, code_bytes int, entries binary, codes binary>>"
    return written(map_batches(whole, encode, schema), "vector-packs")


def _unpacked(packs):
    """Each pack's ids and blocks, the codes as numbers again."""
    for batch in packs:
        for row in range(batch.num_rows):
            found = []
            for b in batch.column("blocks")[row].as_py():
                entries = np.frombuffer(b["entries"], "<i4").reshape(-1, b["width"]).astype(np.int64)
                found.append((b["start"], entries, np.frombuffer(b["codes"], f"<u{b['code_bytes']}")))
            yield np.frombuffer(batch.column("ids")[row].as_py(), "<i8"), found


def _nearest(blocks, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector of a pack, the smaller number in ties, and its squared distance."""
    total = 0
    for start, entries, codes in blocks:
        apart = entries[:, None, :] - centroids[None, :, start : start + entries.shape[1]]
        total = total + np.einsum("ekd,ekd->ek", apart, apart)[codes]
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(cluster)), cluster]


def _moved(packs: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round. Each pack reports a sum and a count per cluster."""

    def total(batches):
        for _, blocks in _unpacked(batches):
            cluster, _ = _nearest(blocks, centroids)
            sums = np.zeros(centroids.shape, np.int64)
            for start, entries, codes in blocks:
                used = np.bincount(codes.astype(np.int64) * len(centroids) + cluster, minlength=len(entries) * len(centroids))
                sums[:, start : start + entries.shape[1]] = used.reshape(-1, len(centroids)).T @ entries
            counts = np.bincount(cluster, minlength=len(centroids))
            yield pa.RecordBatch.from_pydict({"cluster": range(len(centroids)), "size": counts, "sums": list(sums)}, pa.schema(fields))

    fields = [("cluster", pa.int32()), ("size", pa.int64()), ("sums", pa.list_(pa.int64()))]
    parts = map_batches(packs, total, "cluster int, size bigint, sums array<bigint>")
    added = parts.groupBy("cluster").agg(F.sum("size").alias("size"), *(F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(centroids.shape[1])))
    moved = centroids.copy()
    for cluster, size, *sums in added.where("size > 0").collect():  # one row per centroid
        moved[cluster] = [s // size for s in sums]
    return moved


def first_centroids(whole: DataFrame, clusters: int = CLUSTERS, seed: int = SEED) -> np.ndarray:
    """The vectors whose ids have the smallest hashes."""
    hashed = whole.select(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).alias("hash"), "v")
    return np.array([r.v for r in hashed.orderBy("hash", "v").limit(clusters).collect()], np.int64)


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED, dimensions: int = DIMENSIONS) -> DataFrame:
    """Per usable vector (vec_id, embedding): its cluster, squared distance, inertias, and its centroid's digest and components.

    With fewer vectors than ``clusters``, each is a centroid of its own at first. Repeated rows count as often as they
    occur, and equal centroids leave the later ones empty. Without usable vectors the result is empty.
    """
    whole = written(whole_vectors(vectors, dimensions), "whole-vectors")
    centroids = first_centroids(whole, clusters, seed).reshape(-1, dimensions)
    packs = pack(whole, dimensions)
    for _ in range(rounds if len(centroids) else 0):
        moved = _moved(packs, centroids)
        if np.array_equal(moved, centroids):  # later rounds would change nothing
            break
        centroids = moved

    def assign(batches):
        for ids, blocks in _unpacked(batches):
            cluster, distance = _nearest(blocks, centroids)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = written(map_batches(packs, assign, "vec_id bigint, cluster int, distance bigint"), "clusters")
    inertia = dict(assigned.groupBy("cluster").agg(F.try_sum("distance")).collect())  # one row per centroid
    whole_inertia = sum(inertia.values()) if None not in inertia.values() else None
    described = [
        (i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest(), c, inertia[i], whole_inertia)
        for i, c in enumerate(centroids.tolist()) if i in inertia
    ]
    schema = "number int, centroid_sha256 string, centroid array<bigint>, cluster_inertia bigint, inertia bigint"
    about = vectors.sparkSession.createDataFrame(described, schema)
    return assigned.join(F.broadcast(about), F.col("cluster") == F.col("number")).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256", "centroid"
    )


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups the embeddings around eight centroids, for sampling by topic and for finding outliers."""
    return cluster_vectors(read_table(spark, sf_dir, "embeddings")).drop("centroid")
