"""Nearest neighbours by largest inner product, with one small-world graph per shard.

Distinct vectors are dealt to shards of bounded size by hash. Each shard gets a hierarchical navigable
small-world graph, kept as flat neighbour arrays in a file. Queries search every shard in blocks; the shards'
results are merged and scored again in double precision.
"""

from __future__ import annotations

import io
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railcast.llm.shared_files import create, open_file, own_name
from railcast.llm.tables import map_batches, read_table, ship_package, written
from railcast.session import new_run_dir

SHARD_VECTORS = 8192
#: Each layer has one vector in so many of the layer below.
THINNING = 16
NEAR, BACK, CANDIDATES, BEAM = 20, 12, 48, 96
QUERY_BLOCK = 256
EVERY = 20
TOP = 20


def _links(points: np.ndarray) -> np.ndarray:
    """Neighbours of each point, -1 where there are none: varied near ones, then points that chose it."""
    n = len(points)
    k = min(CANDIDATES, n - 1)
    if k < 1:
        return np.full((n, NEAR + BACK), -1, np.int32)
    chosen = np.full((n, NEAR), -1, np.int32)
    for at in range(0, n, 512):
        own = np.arange(at, min(n, at + 512))
        sims = points[own] @ points.T
        sims[np.arange(len(own)), own] = -np.inf
        near = np.argpartition(-sims, k - 1, axis=1)[:, :k]
        near = np.take_along_axis(near, np.argsort(-np.take_along_axis(sims, near, 1), axis=1, kind="stable"), 1)
        to_own = np.take_along_axis(sims, near, 1)
        between = points[near] @ points[near].transpose(0, 2, 1)
        keep = np.zeros((len(own), k), bool)
        for c in range(k):  # a candidate nearer to a chosen one than to the point itself adds no direction
            keep[:, c] = ~(keep[:, :c] & (between[:, c, :c] > to_own[:, c, None])).any(axis=1)
        order = np.argsort(~keep, axis=1, kind="stable")[:, :NEAR]
        chosen[own, : order.shape[1]] = np.take_along_axis(near, order, 1)
    source, rank = np.nonzero(chosen >= 0)
    target = chosen[source, rank]
    by_target = np.lexsort((rank, target))
    source, target = source[by_target], target[by_target]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    back = np.full((n, BACK), -1, np.int32)
    back[target[place < BACK], place[place < BACK]] = source[place < BACK]
    return np.hstack([chosen, back])


def build_graph(vectors: np.ndarray) -> dict[str, np.ndarray]:
    """The graph's layers as arrays. Layer i holds the first ``len(links_i)`` vectors.

    One more coordinate gives all vectors the same length, so near points have large products.
    """
    norms = (vectors.astype(np.float64) ** 2).sum(axis=1)
    scale = np.sqrt(norms.max())
    points = np.hstack([vectors / scale, np.sqrt(np.maximum(0, 1 - norms / scale**2))[:, None]]).astype(np.float32)
    layers, size = {}, len(vectors)
    while True:
        layers[f"links_{len(layers)}"] = _links(points[:size])
        if size <= BEAM:
            return layers
        size = -(-size // THINNING)


def search_graph(vectors: np.ndarray, layers: dict[str, np.ndarray], queries: np.ndarray) -> np.ndarray:
    """The BEAM best vectors found for each query, best first, -1 where there are fewer. All queries step together."""
    n_queries, rows = len(queries), np.arange(len(queries))[:, None]
    queries = queries.astype(np.float32)
    score = lambda ids: np.where(ids >= 0, np.matmul(vectors[ids], queries[:, :, None])[:, :, 0], -np.inf)
    top = layers[f"links_{len(layers) - 1}"]
    best = np.tile(np.arange(min(len(top), BEAM), dtype=np.int32), (n_queries, 1))
    best = np.pad(best, ((0, 0), (0, BEAM - best.shape[1])), constant_values=-1)
    scores = score(best)
    for layer in range(len(layers) - 1, -1, -1):
        links = layers[f"links_{layer}"]
        seen = np.zeros((n_queries, len(links) + 1), bool)  # the last column stands for no vector
        seen[rows, best] = seen[:, -1:] = True
        fresh = best >= 0
        while fresh.any():
            at = np.argmax(np.where(fresh, scores, -np.inf), axis=1)
            active = fresh[rows[:, 0], at]
            fresh[rows[:, 0], at] = False
            found = np.where(active[:, None], links[best[rows[:, 0], at]], -1)
            found = np.sort(found, axis=1)
            found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
            found[seen[rows, found]] = -1
            seen[rows, found] = True
            all_ids, all_scores = np.hstack([best, found]), np.hstack([scores, score(found)])
            order = np.argsort(-all_scores, axis=1, kind="stable")[:, :BEAM]
            best, scores = np.take_along_axis(all_ids, order, 1), np.take_along_axis(all_scores, order, 1)
            fresh = np.take_along_axis(np.hstack([fresh, found >= 0]), order, 1)
    return best


@lru_cache(maxsize=1)
def _read_shard(path: str) -> dict[str, np.ndarray]:
    with open_file(path) as file:
        return dict(np.load(io.BytesIO(file.read())))


def distinct_vectors(rows: DataFrame, top: int) -> DataFrame:
    """Usable vectors, each once, with the ``top + 1`` smallest ids that have it."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = rows.where(F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False)))
    key = ("h", "g")
    ranked = usable.select("vec_id", "embedding", F.xxhash64("embedding").alias("h"), F.hash("embedding").alias("g")).withColumn(
        "place", F.row_number().over(Window.partitionBy(*key).orderBy("vec_id"))
    )
    return ranked.where(F.col("place") <= top + 1).groupBy(*key).agg(F.first("embedding").alias("embedding"), F.sort_array(F.collect_list("vec_id")).alias("ids"))


def build_index(vectors: DataFrame) -> DataFrame:
    """Writes one file per shard; returns their paths."""
    ship_package(vectors.sparkSession)
    folder = new_run_dir(vectors.sparkSession, "vector-index")
    n_shards = max(1, -(-vectors.count() // SHARD_VECTORS))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["h", "g"])
        data = np.stack(rows["embedding"]).astype(np.float32)
        ids = np.concatenate(rows["ids"].to_numpy())
        path = own_name(folder, ".npz")
        with create(path) as out:
            packed = io.BytesIO()
            np.savez(packed, vectors=data, ids=ids, starts=np.cumsum([0, *map(len, rows["ids"])]), **build_graph(data))
            out.write(packed.getvalue())
        return pd.DataFrame({"path": [path]})

    shards = vectors.withColumn("shard", F.pmod("h", F.lit(n_shards))).groupBy("shard").applyInPandas(build, "path string")
    return written(shards, "vector-shards")


def nearest(rows: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """For each query (query_id, embedding) the ``top`` rows (vec_id, embedding) found, best first.

    The row with the query's own id does not count. Ties go to the smaller vec_id: equal vectors are one point of
    the graph, and their ids are told apart afterwards. Null, zero and non-finite vectors take no part.
    """
    index = build_index(written(distinct_vectors(rows, top), "vectors"))
    sound = queries.where(F.col("query_id").isNotNull())
    blocks = written(
        sound.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(max(1, sound.count() // QUERY_BLOCK))))
        .groupBy("block").agg(F.collect_list("query_id").alias("ids"), F.flatten(F.collect_list("embedding")).alias("values")),
        "vector-queries",
    )
    paths = [r.path for r in index.collect()]  # one per shard
    jobs = blocks.select("ids", "values", F.explode(F.array(*map(F.lit, paths)).cast("array<string>")).alias("path"))

    def search(batches):
        for batch in batches:
            for job in batch.to_pylist():
                shard, own = _read_shard(job["path"]), np.array(job["ids"])
                layers = {k: v for k, v in shard.items() if k.startswith("links_")}
                asked = np.array(job["values"], np.float64).reshape(len(own), -1)
                found = search_graph(shard["vectors"], layers, asked)
                exact = np.matmul(shard["vectors"][found].astype(np.float64), asked[:, :, None])[:, :, 0]
                out = []
                for q, ids, scores in zip(own, found, exact):
                    scores, ids = scores[ids >= 0], ids[ids >= 0]
                    counts = shard["starts"][ids + 1] - shard["starts"][ids]
                    members = np.concatenate([shard["ids"][shard["starts"][i] : shard["starts"][i + 1]] for i in ids])
                    scores = np.repeat(scores, counts)[members != q]
                    members = members[members != q]
                    best = np.lexsort((members, -scores))[:top]
                    out.append((np.full(len(best), q), members[best], scores[best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["query_id", "vec_id", "score"])

    found = map_batches(jobs.repartition(F.col("path"), F.col("ids")[0]), search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def vector_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The nearest vectors of every vector whose id is divisible by 20."""
    rows = read_table(spark, sf_dir, "embeddings").select("vec_id", "embedding")
    asked = distinct_queries(rows.where(F.col("vec_id") % EVERY == 0))
    return nearest(rows, asked)


def distinct_queries(rows: DataFrame) -> DataFrame:
    """Usable query vectors; of rows with the same id and vector, one."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    return rows.where(F.coalesce(sound, F.lit(False))).select(F.col("vec_id").alias("query_id"), "embedding").dropDuplicates(["query_id"])
