"""Near-duplicate documents, found by counting equal MinHash values.

A document's signature has one MinHash value per coordinate. Documents are posted under coordinate and value, and two
that agree in ``MATCHES`` coordinates are candidates. Such a pair also agrees in one of the first ``PREFIX`` coordinates
of both, in any order that all documents share. The order used puts rare values first, so most documents are never
posted under the values that many have. Within a posting, documents that are already joined are skipped, so each one
brings a single row: the first document that candidates lead to.

Documents that candidates lead to form a family. A family's texts meet in one task, or in several if they are long or
many, and are compared there on their full sets of shingles, again without those already joined. So no pair of texts
travels, and no link between groups is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.llm.components import smallest_reachable
from railcast.llm.tables import map_batches, read_table, slices, written

SHINGLE = 2
PERCENT = 80
COORDINATES = 48
#: Texts of similarity 0.8 agree in 38 coordinates on average; in fewer than 27 once in 100,000 pairs.
MATCHES = 27
PREFIX = COORDINATES - MATCHES + 1
CELLS = 1 << 17
#: Rows of a posting that are compared in a task. All rows of a larger posting are one family without that comparison.
GROUP = 8192
#: In postings up to this size every pair is compared at once.
FEW = 6
#: Shingles of a family that meet in a task, about.
BLOCK = 1 << 21
STEP = 500
FACTORS = np.random.default_rng(7).integers(1, 2**63, COORDINATES, np.uint64) * np.uint64(2) + np.uint64(1)
SPREAD = 0x9E3779B1


def shingle_sets(texts: list[str | None], width: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts' distinct shingles as sorted 64-bit hashes, one after the other, and where each text's begin."""
    words = [(t or "").encode("utf-8", "surrogatepass").lower().split() for t in texts]  # bytes: A-Z and ASCII blanks only
    counts = np.array([len(w) for w in words])
    flat = pd.util.hash_array(np.array([x for w in words for x in w] or [b""], object), categorize=False)
    owner = np.repeat(np.arange(len(texts)), counts)
    sizes = np.maximum(counts - width + 1, np.minimum(counts, 1))  # a text of fewer words is one shingle
    starts = np.repeat(np.cumsum(counts) - counts, sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    hashes, own = np.zeros(len(starts), np.uint64), np.repeat(np.arange(len(texts)), sizes)
    for k in range(width):
        at = np.minimum(starts + k, len(flat) - 1)
        inside = starts + k < np.cumsum(counts)[own]
        hashes = (hashes ^ np.where(inside, flat[at], np.uint64(k))) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    order = np.lexsort((hashes, own))
    hashes, own = hashes[order], own[order]
    first = np.ones(len(own), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (own[1:] != own[:-1])
    return hashes[first], np.searchsorted(own[first], np.arange(len(texts) + 1))


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """Per row: doc_id, row_key, n_shingles, and for texts with words node (the set's digest) and values."""

    def sign(batches):
        for batch in batches:
            for part in slices(batch, STEP):
                hashes, starts = shingle_sets(part.column("text").to_pylist(), width)
                sizes = np.diff(starts)
                full = np.flatnonzero(sizes)
                values = np.empty((len(full), COORDINATES), np.int32)
                for k, factor in enumerate(FACTORS if len(full) else ()):
                    values[:, k] = (np.minimum.reduceat(hashes * factor, starts[full]) >> np.uint64(32)).astype(np.uint32).view(np.int32)
                nodes, rows = [None] * len(sizes), [None] * len(sizes)
                for i, v in zip(full.tolist(), values):
                    nodes[i], rows[i] = hashlib.blake2b(hashes[starts[i] : starts[i + 1]].tobytes(), digest_size=16).digest(), v
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("row_key"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.binary()), pa.array(rows, pa.list_(pa.int32()))],
                    ["doc_id", "row_key", "n_shingles", "node", "values"],
                )

    return written(map_batches(docs, sign, "doc_id bigint, row_key bigint, n_shingles bigint, node binary, values array<int>"), "signatures")


def joined(count: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``count`` items, the first item that links lead to.

    ``alike(i, others)`` tells which of the others item i is linked with. Others that are joined already are left out.
    """
    first, rest = np.arange(count), np.arange(count)
    while len(rest) > 1:
        start, rest = rest[0], rest[1:]
        reached = [start]
        while reached and len(rest):
            linked = alike(reached.pop(), rest)
            first[rest[linked]] = start
            reached.extend(rest[linked].tolist())
            rest = rest[~linked] if linked.any() else rest
    return first


def _whole_groups(batches, keys: list[str]):
    """The rows, sorted by ``keys``, as tables that end where a group of equal keys ends."""
    rest = None
    for batch in batches:
        batch = pa.Table.from_batches([batch])
        rest = batch if rest is None else pa.concat_tables([rest, batch])
        if len(rest):
            columns = [rest.column(k).to_numpy() for k in keys]
            last = int(np.argmax(np.logical_and.reduce([c == c[-1] for c in columns])))
            if last:
                yield rest.slice(0, last)
                rest = rest.slice(last)
    if rest is not None and len(rest):
        yield rest


def _bounds(rows: pa.Table, keys: list[str]) -> np.ndarray:
    """Where groups of equal ``keys`` begin, and the number of rows."""
    columns = [rows.column(k).to_numpy() for k in keys]
    changes = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.concatenate([[0], np.flatnonzero(changes) + 1, [len(rows)]])


def _postings(nodes: DataFrame) -> tuple[DataFrame, bool]:
    """Every node under its PREFIX rarest values: posting, node, and the last byte of each value.

    Rarity comes from a table of fixed size, which counts values by hash. Also tells whether any posting can have more
    than GROUP rows.
    """
    cell = F.col("value").bitwiseXOR((F.col("pos") * F.lit(SPREAD)).cast("bigint")).bitwiseAND(F.lit(CELLS - 1))
    counted = nodes.select(F.posexplode("values").alias("pos", "value")).groupBy(cell.cast("int").alias("cell")).count().toArrow()
    load = np.zeros(CELLS, np.int64)
    load[counted["cell"].to_numpy()] = counted["count"].to_numpy()

    def post(batches):
        place = np.arange(COORDINATES, dtype=np.int64)
        for batch in batches:
            values = np.asarray(batch.column("values").flatten()).reshape(-1, COORDINATES).astype(np.int64)
            cells = (values ^ place * SPREAD) & (CELLS - 1)
            keys = (values & 0xFFFFFFFF) | place << 32
            rare = np.lexsort((keys, load[cells]), axis=1)[:, :PREFIX]
            near = (values & 0xFF).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.take_along_axis(keys, rare, 1).ravel()), batch.column("node").take(pa.array(np.repeat(np.arange(len(values)), PREFIX))),
                 pa.array([x for row in near for x in [row.tobytes()] * PREFIX], pa.binary())],
                ["posting", "node", "near"],
            )

    return map_batches(nodes.select("node", "values"), post, "posting bigint, node binary, near binary"), bool(load.max() > GROUP)


def _collisions(postings: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect all nodes of a posting that enough equal values connect."""

    def collide(batches):
        for rows in _whole_groups(batches, ["posting"]):
            keys, bounds = rows.column("posting").to_numpy(), _bounds(rows, ["posting"])
            sizes = np.diff(bounds)
            small = np.repeat(sizes <= FEW, sizes)
            near = np.frombuffer(b"".join(rows.column("near").to_pylist()), np.uint8).reshape(-1, COORDINATES)
            left, right = [np.empty(0, int)], [np.empty(0, int)]
            for step in range(1, FEW):
                i = np.flatnonzero(small[:-step] & (keys[:-step] == keys[step:]))
                i = i[(near[i] == near[i + step]).sum(axis=1) >= MATCHES]
                left.append(i + step)
                right.append(i)
            for k in np.flatnonzero(sizes > FEW):
                some = near[bounds[k] : bounds[k + 1]]
                first = joined(len(some), lambda i, rest: (some[rest] == some[i]).sum(axis=1) >= MATCHES)
                others = np.flatnonzero(first != np.arange(len(some)))
                left.append(others + bounds[k])
                right.append(first[others] + bounds[k])
            node = rows.column("node").combine_chunks()
            yield pa.RecordBatch.from_arrays([node.take(pa.array(np.concatenate(x))) for x in (left, right)], ["a", "b"])

    return map_batches(postings.repartition("posting").sortWithinPartitions("posting", "node"), collide, "a binary, b binary")


def _families(nodes: DataFrame) -> DataFrame:
    """The nodes that have candidates, with the family that candidates lead to: node, row_key, size, family."""
    postings, some_large = _postings(nodes)
    if some_large:
        large = written(postings.groupBy("posting").agg(F.count("*").alias("rows"), F.min("node").alias("b")).where(F.col("rows") > GROUP), "large-postings")
        whole = postings.join(large, "posting").select(F.col("node").alias("a"), "b").where("a != b")
        pairs = _collisions(postings.join(large, "posting", "left_anti")).union(whole)
    else:
        pairs = _collisions(postings)
    reached = smallest_reachable(written(pairs.distinct(), "candidates"), nodes.select("node", "value"))
    family = reached.select(F.col("node").alias("n"), F.xxhash64("root").alias("family"))
    return written(nodes.select("node", "row_key", "size").join(family, F.col("node") == F.col("n")).drop("n"), "families")


def _links(docs: DataFrame, placed: DataFrame, width: int) -> DataFrame:
    """Pairs (a, b) that connect all nodes of a family's part (row_key, node, family, part) that links connect."""

    def compare(batches):
        for rows in _whole_groups(batches, ["family", "part"]):
            bounds, node = _bounds(rows, ["family", "part"]), rows.column("node").combine_chunks()
            left, right = [], []
            for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                if end - begin < 2:
                    continue
                parts = [shingle_sets(p.column("text").to_pylist(), width) for b in rows.slice(begin, end - begin).select(["text"]).to_batches() for p in slices(b, STEP)]
                sizes = np.concatenate([np.diff(starts) for _, starts in parts])
                codes = np.unique(np.concatenate([hashes for hashes, _ in parts]), return_inverse=True)[1].astype(np.int32)
                sets, has = np.split(codes, np.cumsum(sizes)[:-1]), np.zeros(codes.max() + 1, bool)

                def similar(i, rest):
                    has[sets[i]] = True
                    both = np.add.reduceat(has[np.concatenate([sets[k] for k in rest])], np.cumsum(sizes[rest]) - sizes[rest], dtype=np.int64)
                    has[sets[i]] = False
                    return 100 * both >= PERCENT * (sizes[i] + sizes[rest] - both)

                first = joined(len(sets), similar)
                others = np.flatnonzero(first != np.arange(len(sets)))
                left.extend((others + begin).tolist())
                right.extend((first[others] + begin).tolist())
            yield pa.RecordBatch.from_arrays([node.take(pa.array(x, pa.int64())) for x in (left, right)], ["a", "b"])

    texts = docs.select(F.col("row_key").alias("key"), "text").join(placed, F.col("key") == F.col("row_key")).dropDuplicates(["row_key", "part"])
    met = texts.select("family", "part", "node", "text").repartition("family", "part").sortWithinPartitions("family", "part", "node")
    return written(map_batches(met, compare, "a binary, b binary"), "links")


def _blocks(size: str) -> Column:
    return F.ceil(F.col(size) / BLOCK)


def _second_meeting(families: DataFrame, large: DataFrame, labels: DataFrame) -> DataFrame:
    """Places where texts of ``large`` families meet all those that the first meeting left in other groups.

    Texts outside a family's largest group are guests. All texts are dealt to blocks, guests also to blocks of their
    own, and each two blocks share a part.
    """
    roots = labels.select(F.col("node").alias("n"), "root")
    rows = families.join(large.select("family"), "family").join(roots, F.col("node") == F.col("n"), "left")
    rows = written(rows.select("node", "row_key", "size", "family", F.coalesce("root", "node").alias("label")), "large-families")
    groups = rows.groupBy("family", "label").agg(F.sum("size").alias("size"))
    sizes = groups.groupBy("family").agg(F.sum("size").alias("all"), F.max(F.struct("size", "label")).alias("main"))
    sizes = sizes.select("family", "all", (F.col("all") - F.col("main.size")).alias("guests"), F.col("main.label").alias("main")).where("guests > 0")
    numbers = lambda size: F.sequence(F.lit(0).cast("bigint"), _blocks(size) - 1)
    block = lambda size: F.pmod(F.xxhash64("node"), _blocks(size))
    as_host = F.transform(numbers("guests"), lambda guest: block("all") * _blocks("guests") + guest)
    as_guest = F.transform(numbers("all"), lambda host: host * _blocks("guests") + block("guests"))
    places = F.when(F.col("label") == F.col("main"), as_host).otherwise(F.array_union(as_host, as_guest))
    return rows.join(sizes, "family").select("row_key", "node", "family", F.explode(places).alias("part"))


def near_duplicate_groups(docs: DataFrame, width: int = SHINGLE) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, row_key, n_shingles, component_id and kept.

    ``component_id`` is the smallest doc_id that links lead to, and ``kept`` marks the row that has it. Null text and
    text without words have no shingles and no links. Repeated rows have equal results. Rows with one doc_id
    and different texts are linked only by their texts.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64(F.col("doc_id").cast("bigint"), "text").alias("row_key"), "text")
    rows = signatures(docs, width)
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("value"), F.first("n_shingles").alias("size"), F.min(F.struct("row_key", "values")).alias("r")
    )
    nodes = written(nodes.select("node", "value", "size", "r.*"), "nodes")
    families = _families(nodes)
    large = written(families.groupBy("family").agg(F.sum("size").alias("all")).where(F.col("all") > BLOCK), "large-families")
    part = F.coalesce(F.pmod(F.xxhash64("node"), _blocks("all")), F.lit(0)).cast("bigint").alias("part")
    links = _links(docs, families.join(large, "family", "left").select("row_key", "node", "family", part), width)
    labels = smallest_reachable(links, nodes.select("node", "value"))
    if not large.isEmpty():
        links = links.union(_links(docs, _second_meeting(families, large, labels), width))
        labels = smallest_reachable(links, nodes.select("node", "value"))
    own = nodes.select("node", F.col("value").alias("own")).join(labels.select("node", "value"), "node", "left")
    result = rows.select("doc_id", "row_key", "n_shingles", F.col("node").alias("of")).join(
        own.select("node", F.coalesce("value", "own").alias("least")), F.col("of") == F.col("node"), "left"
    )
    return result.select("doc_id", "row_key", "n_shingles", F.coalesce("least", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def keep_one_each(docs: DataFrame, width: int = SHINGLE) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, and of repeated rows."""
    kept = near_duplicate_groups(docs, width).where("kept").select("row_key").distinct()
    keyed = docs.select(F.xxhash64(F.col("doc_id").cast("bigint"), "text").alias("key"), F.struct("*").alias("doc"))
    return keyed.join(kept, F.col("key") == F.col("row_key"), "left_semi").dropDuplicates(["key"]).select("doc.*")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    groups = near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")
