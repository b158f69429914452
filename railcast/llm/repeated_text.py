"""Long passages that occur more than once, found by sorting suffixes and removed everywhere.

Only starts that can repeat are sorted. In every 400-byte string one 200-byte part is the anchor: the one with the
smallest hash. Equal strings have equal anchors, so the starts that share an anchor occurrence form a window, and
a window whose anchor occurs nowhere else holds nothing repeated. Equal windows are sorted as one.

The rest is sorted deep and shallow: multikey quicksort on the first bytes, eight at a time, then blind tries for
the groups that still agree, which skip all common bytes and look only at those where members branch.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.llm.tables import map_batches, read_table, slices, written

LENGTH = 400
ANCHOR = LENGTH // 2
SHALLOW = 32
#: Long texts are scanned in pieces of so many starts; the place within a piece fits the low bits of a hash.
PIECE = 1 << 20
PLACE = np.uint64((1 << 21) - 1)
FACTOR = 0x9E3779B97F4A7C15
#: Windows sorted at once, unless one anchor has more.
TOGETHER = 8000


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """The factor's powers and their inverses, modulo 2**64."""
    power = lambda base: np.multiply.accumulate(np.array([1] + [base] * (PIECE + LENGTH), np.uint64))
    return power(FACTOR), power(pow(FACTOR, -1, 2**64))


def windows(data: bytes, length: int = LENGTH) -> list[tuple[np.ndarray, ...]]:
    """For each piece of a text its windows: first start, number of starts, and the anchor's place and hash."""
    found = []
    part = length // 2
    up, down = _powers()
    for at in range(0, len(data) - length + 1, PIECE):
        piece = np.frombuffer(data, np.uint8, min(len(data) - at, PIECE + length - 1), at).astype(np.uint64) + np.uint64(1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(piece * down[: len(piece)])])
        hashes = (sums[part:] - sums[:-part]) * up[: len(piece) - part + 1]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        hashes ^= hashes >> np.uint64(32)
        # The smallest of each run of hashes, the first if equal: from running minima of blocks in both directions.
        size = length - part + 1
        keyed = (hashes & ~PLACE) | np.arange(len(hashes), dtype=np.uint64)
        n_starts = len(hashes) - size + 1
        blocks = np.pad(keyed, (0, -len(keyed) % size), constant_values=~np.uint64(0)).reshape(-1, size)
        onward = np.minimum.accumulate(blocks, axis=1).ravel()
        back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        place = (np.minimum(back[:n_starts], onward[size - 1 : size - 1 + n_starts]) & PLACE).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        found.append((first + at, np.diff(np.append(first, n_starts)), place[first] + at, hashes[place[first]].view(np.int64)))
    return found


def equal_strings(data: np.ndarray, starts: np.ndarray, groups: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Which starts (as indices) have an equal string of ``length`` bytes at another start of their group."""
    words = np.ndarray((len(data) - 7,), ">u8", data, strides=(1,))
    left = np.argsort(groups, kind="stable")
    new = np.diff(groups[left], prepend=-1) != 0

    def without_single(left, new):
        keep = ~(new & np.append(new[1:], True))
        return left[keep], new[keep]

    def sort_by(left, new, word):
        group = np.cumsum(new)
        order = np.lexsort((word, group))
        group, word = group[order], word[order]
        return left[order], np.concatenate([[True], (group[1:] != group[:-1]) | (word[1:] != word[:-1])])[: len(left)]

    left, new = without_single(left, new)
    for depth in [*range(0, length - 7, 8), *([length - 8] if length % 8 else [])]:
        if not len(left):
            break
        word = words[starts[left] + depth].astype(np.uint64)
        if depth < SHALLOW:
            left, new = without_single(*sort_by(left, new, word))
            continue
        number = np.cumsum(new) - 1
        branches = np.zeros(number[-1] + 1, bool)
        branches[number[word != word[np.flatnonzero(new)][number]]] = True
        if branches.any():  # members that agree here are not touched
            apart = branches[number]
            sorted_left, sorted_new = without_single(*sort_by(left[apart], new[apart], word[apart]))
            left, new = np.concatenate([left[~apart], sorted_left]), np.concatenate([new[~apart], sorted_new])
    return left


def _scan(docs: DataFrame) -> DataFrame:
    """A row per window of every text."""

    def scan(batches):
        for batch in batches:
            for part in slices(batch, 200):
                texts = [(t or "").encode("utf-8", "surrogatepass") for t in part.column("text").to_pylist()]
                found = [(key, t, *w) for key, t in zip(part.column("row_key").to_pylist(), texts) for w in windows(t)]
                if found:
                    keys = np.concatenate([np.full(len(f[2]), f[0]) for f in found])
                    content = [xxhash.xxh3_64_intdigest(t[s : s + n + LENGTH - 1]) for _, t, ss, ns, _, _ in found for s, n in zip(ss.tolist(), ns.tolist())]
                    start, n_starts, place, anchor = (np.concatenate([f[i] for f in found]) for i in range(2, 6))
                    columns = keys, start, n_starts, place - start, anchor, np.array(content, np.uint64).view(np.int64)
                    yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["row_key", "start", "n_starts", "place", "anchor", "content"])

    fields = "row_key bigint, start bigint, n_starts bigint, place bigint, anchor bigint, content bigint"
    return written(map_batches(docs.select("row_key", "text"), scan, fields), "windows")


def _with_shared_anchor(places: DataFrame) -> DataFrame:
    """The windows whose anchor has others, and whether those are ``mixed``, that is, not all equal.

    A common passage can have most of the windows. Spark splits its share of the join among tasks only if neither side
    comes straight from an aggregate, so the anchors are written first.
    """
    shared = places.groupBy(F.col("anchor").alias("a")).agg(F.count("*").alias("all"), (F.min("content") != F.max("content")).alias("mixed")).where("all > 1").drop("all")
    return places.join(written(shared, "shared-anchors"), F.col("anchor") == F.col("a")).drop("a")


def _repeated_starts(members: DataFrame) -> DataFrame:
    """Sorts the starts of windows (anchor, content, n, place, n_starts, bytes): ranges of repeated starts per content."""

    def ranges(rows: pa.Table):
        texts, places = rows.column("bytes").to_pylist(), rows.column("place").to_numpy()
        counts, copies = rows.column("n_starts").to_numpy(), rows.column("n").to_numpy()
        data = np.frombuffer(b"".join(texts) + bytes(8), np.uint8)
        begins = np.cumsum([0, *map(len, texts)])[:-1]
        owner = np.repeat(np.arange(len(texts)), counts)
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        anchors = np.unique(rows.column("anchor").to_numpy(), return_inverse=True)[1]
        # Equal strings have their anchor at the same place.
        repeated = copies[owner] > 1
        repeated[equal_strings(data, begins[owner] + inside, anchors[owner] * (1 << 20) + places[owner] - inside)] = True
        edge = np.concatenate([[True], (owner[1:] != owner[:-1]) | (repeated[1:] != repeated[:-1])])
        first = np.flatnonzero(edge)
        last = np.append(first[1:], len(owner)) - 1
        first, last = first[repeated[first]], last[repeated[first]]
        return pa.RecordBatch.from_arrays(
            [rows.column(c).take(pa.array(owner[first])).combine_chunks() for c in ("anchor", "content")] + [pa.array(inside[first]), pa.array(inside[last])],
            ["anchor", "content", "first", "last"],
        )

    def sort(batches):
        rest = None
        for batch in batches:
            batch = pa.Table.from_batches([batch])
            rest = batch if rest is None else pa.concat_tables([rest, batch])
            while rest.num_rows > TOGETHER:
                anchors = rest.column("anchor").to_numpy()
                same = np.flatnonzero(anchors[TOGETHER:] != anchors[TOGETHER - 1])
                if not len(same):
                    break
                yield ranges(rest.slice(0, TOGETHER + same[0]))
                rest = rest.slice(TOGETHER + same[0])
        if rest is not None and rest.num_rows:
            yield ranges(rest)

    placed = members.repartition("anchor").sortWithinPartitions("anchor")
    return map_batches(placed, sort, "anchor bigint, content bigint, first bigint, last bigint")


def remove_repeated(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its size in UTF-8 bytes, the bytes and runs removed, the rest's SHA-256, and its text.

    A byte goes if a 400-byte string over it also starts anywhere else, in the same text or another. Null counts
    as empty, shorter texts stay whole, and repeated rows count as texts of their own. Where a cut parts the bytes of
    a character, ``text`` leaves out what remains of it.
    """
    keyed = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("doc_id", "text").alias("row_key"), "text")
    suspects = written(_with_shared_anchor(_scan(keyed)), "repeated-anchors")
    texts = written(keyed.select("row_key", "text").join(suspects.select("row_key").distinct(), "row_key", "left_semi"), "repeated-texts").withColumnRenamed("row_key", "key")

    one_each = suspects.where("mixed").groupBy("anchor", "content").agg(F.count("*").alias("n"), F.min(F.struct("row_key", "start", "n_starts", "place")).alias("w"))
    wanted = one_each.groupBy("w.row_key").agg(F.collect_list(F.struct("anchor", "content", "n", "w.start", "w.n_starts", "w.place")).alias("windows"))

    def cut(batches):
        for batch in batches:
            for text, found in zip(batch.column("text"), batch.column("windows")):
                data, found = text.as_py().encode("utf-8", "surrogatepass"), found.as_py()
                columns = [pa.array([w[c] for w in found], pa.int64()) for c in ("anchor", "content", "n", "n_starts", "place")]
                parts = pa.array([data[w["start"] : w["start"] + w["n_starts"] + LENGTH - 1] for w in found], pa.binary())
                yield pa.RecordBatch.from_arrays([*columns, parts], ["anchor", "content", "n", "n_starts", "place", "bytes"])

    members = map_batches(
        wanted.join(texts.dropDuplicates(["key"]), F.col("row_key") == F.col("key")).select("text", "windows"), cut,
        "anchor bigint, content bigint, n bigint, n_starts bigint, place bigint, bytes binary",
    )
    ranges = written(_repeated_starts(members), "repeated-starts").withColumnsRenamed({"anchor": "a", "content": "c"})
    mixed = suspects.where("mixed").join(ranges, (F.col("anchor") == F.col("a")) & (F.col("content") == F.col("c")))
    spans = mixed.select("row_key", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last")).union(
        suspects.where("not mixed").select("row_key", "start", F.col("start") + F.col("n_starts") - 1)
    )
    by_text = spans.groupBy("row_key").agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("spans"))

    def strip(batches):
        for batch in batches:
            rows = []
            for key, text, spans in zip(batch.column("row_key"), batch.column("text"), batch.column("spans")):
                data, kept, at, runs = text.as_py().encode("utf-8", "surrogatepass"), [], 0, 0
                for span in spans.as_py():
                    if span["first"] > at or not runs:
                        kept.append(data[at : span["first"]])
                        runs += 1
                    at = max(at, span["last"] + LENGTH)
                rest = b"".join([*kept, data[at:]])
                rows.append((key.as_py(), len(data) - len(rest), runs, hashlib.sha256(rest).hexdigest(), rest.decode("utf-8", "ignore")))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["key", "n_removed", "n_spans", "sha256", "rest"])

    stripped = map_batches(
        by_text.join(texts.dropDuplicates(["key"]), F.col("row_key") == F.col("key")).select("row_key", "text", "spans"), strip,
        "key bigint, n_removed bigint, n_spans bigint, sha256 string, rest string",
    )
    whole = F.coalesce("text", F.lit(""))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return keyed.join(stripped, F.col("row_key") == F.col("key"), "left").select(
        "doc_id", F.octet_length(whole).cast("long").alias("n_bytes"), count("n_removed"), count("n_spans"),
        F.coalesce("sha256", F.sha2(whole, 256)).alias("kept_sha256"), F.coalesce("rest", whole).alias("text"),
    )


def repeated_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages that occur more than once."""
    return remove_repeated(read_table(spark, sf_dir, "documents"))
