"""Web pages as WARC archives, written in parallel and read back.

Pages are sorted into ranges of page_id, so the same table always gives the same files. A payload that occurs
several times is stored once; its other records point to the first. Files are written under temporary
names, listed in a manifest, and then renamed.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.llm.shared_files import create, open_file, own_name, rename
from railcast.llm.tables import map_batches, read_table, written
from railcast.session import new_run_dir

#: Payload bytes of one range of pages, and compressed bytes after which a range's next file begins.
RANGE_BYTES, FILE_BYTES = 32 << 20, 1 << 30
#: Pages carry no time of capture, and a record must have one.
DATE = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(name: str, url: str | None, payload: bytes, first: str | None) -> bytes:
    """One compressed record; with ``first``, the name of an equal record, it points there and has no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if first else 'response'}", f"WARC-Record-ID: <{name}>", f"WARC-Date: {DATE}",
        *([f"WARC-Target-URI: {re.sub(r'[^!-~]+', lambda m: quote(m[0]), url)}"] if url else []),
        f"WARC-Payload-Digest: sha1:{digest(payload)}", f"WARC-Block-Digest: sha1:{digest(block)}",
        *([f"WARC-Refers-To: <{first}>", f"WARC-Profile: {PROFILE}"] if first else []),
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    pack = zlib.compressobj(6, wbits=31)
    return pack.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def records(stream):
    """(headers by lower-case name, block) of every record in an uncompressed archive."""
    while stream.readline():
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))
        stream.read(4)


def _packed(batches):
    """Payloads compressed, with their sizes and digests: they are stored and shuffled before they reach their archive."""
    pack = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        payloads = batch.column("payload")
        rows = [(pack.compress(data), len(data), hashlib.sha1(data).digest()) for data in (x.as_py() for x in payloads)]
        columns = [pa.array(x, t) for x, t in zip(zip(*rows), (pa.binary(), pa.int64(), pa.binary()))] if rows else [payloads, pa.array([], pa.int64()), payloads]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("page_id", "url", "row")), *columns], ["page_id", "url", "row", "payload", "size", "sha1"])


def _references(rows: DataFrame, least_bytes: int) -> DataFrame:
    """For rows whose payload another row holds: page_id, url, row, and in ``first`` that other row."""
    repeatable = rows.where(F.col("size") >= least_bytes).select("page_id", "url", "row", "sha1")
    firsts = (
        repeatable.groupBy(F.col("sha1").alias("of"))
        .agg(F.min(F.struct(F.col("page_id").isNull(), "page_id", "url", "row")).alias("f"), F.count("*").alias("n"))
        .where("n > 1").select("of", F.struct("f.page_id", "f.row").alias("first"))
    )
    return repeatable.join(firsts, F.col("sha1") == F.col("of")).where(F.col("first.row") != F.col("row")).select("page_id", "url", "row", "first")


def _range_of(rows: DataFrame, n_ranges: int):
    """Numbers the ranges of page_id. Their bounds come from about 50 rows for each, picked by hash.

    A page_id that fills several ranges is spread over them by row. Null ids come first.
    """
    n_rows = rows.count()
    every = max(1, n_rows // (50 * n_ranges))
    key = F.coalesce("page_id", F.lit(-(2**63)))
    picked = rows.where(F.pmod(F.xxhash64("page_id", "row"), F.lit(every)) == 0).select(key.alias("k")).orderBy("k")
    sample = np.array([r.k for r in picked.collect()], np.int64)
    bounds = sample[np.arange(1, n_ranges) * len(sample) // n_ranges] if len(sample) else sample

    @F.pandas_udf("int")
    def number(ids: pd.Series, row: pd.Series) -> pd.Series:
        low, high = np.searchsorted(bounds, ids, "left"), np.searchsorted(bounds, ids, "right")
        return pd.Series(low + row.to_numpy() % (high - low + 1), dtype="int32")

    return number(key, F.col("row"))


def write_archives(pages: DataFrame, least_bytes: int = 0, range_bytes: int = RANGE_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Writes a record per row of ``pages`` (page_id, url, html); returns the manifest: path and n_records.

    Of equal payloads of ``least_bytes`` or more, the smallest page_id's record holds the payload. Null html is an
    empty payload, a null url is left out, repeated rows are records of their own. No rows: no files.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    numbered = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", payload.alias("payload"), F.monotonically_increasing_id().alias("row"))
    rows = written(map_batches(numbered, _packed, "page_id bigint, url string, row bigint, payload binary, size bigint, sha1 binary"), "archive-pages")
    folder = new_run_dir(pages.sparkSession, "archives")
    n_ranges = max(1, -(-(rows.agg(F.sum("size")).first()[0] or 0) // range_bytes))
    # A reference is a row without payload, sorted in front of the page it belongs to: so payloads are shuffled only once.
    both = rows.select("page_id", "url", "row", "payload").unionByName(_references(rows, least_bytes), allowMissingColumns=True)
    ranged = both.withColumn("part", _range_of(rows, n_ranges))
    name = lambda page, row: f"urn:page:{'' if page is None else page}:{row}"

    def write(batches):
        out, done, part, number, first = None, [], None, 0, None
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            for r in batch.to_pylist():
                if r["payload"] is None:
                    first = name(r["first"]["page_id"], r["first"]["row"])
                    continue
                if out is None or r["part"] != part or out.tell() >= file_bytes:
                    if out:
                        out.close()
                    part, number = r["part"], number + 1 if r["part"] == part else 0
                    done.append([own_name(f"{folder}/unfinished", ".warc.gz"), f"{folder}/pages-{part:06}-{number:04}.warc.gz", 0])
                    out = create(done[-1][0])
                out.write(record(name(r["page_id"], r["row"]), r["url"], unpack.decompress(r["payload"]), first))
                done[-1][2] += 1
                first = None
        if out:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], ["temporary", "path", "n_records"])

    def finish(batches):
        for batch in batches:
            for old, new in zip(batch.column("temporary").to_pylist(), batch.column("path").to_pylist()):
                rename(old, new)
            yield batch.select(["path", "n_records"])

    placed = ranged.repartitionById(n_ranges, F.col("part")).sortWithinPartitions("part", "page_id", "url", "row", F.col("payload").isNotNull())
    manifest = written(map_batches(placed, write, "temporary string, path string, n_records bigint"), "archive-files")
    return written(map_batches(manifest, finish, "path string, n_records bigint"), "archive-manifest")


def read_archives(manifest: DataFrame) -> DataFrame:
    """Every record of the archives: its page, its payload's size and digest, its type and the page it refers to."""
    page = lambda name: int(i) if (i := name.strip("<>").split(":")[2]) else None

    def read(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows = []
                with open_file(path) as file, gzip.open(file) as stream:
                    for headers, block in records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        kind, stated = headers["warc-type"], headers["warc-payload-digest"].removeprefix("sha1:")
                        if digest(block) != headers["warc-block-digest"].removeprefix("sha1:") or kind == "response" and digest(payload) != stated:
                            raise ValueError(f"{path}: {headers['warc-record-id']} is damaged")
                        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                        rows.append((page(headers["warc-record-id"]), size, stated, kind, page(headers["warc-refers-to"]) if kind == "revisit" else None))
                columns = [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    schema = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    return map_batches(manifest.repartition(max(1, manifest.count())), read, schema)


def web_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes all pages to archives and reads them back."""
    return read_archives(write_archives(read_table(spark, sf_dir, "pages")))
