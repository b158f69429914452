"""Token ids of documents in binary files, with fast access to single short documents.

Each document's ids are compressed on their own, with one zstandard dictionary for all files that was
trained on serialized ids. A file is: the magic bytes, the SHA-256 of the dictionary, the compressed
documents, then an index (doc ids, which of them are null, byte offsets, token counts) and its place.
"""

from __future__ import annotations

import hashlib
import os
import struct
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from railcast.llm.shared_files import create, open_file, own_name
from railcast.llm.tables import map_batches, read_table, written
from railcast.session import new_run_dir

MAGIC = b"TOKENS01"
END_ID = 2
DICTIONARY_BYTES = 64 * 1024
#: The dictionary learns from this many documents of at most so many characters. It changes sizes, not contents.
SAMPLE_DOCS, SAMPLE_CHARS = 1000, 20_000
KNOWN_WORDS = 1_000_000


class WordEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct word once.

    Such a tokenizer never joins a letter to a following space, nor letters to a following comma or full
    stop, so a text may be cut there. A text where a cut is not safe (white space in a row, special
    tokens) is encoded whole.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words: dict[str, bytes | None] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: set[str]) -> None:
        parts = {}
        for word in new:
            stem = word.rstrip(",.")
            if stem != word and stem.lstrip(" ").isalpha():
                parts[word] = stem, word[len(stem) :]
        missing = list(new.difference(parts).union(*parts.values()).difference(self.words))
        for word, ids in zip(missing, self._encode(missing)):
            self.words[word] = None if word[:1] == " " and (word == " " or word[1].isspace()) else ids
        for word, (stem, end) in parts.items():
            self.words[word] = self.words[stem] + self.words[end]

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if "\0" not in text and not any(s in text for s in self.special):
            words = text.replace(" ", "\0 ").split("\0")
            new = set(words).difference(self.words)
            self._learn(new)
            try:
                return b"".join(map(self.words.__getitem__, words))
            except TypeError:  # a cut that is not safe
                pass
            finally:
                if len(self.words) > KNOWN_WORDS:  # the frequent ones came early
                    for word in new:
                        del self.words[word]
        return self._encode([text])[0]


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(tokenizer_json)


def train_dictionary(docs: DataFrame, tokenizer_json: str) -> bytes:
    """The shared dictionary; empty where there is too little text to learn from."""
    short = docs.where(F.length("text").between(1, SAMPLE_CHARS)).select("text", F.xxhash64("text").alias("hash"))
    # About twice the sample leaves the executors, however many partitions there are.
    share = min(1.0, 2 * SAMPLE_DOCS / max(1, short.count()))
    few = short.where(F.col("hash") <= int(-(2**63) + share * (2**64 - 1025)))
    texts = [r.text for r in few.dropDuplicates(["hash"]).orderBy("hash").limit(SAMPLE_DOCS).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, list(map(_encoder(tokenizer_json).encode, texts))).as_bytes()
    except zstandard.ZstdError:
        return b""


def _zstd_dictionary(dictionary: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> tuple[DataFrame, bytes]:
    """Writes all documents in ascending doc_id order (null first): the manifest and the dictionary.

    Null text counts as empty: just the end id. Rows with equal ids stand side by side, in any order. A
    doc_id with very many rows is spread over files by its texts. An empty table gives an empty manifest.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    dictionary = train_dictionary(docs, tokenizer_json)
    folder = new_run_dir(docs.sparkSession, "token-files")
    end = np.array([end_id], "<u4").tobytes()

    def write(batches):
        encode = _encoder(tokenizer_json).encode
        compress = zstandard.ZstdCompressor(level=3, **_zstd_dictionary(dictionary)).compress
        path, ids, offsets, counts = own_name(folder, ".tok"), [], [], []
        with create(path) as out:
            out.write(MAGIC + hashlib.sha256(dictionary).digest())
            for batch in batches:
                ids += batch.column("doc_id").to_pylist()
                for text in batch.column("text"):
                    tokens = encode(text.as_py() or "")
                    offsets.append(out.tell())
                    out.write(compress(tokens + end))
                    counts.append(len(tokens) // 4 + 1)
            offsets.append(out.tell())
            out.write(np.array([i or 0 for i in ids], "<i8").tobytes() + np.array([i is None for i in ids], "u1").tobytes())
            out.write(np.array(offsets, "<i8").tobytes() + np.array(counts, "<i8").tobytes())
            out.write(struct.pack("<qq", offsets[-1], len(ids)))
        if ids:
            from pyspark import TaskContext

            yield pa.RecordBatch.from_pydict({
                "part": pa.array([TaskContext.get().partitionId()], pa.int64()), "path": pa.array([path]),
                "n_docs": pa.array([len(ids)], pa.int64()), "n_tokens": pa.array([sum(counts)], pa.int64()),
            })

    ordered = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").orderBy("doc_id", F.xxhash64("text"))
    manifest = map_batches(ordered, write, "part bigint, path string, n_docs bigint, n_tokens bigint")
    return written(manifest, "token-manifest"), dictionary


class TokenFile:
    """Reads documents of one file by their position in it."""

    def __init__(self, path: str, dictionary: bytes) -> None:
        self.file = open_file(path)
        if self.file.read(8) != MAGIC or self.file.read(32) != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{path} is no token file of this dictionary")
        size = self.file.size()
        self.file.seek(size - 16)
        at, n = struct.unpack("<qq", self.file.read(16))
        self.file.seek(at)
        index = self.file.read(size - 16 - at)
        ids, null = np.frombuffer(index, "<i8", n), np.frombuffer(index, "u1", n, 8 * n)
        self.doc_ids = pa.array(ids, mask=null.astype(bool))
        self.offsets, self.counts = np.frombuffer(index, "<i8", n + 1, 9 * n), np.frombuffer(index, "<i8", n, 17 * n + 8)
        self.decompress = zstandard.ZstdDecompressor(**_zstd_dictionary(dictionary)).decompress

    def tokens(self, position: int) -> bytes:
        """The ids of one document as little-endian unsigned 32-bit integers, end id included."""
        self.file.seek(int(self.offsets[position]))
        return self.decompress(self.file.read(int(self.offsets[position + 1] - self.offsets[position])))


def read_token_files(manifest: DataFrame, dictionary: bytes) -> DataFrame:
    """Per document, from the files: doc_id, where its ids start among all, how many, and their CRC-32."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = manifest.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first"))

    def read(batches):
        for batch in batches:
            for path, first in zip(batch.column("path").to_pylist(), batch.column("first").to_pylist()):
                file = TokenFile(path, dictionary)
                sums = [zlib.crc32(file.tokens(i)) for i in range(len(file.counts))]
                yield pa.RecordBatch.from_arrays(
                    [file.doc_ids, pa.array(first + np.cumsum(file.counts) - file.counts), pa.array(file.counts), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    spread = files.repartition(max(1, manifest.count()))
    return map_batches(spread, read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes every document's token ids and reads the files back."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_files(*write_token_files(read_table(spark, sf_dir, "documents"), path))
