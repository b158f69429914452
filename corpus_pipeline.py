"""The training corpus from raw documents, in stages that are each written before the next one begins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.llm import mixing, near_duplicates, quality, secret_scan, sentence_pieces
from railcast.llm.tables import read_table, written


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that the quality rules reject."""
    return quality.keep_good(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, by five-word shingles."""
    return near_duplicates.keep_one_each(docs, width=5)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """With secrets masked, and n_chars brought up to date."""
    masked = secret_scan.mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as its source's target weight asks for."""
    return mixing.mix_documents(docs)


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """With SentencePiece ids, and the text that they decode to."""
    encoded = sentence_pieces.encode_pieces(docs, sentence_pieces.model_file(), F.struct("doc_id", "lang", "source"))
    return encoded.select("doc.*", "piece_ids", F.col("decoded").alias("text"))


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", one_of_each),
    ("secrets", without_secrets),
    ("mixing", mixed),
    ("sentence pieces", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, over the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
