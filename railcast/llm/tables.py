"""Expressions and helpers that the text jobs share."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable
from functools import lru_cache

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import railcast
from railcast.session import new_run_dir

BLANKS = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """The runs of characters other than ASCII white space; no words for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in the shared folder: computed once, and safe when executors are lost."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@lru_cache(maxsize=8)
def _package_file(application: str) -> str:
    top = os.path.dirname(os.path.abspath(railcast.__file__))
    path = os.path.join(tempfile.mkdtemp(prefix="railcast-code-"), "railcast.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as out:
        for folder, _, names in os.walk(top):
            for name in (n for n in names if n.endswith(".py")):
                file = os.path.join(folder, name)
                out.write(file, os.path.relpath(file, os.path.dirname(top)))
    return path


def ship_package(spark: SparkSession) -> None:
    """Lets the Python workers of all executors import this package, installed there or not."""
    known = _package_file.cache_info().misses
    path = _package_file(spark.sparkContext.applicationId)
    if _package_file.cache_info().misses > known:
        spark.sparkContext.addPyFile(path)


def map_batches(df: DataFrame, work: Callable, schema: str) -> DataFrame:
    """``mapInArrow`` with a function that needs this package."""
    ship_package(df.sparkSession)
    return df.mapInArrow(work, schema)


def slices(batch, most_rows: int, most_bytes: int = 2 << 20):
    """An Arrow batch in parts of so many rows and bytes at most; a larger row is a part of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0)
    start = held = 0
    for row, size in enumerate(sizes.to_pylist()):
        if row > start and (row - start == most_rows or held + size > most_bytes):
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size
    if start < batch.num_rows:
        yield batch.slice(start)


def read_table(spark, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")
