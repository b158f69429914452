"""The landed-object tables: one row per landed object with its key, partition values and body.

Objects are re-landed when a run is retried, so a key can have several rows. Readers always
resolve a key to its latest landing: the greatest ``landed_at``, then the greatest body in binary
order. That resolution is one partial (map-side) aggregate plus one shuffle on ``object_key``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.functions.envelopes import envelope_array
from railcast.functions.timeparse import partition_date_string

# Feed name and the table holding its landed objects.
FEED_TABLES = {
    "line_status": "status_objects",
    "disruptions": "disruption_objects",
    "forecast": "forecast_objects",
}
OBJECT_COLUMNS = ("object_key", "network_id", "year", "month", "day", "hour", "landed_at", "body")
# A key within one partition date: the unit a daily job resolves to its latest landing.
DATED_KEY = ("object_key", "year", "month", "day")


def table_path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    # Times in the feeds are UTC instants or wall clocks read as UTC; pin the session zone.
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(table_path(base_dir, table))


def read_objects(spark: SparkSession, base_dir: str, feed: str) -> DataFrame:
    return read_table(spark, base_dir, FEED_TABLES[feed])


def parse_date(date: str) -> dt.date:
    """Validate a ``yyyy-MM-dd`` argument."""
    if not isinstance(date, str) or len(date) != 10:
        raise ValueError(f"expected a yyyy-MM-dd date, got {date!r}")
    try:
        parsed = dt.datetime.strptime(date, "%Y-%m-%d").date()
    except ValueError as exc:
        raise ValueError(f"expected a yyyy-MM-dd date, got {date!r}") from exc
    if parsed.isoformat() != date:
        raise ValueError(f"expected a yyyy-MM-dd date, got {date!r}")
    return parsed


def on_date(objects: DataFrame, date: str) -> DataFrame:
    """Objects whose partition values fall on ``date``; the filter reaches the scan."""
    d = parse_date(date)
    return objects.where((F.col("year") == d.year) & (F.col("month") == d.month) & (F.col("day") == d.day))


def in_date_range(objects: DataFrame, first: str, last: str) -> DataFrame:
    lo, hi = parse_date(first), parse_date(last)
    if lo > hi:
        raise ValueError(f"first date {first} is after last date {last}")
    day = F.make_date("year", "month", "day")
    return objects.where(
        (F.col("year") >= lo.year) & (F.col("year") <= hi.year) & day.between(F.lit(lo), F.lit(hi))
    )


def with_partition_date(df: DataFrame) -> DataFrame:
    return df.withColumn("partition_date", partition_date_string(F.col("year"), F.col("month"), F.col("day")))


def latest_landings(objects: DataFrame, keys=("object_key",)) -> DataFrame:
    """One row per key: the landing with the greatest ``landed_at``, then the greatest body.

    ``max`` over a struct compares fields left to right, strings in binary order. The partial
    aggregate drops repeated copies before the shuffle.
    """
    rest = [c for c in objects.columns if c not in keys and c not in ("landed_at", "body")]
    packed = F.struct("landed_at", "body", *rest)
    return (
        objects.groupBy(*keys)
        .agg(F.max(packed).alias("_latest"))
        .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in ("landed_at", "body", *rest)])
    )


def explode_envelopes(objects: DataFrame, keep_body: bool = False, with_variant: bool = False) -> DataFrame:
    """One row per envelope (``envelope_no``, ``envelope``, and the parsed variant ``v`` when
    asked) of each object; bodies without one vanish."""
    cols = [c for c in objects.columns if keep_body or c != "body"]
    return objects.select(*cols, F.inline(envelope_array(F.col("body"), with_variant)))


def all_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three object tables as one, with ``feed`` and ``target`` (mode, or point_id as text)."""
    frames = []
    for feed, table in FEED_TABLES.items():
        df = read_table(spark, base_dir, table)
        target = F.col("point_id").cast("string") if feed == "forecast" else F.col("mode")
        frames.append(df.select(F.lit(feed).alias("feed"), *OBJECT_COLUMNS, target.alias("target")))
    return frames[0].unionByName(frames[1]).unionByName(frames[2])
