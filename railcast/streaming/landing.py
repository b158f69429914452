"""The landing stream and its per-job log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railcast.functions.timeparse import partition_date_string

# One row per landed object of any feed; columns a feed does not have are null.
LANDING_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("object_key", T.StringType()),
        T.StructField("network_id", T.LongType()),
        T.StructField("point_id", T.LongType()),
        T.StructField("mode", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)


def landed_stream(spark: SparkSession, landing_dir: str, feeds=None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed objects, oldest files first, optionally limited to some feeds and to so many files a batch."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_dir)
    if feeds:
        stream = stream.where(F.col("feed").isin(*feeds))
    return stream


def run_until_caught_up(stream: DataFrame, checkpoint: str, handler) -> None:
    """Process everything available now in micro-batches, then stop (restartable)."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


LOG_SCHEMA = T.StructType(
    list(LANDING_SCHEMA.fields)
    + [T.StructField("batch_id", T.LongType()), T.StructField("partition_date", T.StringType())]
)


def append_to_log(batch: DataFrame, log_path: str, batch_id: int) -> None:
    """Store a batch by partition date, then batch, so later reads list only the dates they need.

    A repeated batch replaces what it stored before.
    """
    dated = batch.withColumn("partition_date", partition_date_string(F.col("year"), F.col("month"), F.col("day")))
    stored = dated.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
    stored.option("partitionOverwriteMode", "dynamic").partitionBy("partition_date", "batch_id").parquet(log_path)


def read_log(spark: SparkSession, log_path: str, dates: list[str]) -> DataFrame:
    """Every logged object of the partition dates ``dates``, across all batches so far."""
    folders = [f"{log_path.rstrip('/')}/partition_date={date}" for date in dates]
    return spark.read.schema(LOG_SCHEMA).option("basePath", log_path).parquet(*folders).select(*LANDING_SCHEMA.fieldNames())


def touched(batch: DataFrame, *extra) -> list:
    """The distinct ``(partition_date, *extra)`` values of a batch (a handful per batch)."""
    dates = partition_date_string(F.col("year"), F.col("month"), F.col("day")).alias("partition_date")
    rows = batch.select(dates, *extra).distinct().collect()
    return sorted(tuple(r) for r in rows)
