"""Upserts into Parquet tables without rewriting them whole.

A table is partitioned by a column that every upsert batch touches only a few values of (a
hash bucket of the key, or a date). An upsert reads just the touched partitions, resolves them
with the batch, checkpoints the result (cutting lineage, so the partitions being replaced are
not read while written) and replaces only those partitions. Resolution is a symmetric
"keep the best row per key" aggregate, so batches can arrive in any order and a repeated batch
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railcast.plans.status_marts import CURRENT_COLUMNS, latest_snapshot_rows
from railcast.plans.weather_marts import newest_per_hour
from railcast.schemas import SILVER_WEATHER_COLUMNS, SILVER_WEATHER_HOURLY
from railcast.sources.parquet_store import write_date_partitions

LINE_BUCKETS = 8


def create_table(spark: SparkSession, path: str, schema: T.StructType, partition: str) -> None:
    """Create an empty partitioned table at ``path``."""
    spark.createDataFrame([], schema).write.mode("overwrite").partitionBy(partition).parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def upsert(spark: SparkSession, path: str, schema: T.StructType, partition: str, batch: DataFrame, resolve) -> int:
    """Merge ``batch`` into the table at ``path``; return the number of partitions replaced."""
    batch = batch.select(*schema.fieldNames()).checkpoint(eager=True)
    touched = [r[0] for r in batch.select(partition).distinct().collect()]
    if not touched:
        return 0
    stored = read_table(spark, path, schema).where(F.col(partition).isin(touched))
    merged = resolve(stored.unionByName(batch.select(*schema.fieldNames()))).select(*schema.fieldNames())
    write_date_partitions(merged.checkpoint(eager=True), path, column=partition)
    return len(touched)


# --- current status per line ---------------------------------------------------------------------

STATUS_TABLE = T.StructType(
    [
        T.StructField("network_id", T.LongType()),
        T.StructField("line_id", T.StringType()),
        T.StructField("status_id", T.LongType()),
        T.StructField("severity", T.IntegerType()),
        T.StructField("severity_description", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("is_disrupted", T.BooleanType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)


def _line_bucket(buckets: int = LINE_BUCKETS):
    return F.pmod(F.xxhash64("line_id"), F.lit(buckets)).cast("int")


def status_candidates(silver_status: DataFrame) -> DataFrame:
    """A batch's candidate per line: its latest snapshot, deduplicated per status_id."""
    return latest_snapshot_rows(silver_status).select(*CURRENT_COLUMNS).withColumn("bucket", _line_bucket())


def merge_line_status(spark: SparkSession, path: str, silver_status: DataFrame) -> int:
    """Upsert one batch of Silver status rows into the current-status table at ``path``.

    A line's stored rows are replaced by the candidate when its time is later; at an equal time
    the rows are combined and each status_id keeps its greater severity.
    """
    return upsert(spark, path, STATUS_TABLE, "bucket", status_candidates(silver_status), latest_snapshot_rows_bucketed)


def latest_snapshot_rows_bucketed(rows: DataFrame) -> DataFrame:
    return latest_snapshot_rows(rows).withColumn("bucket", _line_bucket())


# --- newest forecast per point and hour ----------------------------------------------------------

WEATHER_TABLE = T.StructType(
    list(SILVER_WEATHER_HOURLY.fields) + [T.StructField("observation_date", T.StringType())]
)


def _observation_date():
    return F.date_format("observation_time", "yyyy-MM-dd")


def merge_weather_hourly(spark: SparkSession, path: str, silver_weather: DataFrame) -> int:
    """Upsert one batch of Silver weather rows into the newest-forecast table at ``path``.

    The table is partitioned by observation date, so a day's batch replaces the two or three
    dates it forecasts. Rows without ingested_at are ignored.
    """
    batch = silver_weather.where(F.col("ingested_at").isNotNull()).select(*SILVER_WEATHER_COLUMNS).withColumn(
        "observation_date", _observation_date()
    )

    def resolve(rows: DataFrame) -> DataFrame:
        return newest_per_hour(rows.drop("observation_date")).withColumn("observation_date", _observation_date())

    return upsert(spark, path, WEATHER_TABLE, "observation_date", batch, resolve)
