"""Hourly weather history for model training: requested in date chunks, landed, and turned into Silver rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railcast.functions.timeparse import utc_literal
from railcast.plans.silver import weather_rows_from_files
from railcast.schemas import SILVER_WEATHER_HOURLY
from railcast.sources.http import archive_fetch_requests, archive_requests
from railcast.sources.ingest import fetch_and_land
from railcast.sources.landed_files import read_landed_files
from railcast.sources.parquet_store import read_partitioned, write_date_partitions

HISTORY_COLUMNS = [c for c in SILVER_WEATHER_HOURLY.fieldNames() if c not in ("ingested_at", "partition_date")]


def chunk_requests(points: DataFrame, start, end, chunk_days: int, run_time: dt.datetime, source: str = "weather_archive") -> DataFrame:
    """One request per point and chunk of days. All have one run time, so their keys also name the chunk."""
    chunks = archive_fetch_requests(archive_requests(points, start, end, chunk_days))
    run = utc_literal(run_time)
    key = F.concat(
        F.lit("weather/archive/point="), F.col("point_id").cast("string"), F.date_format(run, "'/year='yyyy'/month='MM'/day='dd'/hour='HH'/'"),
        F.col("params")["start_date"], F.lit("_"), F.col("params")["end_date"], F.date_format(run, "'_'yyyyMMdd'_'HHmmss'.json'"),
    )
    return chunks.withColumns({"feed": F.lit("archive"), "object_key": key, "source": F.lit(source), "run_time": run})


def archive_weather_to_silver(requests: DataFrame, transport, bronze_root: str, silver_path: str, as_of=None) -> DataFrame:
    """Fetches and lands the archive requests and writes their hours as Silver, partitioned by the hours' own dates.

    A chunk that holds hours outside its dates does no harm: only hours from its first to its last day count, so
    each hour comes from one chunk. Running it again replaces the same dates with the same rows.
    """
    spark = requests.sparkSession
    manifest = fetch_and_land(requests, transport, bronze_root, f"{bronze_root.rstrip('/')}-manifest").select("object_key")
    rows = weather_rows_from_files(read_landed_files(spark, bronze_root, "weather/archive"), as_of)
    span = F.regexp_extract("object_key", r"/(\d{4}-\d\d-\d\d)_\d{4}-\d\d-\d\d_", 1), F.regexp_extract("object_key", r"_(\d{4}-\d\d-\d\d)_", 1)
    day = F.date_format("observation_time", "yyyy-MM-dd")
    asked = rows.join(manifest, "object_key", "left_semi").where(day.between(*span)).withColumn("partition_date", day)
    write_date_partitions(asked.select(*HISTORY_COLUMNS, "partition_date"), silver_path)
    return read_partitioned(spark, silver_path, SILVER_WEATHER_HOURLY).select(*HISTORY_COLUMNS)
