"""Landing API responses in the Bronze layer as JSON envelopes under time-partitioned keys.

Keys follow ``transit/<feed>/network=<code>/mode=<mode>/year=YYYY/month=MM/day=DD/hour=HH/
YYYYMMDD_HHMMSS.json`` and ``weather/forecast/point=<id>/year=.../YYYYMMDD_HHMMSS.json``, from
the UTC run time. Each task writes its own objects straight to the object store (through
``pyarrow.fs``), so landing scales with the number of tasks; landing a key again replaces it.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railcast.functions.timeparse import utc_iso_string

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def object_key(feed: Column, network_code: Column, mode: Column, point_id: Column, run_time: Column) -> Column:
    """The Bronze key of a response, from its feed, target and UTC run time."""
    stamp = F.date_format(run_time, "yyyyMMdd_HHmmss")
    parts = F.concat(
        F.lit("/year="), F.date_format(run_time, "yyyy"),
        F.lit("/month="), F.date_format(run_time, "MM"),
        F.lit("/day="), F.date_format(run_time, "dd"),
        F.lit("/hour="), F.date_format(run_time, "HH"),
        F.lit("/"), stamp, F.lit(".json"),
    )
    transit = F.concat(F.lit("transit/"), feed, F.lit("/network="), network_code, F.lit("/mode="), mode, parts)
    weather = F.concat(F.lit("weather/forecast/point="), point_id.cast("string"), parts)
    return F.when(feed == "forecast", weather).otherwise(transit)


def envelopes(responses: DataFrame) -> DataFrame:
    """Wrap each response's payload in its envelope text.

    ``responses`` columns: feed, network_code, mode, point_id, run_time (timestamp), source,
    status, payload (JSON text of the records). The payload is embedded as it is, so nulls and
    unknown fields survive; transit envelopes also state data_type and record_count.
    """
    ingested = utc_iso_string(F.col("run_time"))
    count = F.json_array_length("payload").cast("bigint")
    fields_transit = F.to_json(
        F.struct(
            ingested.alias("ingested_at"), F.col("source").alias("source"), F.col("feed").alias("data_type"),
            count.alias("record_count"),
        ),
        {"ignoreNullFields": "false"},
    )
    fields_weather = F.to_json(
        F.struct(ingested.alias("ingested_at"), F.col("source").alias("source")), {"ignoreNullFields": "false"}
    )
    fields = F.when(F.col("feed") == "forecast", fields_weather).otherwise(fields_transit)
    # Drop the closing brace of the scalar fields and append the raw records payload.
    text = F.concat(F.expr("substring(_fields, 1, length(_fields) - 1)"), F.lit(', "records": '), F.col("payload"), F.lit("}"))
    keyed = responses.withColumn("_fields", fields)
    return keyed.select(
        "feed",
        object_key(F.col("feed"), F.col("network_code"), F.col("mode"), F.col("point_id"), F.col("run_time")).alias("object_key"),
        ingested.alias("ingested_at"),
        F.when(F.col("feed") != "forecast", count).alias("record_count"),
        F.col("status"),
        text.alias("body"),
    )


def land_responses(responses: DataFrame, bronze_root: str, manifest_path: str) -> DataFrame:
    """Write one JSON envelope per key under ``bronze_root``; return the manifest.

    The landing runs once, eagerly, and the manifest is written to ``manifest_path``; reading
    it back never repeats the landing. A response whose status is outside 200-299 fails the
    job. When several responses map to one key, the one with the greatest run time, then body,
    is landed.
    """
    env = envelopes(responses)
    one_per_key = env.groupBy("object_key").agg(
        F.max(F.struct("ingested_at", "body", "feed", "record_count", "status")).alias("_r"),
        F.max(F.when(~F.coalesce(F.col("status").between(200, 299), F.lit(False)), F.coalesce("status", F.lit(-1)))).alias("_failed"),
    ).select(
        F.col("_r.feed").alias("feed"), "object_key", F.col("_r.ingested_at").alias("ingested_at"),
        F.col("_r.record_count").alias("record_count"), F.coalesce("_failed", "_r.status").alias("status"),
        F.col("_r.body").alias("body"),
    )
    root = bronze_root.rstrip("/")

    def write(batches):
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(root)
        for pdf in batches:
            for key, body, status in zip(pdf["object_key"], pdf["body"], pdf["status"]):
                if status is None or not 200 <= int(status) <= 299:
                    raise RuntimeError(f"HTTP {status} for {key}")
                path = f"{base}/{key}"
                filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
                with filesystem.open_output_stream(path) as out:
                    out.write(body.encode("utf-8"))
            yield pdf.drop(columns=["body", "status"])

    schema = "feed string, object_key string, ingested_at string, record_count bigint"
    one_per_key.mapInPandas(write, schema).write.mode("overwrite").parquet(manifest_path)
    return responses.sparkSession.read.parquet(manifest_path)


def read_bronze_json(spark, bronze_root: str, feed_prefix: str, schema: str) -> DataFrame:
    """Read landed envelopes of one line each back with a fixed schema; ``landed_files`` reads files of any form."""
    return spark.read.schema(schema).json(f"{bronze_root.rstrip('/')}/{feed_prefix}")
