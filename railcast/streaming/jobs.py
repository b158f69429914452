"""The incremental jobs: Silver refresh, serving tables and monitors fed by the landing stream."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railcast.functions.envelopes import envelope_array
from railcast.functions.timeparse import run_time_from_key
from railcast.plans import notices, silver
from railcast.plans.weather_marts import newest_per_hour
from railcast.schemas import SILVER_WEATHER_COLUMNS
from railcast.sources.parquet_store import read_partitioned, replace_dates, write_date_partitions
from railcast.streaming.landing import (
    LANDING_SCHEMA,
    append_to_log,
    landed_stream,
    read_log,
    run_until_caught_up,
    touched,
)

SILVER_TABLE_OF_FEED = {"line_status": "line_status", "forecast": "weather_hourly"}


def _paths(state_root: str) -> dict:
    root = state_root.rstrip("/")
    return {name: f"{root}/{name}" for name in ("checkpoint", "log", "silver", "counts", "out", "rows", "pending")}


# --- Silver refresh -----------------------------------------------------------------------------


def hourly_refresh(spark: SparkSession, landing_dir: str, state_root: str, as_of=None, max_files: int | None = None) -> None:
    """Keep both Silver tables current: every batch rebuilds the dates it touched, all in one job
    per table, from all objects of those dates consumed so far."""
    p = _paths(state_root)
    cutoff = silver.resolve_as_of(as_of)

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_to_log(batch, p["log"], batch_id)
        seen = touched(batch, "feed")
        for feed, table in SILVER_TABLE_OF_FEED.items():
            dates = [date for date, of in seen if of == feed]
            if not dates:
                continue
            objects = read_log(spark, p["log"], dates).where(F.col("feed") == feed)
            rows = silver.line_status_rows(objects) if feed == "line_status" else silver.weather_rows(objects, cutoff)
            replace_dates(rows, f"{p['silver']}/{table}", dates)
            stored = read_partitioned(spark, f"{p['silver']}/{table}", rows.schema).where(F.col("partition_date").isin(dates))
            counts = stored.groupBy("partition_date").agg(F.count(F.lit(1)).alias("row_count"))
            every = spark.createDataFrame([(date,) for date in dates], "partition_date string").join(counts, "partition_date", "left")
            write_date_partitions(every.na.fill(0), f"{p['counts']}/silver_table={table}")

    run_until_caught_up(landed_stream(spark, landing_dir, ("line_status", "forecast"), max_files_per_trigger=max_files), p["checkpoint"], handle)


def hourly_refresh_result(spark: SparkSession, state_root: str) -> DataFrame:
    counts = _paths(state_root)["counts"]
    return spark.read.schema("row_count bigint, silver_table string, partition_date string").parquet(counts).select(
        "silver_table", "partition_date", "row_count"
    )


# --- status counts per network and hour -------------------------------------------------------


def status_window_counts(spark: SparkSession, landing_dir: str, state_root: str, max_files: int | None = None) -> None:
    """Hourly status and disrupted-row counts per network, exact under late and re-landed
    objects: each touched date's contribution is recomputed from its latest landings."""
    p = _paths(state_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_to_log(batch, p["log"], batch_id)
        dates = [date for (date,) in touched(batch)]
        if not dates:
            return
        rows = silver.line_status_rows(read_log(spark, p["log"], dates)).where(F.col("ingested_at").isNotNull())
        partial = rows.groupBy("partition_date", "network_id", F.date_trunc("hour", "ingested_at").alias("window_start")).agg(
            F.count(F.lit(1)).alias("status_rows"), F.count_if("is_disrupted").alias("disrupted_rows")
        )
        replace_dates(partial, p["rows"], dates)

    run_until_caught_up(landed_stream(spark, landing_dir, ("line_status",), max_files_per_trigger=max_files), p["checkpoint"], handle)


def status_window_counts_result(spark: SparkSession, state_root: str) -> DataFrame:
    rows = spark.read.schema(
        "network_id bigint, window_start timestamp, status_rows bigint, disrupted_rows bigint, partition_date string"
    ).parquet(_paths(state_root)["rows"])
    return rows.groupBy("network_id", "window_start").agg(
        F.sum("status_rows").alias("status_rows"), F.sum("disrupted_rows").alias("disrupted_rows")
    ).select(
        "network_id", "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "status_rows", "disrupted_rows",
    )


# --- newest forecast per point and hour ---------------------------------------------------------


def weather_latest(spark: SparkSession, landing_dir: str, state_root: str, as_of=None, max_files: int | None = None) -> None:
    """Serve the newest forecast per point and hour, upserted as forecast objects land.

    A batch recomputes the Silver rows of the dates it touched (their latest landings only) and
    stores them by run date. The serving table, partitioned by observation date, is then rebuilt only
    for the observation dates whose rows changed. The dates that lose their
    rows are noted first, so a batch that is repeated after a crash still clears them.
    """
    p = _paths(state_root)
    cutoff = silver.resolve_as_of(as_of)
    rows_schema = ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in silver.SILVER_WEATHER_HOURLY.fields if f.name != "partition_date"
    ) + ", partition_date string, observation_date string"

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_to_log(batch, p["log"], batch_id)
        pending = f"{p['pending']}/batch_id={batch_id}"
        spark.createDataFrame([], "observation_date string").write.mode("append").parquet(pending)
        dates = [date for (date,) in touched(batch)]
        if not dates:
            return
        of_dates = lambda: spark.read.schema(rows_schema).parquet(p["rows"]).where(F.col("partition_date").isin(dates)).select("observation_date").distinct()
        try:
            of_dates().write.mode("append").parquet(pending)
        except AnalysisException:
            pass  # nothing is stored yet
        rows = silver.weather_rows(read_log(spark, p["log"], dates), cutoff)
        replace_dates(rows.withColumn("observation_date", F.date_format("observation_time", "yyyy-MM-dd")), p["rows"], dates)
        affected = {r[0] for r in of_dates().union(spark.read.schema("observation_date string").parquet(pending)).distinct().collect()}
        if not affected:
            return
        stored = spark.read.schema(rows_schema).parquet(p["rows"])
        cells = stored.where(F.col("observation_date").isin(sorted(affected)))
        serving = newest_per_hour(cells.select(*SILVER_WEATHER_COLUMNS)).withColumn(
            "observation_date", F.date_format("observation_time", "yyyy-MM-dd")
        )
        replace_dates(serving, p["out"], affected, column="observation_date")

    run_until_caught_up(landed_stream(spark, landing_dir, ("forecast",), max_files_per_trigger=max_files), p["checkpoint"], handle)


def weather_latest_result(spark: SparkSession, state_root: str) -> DataFrame:
    schema = T.StructType(list(silver.SILVER_WEATHER_HOURLY.fields) + [T.StructField("observation_date", T.StringType())])
    return spark.read.schema(schema).option("basePath", _paths(state_root)["out"]).parquet(
        _paths(state_root)["out"]
    ).select(*SILVER_WEATHER_COLUMNS)


# --- disruption notices ----------------------------------------------------------------------


KEY_BUCKETS = 64


def _with_bucket(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("bucket", T.IntegerType())])


def _key_bucket():
    return F.pmod(F.xxhash64("object_key"), F.lit(KEY_BUCKETS)).cast("int")


def disruption_records_stream(spark: SparkSession, landing_dir: str, state_root: str, max_files: int | None = None) -> None:
    """Flatten notices as disruption objects land; a re-landed key's rows are replaced.

    A key resolves to its latest landing over all its landings, whatever their partition
    values, so work is split by a hash bucket of the key: the log is stored by bucket and each
    batch recomputes only the buckets it touched.
    """
    p = _paths(state_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.withColumn("bucket", _key_bucket())
        keyed.write.mode("overwrite").partitionBy("bucket").parquet(f"{p['log']}/batch_id={batch_id}")
        buckets = sorted(r[0] for r in keyed.select("bucket").distinct().collect())
        log_schema = T.StructType(list(_with_bucket(LANDING_SCHEMA).fields) + [T.StructField("batch_id", T.LongType())])
        log = spark.read.schema(log_schema).option("basePath", p["log"]).parquet(p["log"]).drop("batch_id")
        objects = log.where(F.col("bucket").isin(buckets))
        records = notices.disruption_records(objects.drop("bucket")).withColumn("bucket", _key_bucket())
        # One keyless marker row per touched bucket, so a bucket whose keys now give no rows is
        # still replaced (emptied) by the dynamic partition overwrite; readers skip the markers.
        markers = spark.createDataFrame([(b,) for b in buckets], "bucket int")
        for field in records.schema.fields:
            if field.name != "bucket":
                markers = markers.withColumn(field.name, F.lit(None).cast(field.dataType))
        write_date_partitions(records.unionByName(markers), p["out"], column="bucket")

    run_until_caught_up(landed_stream(spark, landing_dir, ("disruptions",), max_files_per_trigger=max_files), p["checkpoint"], handle)


def disruption_records_result(spark: SparkSession, state_root: str) -> DataFrame:
    schema = (
        "object_key string, network_id bigint, mode string, ingested_at timestamp, category string, "
        "type string, description string, additional_info string, closure_text string, created timestamp, "
        "last_update timestamp, line_name string, bucket int"
    )
    rows = spark.read.schema(schema).parquet(_paths(state_root)["out"])
    return rows.where(F.col("object_key").isNotNull()).select(*notices.DISRUPTION_RECORD_COLUMNS)


# --- disruption alerts ---------------------------------------------------------------------------


def disruption_alerts(spark: SparkSession, landing_dir: str, state_root: str, max_files: int | None = None) -> None:
    """Keep every line's snapshot history (disrupted or not, worst severity) current as status
    objects land; alerts are derived from the whole history, so a late snapshot revises them."""
    p = _paths(state_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_to_log(batch, p["log"], batch_id)
        dates = [date for (date,) in touched(batch)]
        if not dates:
            return
        rows = silver.line_status_rows(read_log(spark, p["log"], dates)).where(F.col("ingested_at").isNotNull())
        snaps = rows.groupBy("partition_date", "line_id", "ingested_at").agg(
            F.max("is_disrupted").alias("disrupted"),
            F.min(F.when(F.col("is_disrupted"), F.col("severity"))).alias("severity"),
        )
        replace_dates(snaps, p["rows"], dates)

    run_until_caught_up(landed_stream(spark, landing_dir, ("line_status",), max_files_per_trigger=max_files), p["checkpoint"], handle)


def disruption_alerts_result(spark: SparkSession, state_root: str) -> DataFrame:
    parts = spark.read.schema(
        "line_id string, ingested_at timestamp, disrupted boolean, severity int, partition_date string"
    ).parquet(_paths(state_root)["rows"])
    snaps = parts.groupBy("line_id", "ingested_at").agg(
        F.max("disrupted").alias("disrupted"), F.min("severity").alias("severity")
    )
    w = Window.partitionBy("line_id").orderBy("ingested_at")
    prev = F.lag("disrupted").over(w)
    changed = snaps.withColumn("_prev", prev).where(
        F.col("_prev").isNull() & F.col("disrupted") | (F.col("_prev").isNotNull() & (F.col("_prev") != F.col("disrupted")))
    )
    return changed.select(
        "line_id",
        F.col("ingested_at").alias("alert_at"),
        F.when(F.col("disrupted"), "started").otherwise("cleared").alias("alert"),
        F.when(F.col("disrupted"), F.col("severity")).alias("severity"),
    )


# --- landing monitor ----------------------------------------------------------------------------


def feed_monitor(spark: SparkSession, landing_dir: str, state_root: str, late_after: int = 3600, max_files: int | None = None) -> None:
    """Ten-minute landing windows per feed: volume, distinct keys, unreadable and late rows.

    Each batch writes its partial counts per feed, window and key under its batch id; the
    result adds them up, counting a key once per window however many batches carried it.
    """
    p = _paths(state_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        delay_micros = F.unix_micros("landed_at") - F.unix_micros(run_time_from_key(F.col("object_key")))
        partial = batch.select(
            "feed",
            F.window("landed_at", "10 minutes").start.alias("window_start"),
            "object_key",
            (F.size(envelope_array(F.col("body"))) == 0).alias("broken"),
            F.coalesce(delay_micros > F.lit(late_after * 1_000_000), F.lit(False)).alias("late"),
        ).groupBy("feed", "window_start", "object_key").agg(
            F.count(F.lit(1)).alias("landings"), F.count_if("broken").alias("broken"), F.count_if("late").alias("late")
        )
        partial.write.mode("overwrite").parquet(f"{p['rows']}/batch_id={batch_id}")

    run_until_caught_up(landed_stream(spark, landing_dir, max_files_per_trigger=max_files), p["checkpoint"], handle)


def feed_monitor_result(spark: SparkSession, state_root: str) -> DataFrame:
    parts = spark.read.schema(
        "feed string, window_start timestamp, object_key string, landings bigint, broken bigint, late bigint"
    ).parquet(f"{_paths(state_root)['rows']}/batch_id=*")
    return parts.groupBy("feed", "window_start").agg(
        F.sum("landings").alias("landings"),
        F.count_distinct("object_key").alias("keys"),
        F.sum("broken").alias("broken"),
        F.sum("late").alias("late"),
    ).select(
        "feed", "window_start", (F.col("window_start") + F.expr("INTERVAL 10 MINUTES")).alias("window_end"),
        "landings", "keys", "broken", "late",
    )
