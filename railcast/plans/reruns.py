"""Dates whose Silver partitions went stale because objects landed after the date's last scheduled run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railcast.plans.silver import resolved_status_rows, resolved_weather_rows
from railcast.sources import objects as obj

# A date's last hourly run sees what landed up to an hour after midnight.
LAST_RUN = "INTERVAL 25 HOURS"


def two_readings(objects: DataFrame) -> DataFrame:
    """Every dated key as the date's last run saw it (``stored``) and as it is now (``full``): one row where both agree.

    So the rows of keys without late landings are built once, not twice.
    """
    dated = obj.with_partition_date(objects)
    in_time = F.col("landed_at") <= F.make_date("year", "month", "day").cast("timestamp") + F.expr(LAST_RUN)
    landing = F.struct("landed_at", "body", *[c for c in ("network_id", "point_id") if c in objects.columns])
    latest = dated.groupBy("object_key", "partition_date").agg(F.max(F.when(in_time, landing)).alias("then"), F.max(landing).alias("now"))
    reading = lambda which, stored, full: F.struct(F.col(which).alias("o"), F.lit(stored).alias("stored"), F.lit(full).alias("full"))
    apart = F.filter(F.array(reading("then", True, False), reading("now", False, True)), lambda r: r["o"].isNotNull())
    readings = F.when(F.col("then") == F.col("now"), F.array(reading("now", True, True))).otherwise(apart)
    return latest.select("object_key", "partition_date", F.inline(readings)).select("object_key", "partition_date", "stored", "full", "o.*")


def table_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Per ``key`` (a column of both): missing_rows, in ``after`` but not ``before``, and outdated_rows, the reverse.

    Rows match when all columns are equal, null to null, and each matches one other row at most. Only digests of rows are
    shuffled, added up where they are read.
    """
    columns = sorted(before.columns)
    digest = F.unhex(F.md5(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})))
    signed = before.select(key, digest.alias("row"), F.lit(-1).alias("n")).union(after.select(key, digest.alias("row"), F.lit(1).alias("n")))
    net = signed.groupBy(key, "row").agg(F.sum("n").alias("n"))
    return net.groupBy(key).agg(F.sum(F.greatest("n", F.lit(0))).alias("missing_rows"), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("outdated_rows"))


def stale_dates(objects: DataFrame, silver_rows, silver_table: str) -> DataFrame:
    """Per date with objects: late landings, rows then and now, rows that are missing or outdated, and whether to run it again.

    ``silver_rows`` turns resolved objects into Silver rows and keeps the columns named by its ``keep`` argument.
    """
    in_time = F.col("landed_at") <= F.make_date("year", "month", "day").cast("timestamp") + F.expr(LAST_RUN)
    dates = obj.with_partition_date(objects).groupBy("partition_date").agg(F.count_if(~in_time).alias("late_landings"))
    rows = silver_rows(two_readings(objects), keep=("stored", "full"))
    sizes = rows.groupBy("partition_date").agg(F.count_if("stored").alias("stored_rows"), F.count_if("full").alias("full_rows"))
    changed = rows.where("stored <> full")
    drop = lambda side: changed.where(side).drop("stored", "full")
    changes = table_changes(drop("stored"), drop("full"), "partition_date")
    counts = ("stored_rows", "full_rows", "missing_rows", "outdated_rows")
    every = dates.join(sizes, "partition_date", "left").join(changes, "partition_date", "left").na.fill(0, counts)
    return every.select(
        F.lit(silver_table).alias("silver_table"), "partition_date", "late_landings", *counts,
        (F.col("missing_rows") + F.col("outdated_rows") > 0).alias("needs_rerun"),
    )


def silver_rerun_dates(status_objects: DataFrame, forecast_objects: DataFrame) -> DataFrame:
    """The stale dates of both Silver tables. No forecast hour is left out as lying in the future."""
    weather = lambda latest, keep: resolved_weather_rows(latest, "9999-12-31T00:00:00", keep=keep)
    return stale_dates(status_objects, resolved_status_rows, "line_status").unionByName(stale_dates(forecast_objects, weather, "weather_hourly"))
