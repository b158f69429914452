"""Bronze to Silver: flatten landed line-status and forecast objects into typed rows.

Line status gives one row per snapshot, line and status entry, with a disruption flag.
Weather gives one row per snapshot and forecast hour, with calendar, peak-hour and heavy-rain
features. Both are pure DataFrame transforms; the daily jobs add the write of one partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.functions.features import integer_from_text, is_disrupted, is_heavy_rain, is_peak_hour
from railcast.functions.timeparse import parse_instant, parse_wall_clock, wall_clock_to_utc
from railcast.schemas import (
    FORECAST_ENVELOPE_DDL,
    WHOLE_MEASURES,
    HOURLY_FIELDS,
    SILVER_LINE_STATUS,
    SILVER_LINE_STATUS_COLUMNS,
    SILVER_WEATHER_COLUMNS,
    SILVER_WEATHER_HOURLY,
    STATUS_ENVELOPE_DDL,
)
from railcast.plans.sql_fragments import status_silver_ctes, weather_silver_ctes
from railcast.sources import objects as obj
from railcast.sources.parquet_store import (
    partition_counts,
    read_partitioned,
    write_date_partition,
    write_date_partitions,
)


def resolve_as_of(as_of=None) -> dt.datetime:
    """The cutoff instant for a run, fixed once: the given value, else the current time (UTC)."""
    if as_of is None:
        return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return as_of


def _as_of_literal(as_of: dt.datetime):
    # A naive value is a UTC wall-clock; the session zone is UTC, so it is the instant itself.
    return F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


# --- line status -------------------------------------------------------------------------


def status_entries(envelopes: DataFrame, keep=()) -> DataFrame:
    """One row per envelope record and status entry, before any filter or typing of severity."""
    parsed = envelopes.select(*keep, "network_id", F.from_json("envelope", STATUS_ENVELOPE_DDL).alias("e"))
    records = parsed.select(
        *keep,
        "network_id",
        F.col("e.ingested_at").alias("ingested_at_text"),
        F.explode("e.records").alias("r"),
    )
    return records.select(
        *keep,
        "network_id",
        "ingested_at_text",
        F.col("r.id").alias("line_id"),
        F.col("r.name").alias("line_name"),
        F.col("r.modeName").alias("mode_name"),
        F.explode("r.lineStatuses").alias("s"),
    )


def line_status_rows(objects: DataFrame, keep=()) -> DataFrame:
    """Silver line-status rows of every object given (latest landing per key), all dates.

    ``partition_date`` is the date of the object's partition values. ``keep`` names object
    columns (such as ``object_key``) to carry in front of the Silver columns.
    """
    # The daily job resolves keys within its date, so several dates resolve a key per date.
    latest = obj.latest_landings(objects.select(*obj.OBJECT_COLUMNS), keys=obj.DATED_KEY)
    return resolved_status_rows(obj.with_partition_date(latest), keep)


def resolved_status_rows(latest: DataFrame, keep=()) -> DataFrame:
    """Silver line-status rows of objects that are the only ones of their key (network_id, partition_date, body)."""
    envelopes = obj.explode_envelopes(latest.select("network_id", "partition_date", *keep, "body"))
    entries = status_entries(envelopes, keep=("partition_date", *keep))
    severity = integer_from_text(F.col("s.statusSeverity"), "int")
    typed = entries.select(
        *keep,
        "network_id",
        "line_id",
        "line_name",
        "mode_name",
        integer_from_text(F.col("s.id"), "bigint").alias("status_id"),
        severity.alias("severity"),
        F.col("s.statusSeverityDescription").alias("severity_description"),
        F.col("s.reason").alias("reason"),
        parse_instant(F.col("ingested_at_text")).alias("ingested_at"),
        "partition_date",
    )
    clean = typed.where(F.col("line_id").isNotNull() & F.col("severity").isNotNull())
    return clean.withColumn("is_disrupted", is_disrupted(F.col("severity"))).select(
        *keep, *SILVER_LINE_STATUS_COLUMNS
    )


def silver_line_status_rows(objects: DataFrame, date: str) -> DataFrame:
    """Silver line-status rows of one day ``date``; only that day's partitions are read."""
    return line_status_rows(obj.on_date(objects, date))


def run_silver_line_status(spark: SparkSession, objects_path: str, date: str, silver_path: str) -> int:
    """Daily job: replace partition ``date`` of the Silver line-status table; return rows written.

    Fails on a malformed date or when no object landed on that day.
    """
    obj.parse_date(date)
    objects = obj.on_date(spark.read.parquet(objects_path), date)
    if objects.select("object_key").isEmpty():
        raise ValueError(f"no line-status objects landed on {date}")
    return write_date_partition(line_status_rows(objects), silver_path, date)


# --- weather -------------------------------------------------------------------------------


def forecast_envelopes(objects: DataFrame) -> DataFrame:
    latest = obj.latest_landings(objects.select(*obj.OBJECT_COLUMNS, "point_id"), keys=obj.DATED_KEY)
    return obj.explode_envelopes(obj.with_partition_date(latest).drop("year", "month", "day", "hour"))


def _whole(value):
    """A double as a whole number; null if it has a fraction."""
    return F.when(value == F.floor(value), value.cast("bigint"))


def forecast_hours(envelopes: DataFrame, keep=()) -> DataFrame:
    """One row per envelope and position of the aligned hourly arrays.

    The seven Silver arrays are zipped as long as the longest, short ones padded with null; if
    any of them is null or absent the envelope gives no rows. ``pos`` is the 0-based position.
    """
    parsed = envelopes.select(*keep, F.from_json("envelope", FORECAST_ENVELOPE_DDL).alias("e"))
    arrays = parsed.select(
        *keep,
        F.col("e.ingested_at").alias("ingested_at_text"),
        *[F.col(f"e.records.hourly.{src}").alias(dst) for src, dst in HOURLY_FIELDS],
        F.col("e.records.hourly.relative_humidity_2m").alias("humidity"),
    )
    zipped = F.arrays_zip(*[F.col(dst) for _, dst in HOURLY_FIELDS])
    return arrays.select(
        *keep, "ingested_at_text", "humidity", F.posexplode(zipped).alias("pos", "h")
    ).select(
        *keep,
        "ingested_at_text",
        "pos",
        _whole(F.try_element_at("humidity", (F.col("pos") + 1).cast("int"))).alias("relative_humidity_pct"),
        *[(_whole(F.col(f"h.{dst}")) if dst in WHOLE_MEASURES else F.col(f"h.{dst}")).alias(dst) for _, dst in HOURLY_FIELDS],
    )


def _weather_features(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "hour_of_day": F.hour("observation_time"),
            "day_of_week": F.dayofweek("observation_time"),
        }
    ).withColumns(
        {
            "is_peak_hour": is_peak_hour(F.col("hour_of_day")),
            "is_heavy_rain": is_heavy_rain(F.col("precipitation_mm")),
        }
    )


def weather_rows(
    objects: DataFrame,
    as_of=None,
    with_humidity: bool = False,
    points: DataFrame | None = None,
    keep=(),
) -> DataFrame:
    """Silver weather rows of every object given (latest landing per key), all dates.

    ``as_of`` keeps forecast hours at or before that instant. With ``points`` (the forecast_points
    table) rows also get ``observation_utc``, the wall clock read in the point's time zone; the
    cutoff then compares that instant, and rows of unknown points are dropped.
    """
    latest = obj.latest_landings(objects.select(*obj.OBJECT_COLUMNS, "point_id"), keys=obj.DATED_KEY)
    return resolved_weather_rows(obj.with_partition_date(latest), as_of, with_humidity, points, keep)


def resolved_weather_rows(latest: DataFrame, as_of=None, with_humidity: bool = False, points: DataFrame | None = None, keep=()) -> DataFrame:
    """Silver weather rows of objects that are the only ones of their key (point_id, partition_date, body)."""
    cutoff = _as_of_literal(resolve_as_of(as_of))
    envelopes = obj.explode_envelopes(latest.select("point_id", "partition_date", *keep, "body"))
    hours = forecast_hours(envelopes, keep=("point_id", "partition_date", *keep))
    rows = hours.select(
        *keep,
        "point_id",
        parse_wall_clock(F.col("time")).alias("observation_time"),
        *[dst for _, dst in HOURLY_FIELDS[1:]],
        "relative_humidity_pct",
        parse_instant(F.col("ingested_at_text")).alias("ingested_at"),
        "partition_date",
    )
    columns = list(SILVER_WEATHER_COLUMNS)
    if with_humidity:
        columns.insert(columns.index("ingested_at"), "relative_humidity_pct")
    if points is not None:
        zones = points.select("point_id", "timezone")
        rows = rows.join(zones, "point_id", "inner").withColumn(
            "observation_utc", wall_clock_to_utc(F.col("observation_time"), F.col("timezone"))
        )
        rows = rows.where(F.col("observation_utc") <= cutoff)
        columns.insert(2, "observation_utc")
    else:
        rows = rows.where(F.col("observation_time") <= cutoff)
    return _weather_features(rows).select(*keep, *columns)


# --- from files ----------------------------------------------------------------------------


def status_rows_from_files(files: DataFrame) -> DataFrame:
    """Silver line-status rows of landed files (``landed_files.read_landed_files``), each with its file's object_key.

    Files don't say which network's catalog id they belong to, so there is no network_id.
    """
    rows = resolved_status_rows(files.withColumn("network_id", F.lit(None).cast("bigint")), keep=("object_key",))
    return rows.drop("network_id")


def weather_rows_from_files(files: DataFrame, as_of=None) -> DataFrame:
    """Silver weather rows of landed forecast files; the point is the one that the key names."""
    point = F.regexp_extract("object_key", r"point=(\d+)/", 1).try_cast("bigint")
    return resolved_weather_rows(files.withColumn("point_id", point), as_of, keep=("object_key",))


def silver_weather_rows(objects: DataFrame, date: str, as_of=None, **kwargs) -> DataFrame:
    return weather_rows(obj.on_date(objects, date), as_of, **kwargs)


def run_silver_weather_hourly(spark: SparkSession, objects_path: str, date: str, silver_path: str, as_of=None) -> int:
    """Daily job: replace partition ``date`` of the Silver weather table; return rows written."""
    obj.parse_date(date)
    cutoff = resolve_as_of(as_of)
    objects = obj.on_date(spark.read.parquet(objects_path), date)
    if objects.select("object_key").isEmpty():
        raise ValueError(f"no forecast objects landed on {date}")
    return write_date_partition(weather_rows(objects, cutoff), silver_path, date)


# --- several dates -------------------------------------------------------------------------


def _dates_with_objects(objects: DataFrame) -> DataFrame:
    return obj.with_partition_date(objects.select("year", "month", "day")).select("partition_date").distinct()


def backfill_table(
    spark: SparkSession,
    objects: DataFrame,
    rows: DataFrame,
    silver_path: str,
    schema,
    first: str,
    last: str,
) -> DataFrame:
    """Write ``rows`` (already limited to the range) one partition per date, as daily runs would.

    Dates that have objects but no rows get an empty partition, exactly like a daily run; dates
    without objects get none. Returns ``partition_date, row_count`` for every date in the range.
    """
    filled = write_date_partitions(rows, silver_path)
    lo, hi = obj.parse_date(first), obj.parse_date(last)
    dates = spark.range((hi - lo).days + 1).select(
        F.date_format(F.date_add(F.lit(lo), F.col("id").cast("int")), "yyyy-MM-dd").alias("partition_date")
    )
    present = _dates_with_objects(objects)
    # Dates with objects that gave no rows this time: their partition, old rows included, becomes an empty one.
    emptied = dates.join(present, "partition_date", "left_semi").where(~F.col("partition_date").isin(filled))
    for row in emptied.toLocalIterator():
        write_date_partition(rows.limit(0), silver_path, row["partition_date"])
    in_range = F.col("partition_date").between(lo.isoformat(), hi.isoformat())
    written = partition_counts(spark, silver_path, schema).where(in_range)
    return dates.join(written, "partition_date", "left").select(
        "partition_date", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")
    )


def run_silver_backfill(
    spark: SparkSession,
    status_path: str,
    forecast_path: str,
    first: str,
    last: str,
    silver_root: str,
    as_of=None,
) -> DataFrame:
    """Rebuild both Silver tables for ``first``..``last`` in one run.

    Returns ``silver_table, partition_date, row_count`` for every table and date in the range.
    """
    cutoff = resolve_as_of(as_of)
    status_objects = obj.in_date_range(spark.read.parquet(status_path), first, last)
    forecast_objects = obj.in_date_range(spark.read.parquet(forecast_path), first, last)
    root = silver_root.rstrip("/")
    status_counts = backfill_table(
        spark, status_objects, line_status_rows(status_objects), f"{root}/line_status",
        SILVER_LINE_STATUS, first, last,
    )
    weather_counts = backfill_table(
        spark, forecast_objects, weather_rows(forecast_objects, cutoff), f"{root}/weather_hourly",
        SILVER_WEATHER_HOURLY, first, last,
    )
    return status_counts.select(F.lit("line_status").alias("silver_table"), "*").unionByName(
        weather_counts.select(F.lit("weather_hourly").alias("silver_table"), "*")
    )


def date_span(objects: DataFrame) -> tuple[str, str] | None:
    """First and last partition date present in an object table (one small aggregate)."""
    row = obj.with_partition_date(objects.select("year", "month", "day")).agg(
        F.min("partition_date").alias("lo"), F.max("partition_date").alias("hi")
    ).first()
    if row is None or row["lo"] is None:
        return None
    return row["lo"], row["hi"]


def read_silver_line_status(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path, SILVER_LINE_STATUS).select(*SILVER_LINE_STATUS_COLUMNS)


def read_silver_weather(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path, SILVER_WEATHER_HOURLY).select(*SILVER_WEATHER_COLUMNS)


def _files_per_date(spark: SparkSession, table_path: str) -> DataFrame:
    """Partitions of a table, empty ones included, and their files. Only the files' names are read."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(table_path)
    return files.groupBy(F.col("partition_date").cast("string").alias("partition_date")).agg(F.count("path").cast("int").alias("files_after"))


def compact_table(spark: SparkSession, table_path: str, schema, files_per_partition: int, out_path: str) -> DataFrame:
    """Rewrite a date-partitioned table into at most ``files_per_partition`` files per partition.

    Rows are spread over ``(partition_date, salt)`` groups, ``salt`` a hash of the whole row
    modulo the file count; each group goes to one task, so a partition gets at most that many
    files and no row changes. The compacted table is written to ``out_path`` and published whole:
    readers of the old location are never shown a half-written partition. Empty partitions stay, empty. Returns
    ``partition_date, rows_before, rows_after, files_after``.
    """
    if files_per_partition < 1:
        raise ValueError("files per partition must be at least 1")
    source = read_partitioned(spark, table_path, schema)
    cols = [F.col(c) for c in source.columns]
    salt = F.pmod(F.xxhash64(*cols), F.lit(files_per_partition))
    source.repartition(F.col("partition_date"), salt).write.mode("overwrite").partitionBy("partition_date").parquet(out_path)
    before = _files_per_date(spark, table_path).select("partition_date").join(
        source.groupBy("partition_date").agg(F.count(F.lit(1)).alias("rows_before")), "partition_date", "left"
    )
    for row in before.where("rows_before IS NULL").toLocalIterator():
        write_date_partition(source.limit(0), out_path, row["partition_date"])
    rows = partition_counts(spark, out_path, schema).withColumnRenamed("row_count", "rows_after")
    after = _files_per_date(spark, out_path).join(rows, "partition_date", "left")
    return before.join(after, "partition_date", "full_outer").select(
        "partition_date",
        F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
        F.coalesce("rows_after", F.lit(0)).alias("rows_after"),
        F.coalesce("files_after", F.lit(0)).alias("files_after"),
    )


# DuckDB statements of the Silver rows of every landed date (weather with as_of = now).
SILVER_LINE_STATUS_SQL = status_silver_ctes() + """
SELECT network_id, line_id, line_name, mode_name, status_id, severity, severity_description, reason,
       ingested_at, severity < 10 AS is_disrupted, partition_date
FROM silver_status WHERE line_id IS NOT NULL AND severity IS NOT NULL
"""

SILVER_WEATHER_HOURLY_SQL = weather_silver_ctes() + """
SELECT * FROM silver_weather
"""


def silver_rule_counts(status_objects: DataFrame, forecast_objects: DataFrame, as_of=None) -> DataFrame:
    """What each Silver rule removed, per feed and partition date, next to the rows kept.

    line_status: ``entries`` (status entries in envelopes), ``null_line_id``, ``null_severity``
    (absent, null or not an integer) and ``kept``. forecast: ``envelopes`` and
    ``envelopes_missing_array`` (no rows because one of the seven arrays is null or absent),
    ``positions`` (aligned hours), ``unparseable_time``, ``after_as_of`` and ``kept``.
    Every count is one grouped aggregate over the same parse the Silver jobs use.
    """
    cutoff = _as_of_literal(resolve_as_of(as_of))
    latest = obj.latest_landings(status_objects.select(*obj.OBJECT_COLUMNS), keys=obj.DATED_KEY)
    envelopes = obj.explode_envelopes(obj.with_partition_date(latest).drop("year", "month", "day", "hour"))
    entries = status_entries(envelopes, keep=("partition_date",))
    severity = integer_from_text(F.col("s.statusSeverity"), "int")
    status = entries.groupBy("partition_date").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("line_id").isNull()).alias("null_line_id"),
        F.count_if(F.col("line_id").isNotNull() & severity.isNull()).alias("null_severity"),
        F.count_if(F.col("line_id").isNotNull() & severity.isNotNull()).alias("kept"),
    )
    status_long = status.select(
        F.lit("line_status").alias("feed"), "partition_date",
        F.inline(F.array(*[F.struct(F.lit(c).alias("rule"), F.col(c).alias("rows")) for c in ("entries", "null_line_id", "null_severity", "kept")])),
    )

    f_env = forecast_envelopes(forecast_objects)
    parsed = f_env.select("partition_date", F.from_json("envelope", FORECAST_ENVELOPE_DDL).alias("e"))
    missing = F.exists(
        F.array(*[F.col(f"e.records.hourly.{src}").isNull() for src, _ in HOURLY_FIELDS]), lambda x: x
    )
    per_envelope = parsed.groupBy("partition_date").agg(
        F.count(F.lit(1)).alias("envelopes"), F.count_if(missing).alias("envelopes_missing_array")
    )
    hours = forecast_hours(f_env, keep=("partition_date",)).withColumn("t", parse_wall_clock(F.col("time")))
    per_hour = hours.groupBy("partition_date").agg(
        F.count(F.lit(1)).alias("positions"),
        F.count_if(F.col("t").isNull()).alias("unparseable_time"),
        F.count_if(F.col("t") > cutoff).alias("after_as_of"),
        F.count_if(F.col("t") <= cutoff).alias("kept"),
    )
    weather = per_envelope.join(per_hour, "partition_date", "full_outer").na.fill(0)
    rules = ("envelopes", "envelopes_missing_array", "positions", "unparseable_time", "after_as_of", "kept")
    weather_long = weather.select(
        F.lit("forecast").alias("feed"), "partition_date",
        F.inline(F.array(*[F.struct(F.lit(c).alias("rule"), F.col(c).cast("bigint").alias("rows")) for c in rules])),
    )
    return status_long.unionByName(weather_long)


SILVER_RULE_COUNTS_SQL = status_silver_ctes() + ",\n" + weather_silver_ctes()[len("WITH "):] + """,
st AS (
  SELECT partition_date, count(*) AS entries, count(*) FILTER (WHERE line_id IS NULL) AS null_line_id,
         count(*) FILTER (WHERE line_id IS NOT NULL AND severity IS NULL) AS null_severity,
         count(*) FILTER (WHERE line_id IS NOT NULL AND severity IS NOT NULL) AS kept
  FROM silver_status GROUP BY partition_date
),
fe AS (
  SELECT printf('%04d-%02d-%02d', year, month, day) AS partition_date, count(*) AS envelopes,
         count(*) FILTER (WHERE a_time IS NULL OR a_temperature_c IS NULL OR a_precipitation_mm IS NULL
                          OR a_wind_speed_kmh IS NULL OR a_visibility_m IS NULL OR a_weather_code IS NULL
                          OR a_cloud_cover_pct IS NULL) AS envelopes_missing_array
  FROM fc_arrays GROUP BY ALL
),
fh AS (
  SELECT printf('%04d-%02d-%02d', year, month, day) AS partition_date, count(*) AS positions,
         count(*) FILTER (WHERE try_strptime(a_time[pos + 1], '%Y-%m-%dT%H:%M') IS NULL) AS unparseable_time,
         count(*) FILTER (WHERE try_strptime(a_time[pos + 1], '%Y-%m-%dT%H:%M') > timezone('UTC', now())) AS after_as_of,
         count(*) FILTER (WHERE try_strptime(a_time[pos + 1], '%Y-%m-%dT%H:%M') <= timezone('UTC', now())) AS kept
  FROM fc_positions GROUP BY ALL
),
fw AS (
  SELECT coalesce(fe.partition_date, fh.partition_date) AS partition_date,
         coalesce(envelopes, 0) AS envelopes, coalesce(envelopes_missing_array, 0) AS envelopes_missing_array,
         coalesce(positions, 0) AS positions, coalesce(unparseable_time, 0) AS unparseable_time,
         coalesce(after_as_of, 0) AS after_as_of, coalesce(kept, 0) AS kept
  FROM fe FULL OUTER JOIN fh ON fe.partition_date = fh.partition_date
)
SELECT 'line_status' AS feed, partition_date, rule, rows
FROM (UNPIVOT st ON entries, null_line_id, null_severity, kept INTO NAME rule VALUE rows)
UNION ALL
SELECT 'forecast', partition_date, rule, rows
FROM (UNPIVOT fw ON envelopes, envelopes_missing_array, positions, unparseable_time, after_as_of, kept INTO NAME rule VALUE rows)
"""
