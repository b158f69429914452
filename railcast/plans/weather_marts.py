"""Marts over Silver weather: the newest forecast per hour and what is built on it.

Silver keeps every snapshot's forecast of an hour (an hour appears once per run that predicted
it). ``forecast_latest_per_hour`` keeps one row per point and hour, which is the base for
summaries, spells, rolling sums and joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railcast.plans.sql_fragments import status_silver_ctes, weather_silver_ctes
from railcast.schemas import SILVER_WEATHER_COLUMNS


def _preference(*extra):
    """Struct ordering rows by ingested_at, then temperature, then precipitation (nulls last)."""
    return F.struct(
        F.col("ingested_at").alias("p0"),
        F.col("temperature_c").isNotNull().alias("p1"),
        F.col("temperature_c").alias("p2"),
        F.col("precipitation_mm").isNotNull().alias("p3"),
        F.col("precipitation_mm").alias("p4"),
        *extra,
    )


def newest_per_hour(rows: DataFrame, keys=("point_id", "observation_time")) -> DataFrame:
    """One row per key: the greatest ingested_at, ties to the greater temperature_c, then the
    greater precipitation_mm, nulls last. Rows with null ingested_at are ignored.

    A ``max`` over a struct is a partial aggregate, so repeated forecasts of an hour collapse
    map-side before the shuffle.
    """
    cols = [c for c in rows.columns if c not in keys]
    packed = _preference(F.struct(*cols).alias("row"))
    return (
        rows.where(F.col("ingested_at").isNotNull())
        .groupBy(*keys)
        .agg(F.max(packed).alias("_best"))
        .select(*keys, *[F.col(f"_best.row.{c}").alias(c) for c in cols])
    )


def forecast_latest_per_hour(weather: DataFrame) -> DataFrame:
    return newest_per_hour(weather.select(*SILVER_WEATHER_COLUMNS)).select(*SILVER_WEATHER_COLUMNS)


def weather_code_mix(latest: DataFrame, codes: DataFrame) -> DataFrame:
    named = latest.join(codes.select(F.col("code").alias("weather_code"), "category"), "weather_code", "left")
    category = (
        F.when(F.col("weather_code").isNull(), "missing")
        .when(F.col("category").isNull(), "unknown")
        .otherwise(F.col("category"))
    )
    counts = named.groupBy("point_id", category.alias("category")).agg(F.count(F.lit(1)).alias("hours"))
    w = Window.partitionBy("point_id")
    return counts.withColumn("share", F.col("hours") / F.sum("hours").over(w))


def weather_daily_summary(latest: DataFrame) -> DataFrame:
    return latest.groupBy("point_id", F.to_date("observation_time").alias("local_date")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.min("temperature_c").alias("min_temperature_c"),
        F.max("temperature_c").alias("max_temperature_c"),
        F.avg("temperature_c").alias("mean_temperature_c"),
        F.sum("precipitation_mm").alias("total_precipitation_mm"),
        F.max("wind_speed_kmh").alias("max_wind_speed_kmh"),
        F.count_if("is_heavy_rain").alias("heavy_rain_hours"),
        F.count_if("is_peak_hour").alias("peak_hours"),
    )


def rolling_precip_24h(latest: DataFrame) -> DataFrame:
    """Rain over the 24 hours ending at each hour: rows with time in (t - 24h, t]."""
    micros = F.unix_micros("observation_time")
    w = Window.partitionBy("point_id").orderBy(micros).rangeBetween(-(24 * 3600 * 1_000_000 - 1), 0)
    return latest.select(
        "point_id",
        "observation_time",
        F.count(F.lit(1)).over(w).alias("rows_in_window"),
        F.sum("precipitation_mm").over(w).alias("precip_24h"),
    )


def heavy_rain_spells(latest: DataFrame) -> DataFrame:
    by_time = Window.partitionBy("point_id").orderBy("observation_time")
    at = F.unix_micros("observation_time")
    follows = F.coalesce(at - F.lag(at).over(by_time) == 3_600_000_000, F.lit(False))
    heavy = latest.where("is_heavy_rain").withColumn("_starts", (~follows).cast("int"))
    runs = heavy.withColumn("run_id", F.sum("_starts").over(by_time))
    return runs.groupBy("point_id", "run_id").agg(
        F.min("observation_time").alias("start_time"),
        F.max("observation_time").alias("end_time"),
        F.count(F.lit(1)).alias("hours"),
        F.sum("precipitation_mm").alias("total_precipitation_mm"),
    ).drop("run_id")


def forecast_revisions(weather: DataFrame) -> DataFrame:
    rows = weather.where(F.col("ingested_at").isNotNull())
    precip = F.col("precipitation_mm")
    first = F.max(F.struct((-F.unix_micros("ingested_at")).alias("a"), precip.isNotNull().alias("b"), precip.alias("c")))
    last = F.max(F.struct(F.col("ingested_at").alias("a"), precip.isNotNull().alias("b"), precip.alias("c")))
    return rows.groupBy("point_id", "observation_time").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        first.alias("_first"),
        last.alias("_last"),
        F.min(precip).alias("min_precipitation_mm"),
        F.max(precip).alias("max_precipitation_mm"),
        (F.max("temperature_c") - F.min("temperature_c")).alias("temperature_spread"),
    ).select(
        "point_id", "observation_time", "snapshots", "first_ingested_at", "last_ingested_at",
        F.col("_first.c").alias("first_precipitation_mm"), F.col("_last.c").alias("last_precipitation_mm"),
        "min_precipitation_mm", "max_precipitation_mm", "temperature_spread",
    )


def approx_precip_quantiles(latest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    q = F.percentile_approx("precipitation_mm", [0.5, 0.9, 0.99], accuracy)
    return latest.where(F.col("precipitation_mm").isNotNull()).groupBy("point_id").agg(q.alias("q")).select(
        "point_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def forecast_error_by_lead(weather_utc: DataFrame, latest: DataFrame) -> DataFrame:
    """Forecast error against the newest forecast of the same hour, by lead time in hours."""
    rows = weather_utc.where(F.col("ingested_at").isNotNull()).select(
        "point_id", "observation_time", "observation_utc", "ingested_at", "temperature_c", "precipitation_mm"
    )
    truth = latest.select(
        "point_id", "observation_time",
        F.col("temperature_c").alias("t_true"), F.col("precipitation_mm").alias("p_true"),
    )
    lead = F.floor(
        (F.unix_seconds("observation_utc") - F.unix_seconds(F.date_trunc("hour", "ingested_at"))) / F.lit(3600)
    ).cast("int")
    pairs = rows.join(truth, ["point_id", "observation_time"]).withColumn("lead_hours", lead)
    t_err = F.abs(F.col("temperature_c") - F.col("t_true"))
    p_err = F.abs(F.col("precipitation_mm") - F.col("p_true"))
    return pairs.groupBy("lead_hours").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count(t_err).alias("temperature_pairs"),
        F.avg(t_err).alias("mae_temperature_c"),
        F.count(p_err).alias("precipitation_pairs"),
        F.avg(p_err).alias("mae_precipitation_mm"),
    )


# DuckDB statements of the newest forecast per hour and the daily summary (as_of = now).
_NEWEST = weather_silver_ctes() + """,
newest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY point_id, observation_time
      ORDER BY ingested_at DESC, temperature_c DESC NULLS LAST, precipitation_mm DESC NULLS LAST,
               wind_speed_kmh DESC NULLS LAST, visibility_m DESC NULLS LAST, weather_code DESC NULLS LAST,
               cloud_cover_pct DESC NULLS LAST) AS rn
    FROM silver_weather WHERE ingested_at IS NOT NULL) WHERE rn = 1
)
"""

FORECAST_LATEST_PER_HOUR_SQL = _NEWEST + """
SELECT * FROM newest
"""

WEATHER_DAILY_SUMMARY_SQL = _NEWEST + """
SELECT point_id, CAST(observation_time AS DATE) AS local_date, count(*) AS hours,
       min(temperature_c) AS min_temperature_c, max(temperature_c) AS max_temperature_c,
       avg(temperature_c) AS mean_temperature_c, sum(precipitation_mm) AS total_precipitation_mm,
       max(wind_speed_kmh) AS max_wind_speed_kmh, count(*) FILTER (WHERE is_heavy_rain) AS heavy_rain_hours,
       count(*) FILTER (WHERE is_peak_hour) AS peak_hours
FROM newest GROUP BY point_id, CAST(observation_time AS DATE)
"""

ROLLING_PRECIP_24H_SQL = _NEWEST + """
SELECT a.point_id, a.observation_time, count(*) AS rows_in_window, sum(b.precipitation_mm) AS precip_24h
FROM newest a JOIN newest b
  ON a.point_id = b.point_id AND b.observation_time > a.observation_time - INTERVAL 24 HOUR
 AND b.observation_time <= a.observation_time
GROUP BY a.point_id, a.observation_time
"""

WEATHER_CODE_MIX_SQL = _NEWEST + """,
named AS (
  SELECT n.point_id, CASE WHEN n.weather_code IS NULL THEN 'missing' WHEN c.category IS NULL THEN 'unknown' ELSE c.category END AS category
  FROM newest n LEFT JOIN weather_codes c ON n.weather_code = c.code
)
SELECT point_id, category, count(*) AS hours, count(*) / sum(count(*)) OVER (PARTITION BY point_id) AS share
FROM named GROUP BY point_id, category
"""

HEAVY_RAIN_SPELLS_SQL = _NEWEST + """,
heavy AS (
  SELECT *, CAST(epoch(observation_time) // 3600 AS BIGINT)
            - row_number() OVER (PARTITION BY point_id ORDER BY observation_time) AS grp
  FROM newest WHERE is_heavy_rain
)
SELECT point_id, min(observation_time) AS start_time, max(observation_time) AS end_time, count(*) AS hours,
       sum(precipitation_mm) AS total_precipitation_mm
FROM heavy GROUP BY point_id, grp
"""

FORECAST_REVISIONS_SQL = weather_silver_ctes() + """,
r AS (SELECT * FROM silver_weather WHERE ingested_at IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY point_id, observation_time ORDER BY ingested_at, precipitation_mm DESC NULLS LAST) AS first_rn,
            row_number() OVER (PARTITION BY point_id, observation_time ORDER BY ingested_at DESC, precipitation_mm DESC NULLS LAST) AS last_rn
  FROM r
)
SELECT point_id, observation_time, count(*) AS snapshots, min(ingested_at) AS first_ingested_at,
       max(ingested_at) AS last_ingested_at,
       max(precipitation_mm) FILTER (WHERE first_rn = 1) AS first_precipitation_mm,
       max(precipitation_mm) FILTER (WHERE last_rn = 1) AS last_precipitation_mm,
       min(precipitation_mm) AS min_precipitation_mm, max(precipitation_mm) AS max_precipitation_mm,
       max(temperature_c) - min(temperature_c) AS temperature_spread
FROM ranked GROUP BY point_id, observation_time
"""

WEATHER_HOURLY_HUMIDITY_SQL = weather_silver_ctes() + """
SELECT point_id, observation_time, temperature_c, precipitation_mm, wind_speed_kmh, visibility_m, weather_code,
       cloud_cover_pct, relative_humidity_pct, ingested_at,
       CAST(hour(observation_time) AS INTEGER) AS hour_of_day,
       CAST(dayofweek(observation_time) + 1 AS INTEGER) AS day_of_week,
       coalesce(hour(observation_time) BETWEEN 7 AND 9 OR hour(observation_time) BETWEEN 17 AND 19, false) AS is_peak_hour,
       coalesce(precipitation_mm > 5, false) AS is_heavy_rain, partition_date
FROM weather_all WHERE observation_time <= timezone('UTC', now())
"""

WEATHER_HOURLY_UTC_SQL = weather_silver_ctes() + """
SELECT * FROM weather_utc
"""

FORECAST_ERROR_BY_LEAD_SQL = _NEWEST + """,
pairs AS (
  SELECT CAST(floor((epoch(u.observation_utc) - epoch(date_trunc('hour', u.ingested_at))) / 3600) AS INTEGER) AS lead_hours,
         abs(u.temperature_c - n.temperature_c) AS t_err, abs(u.precipitation_mm - n.precipitation_mm) AS p_err
  FROM weather_utc u JOIN newest n ON u.point_id = n.point_id AND u.observation_time = n.observation_time
  WHERE u.ingested_at IS NOT NULL
)
SELECT lead_hours, count(*) AS pairs, count(t_err) AS temperature_pairs, avg(t_err) AS mae_temperature_c,
       count(p_err) AS precipitation_pairs, avg(p_err) AS mae_precipitation_mm
FROM pairs GROUP BY lead_hours
"""

REFRESH_COUNTS_SQL = status_silver_ctes() + ",\n" + weather_silver_ctes()[len("WITH "):] + """,
status_dates AS (SELECT DISTINCT printf('%04d-%02d-%02d', year, month, day) AS partition_date FROM status_objects),
weather_dates AS (SELECT DISTINCT printf('%04d-%02d-%02d', year, month, day) AS partition_date FROM forecast_objects),
status_counts AS (
  SELECT partition_date, count(*) AS n FROM silver_status WHERE line_id IS NOT NULL AND severity IS NOT NULL GROUP BY partition_date
),
weather_counts AS (SELECT partition_date, count(*) AS n FROM silver_weather GROUP BY partition_date)
SELECT 'line_status' AS silver_table, d.partition_date, coalesce(c.n, 0) AS row_count
FROM status_dates d LEFT JOIN status_counts c USING (partition_date)
UNION ALL
SELECT 'weather_hourly', d.partition_date, coalesce(c.n, 0)
FROM weather_dates d LEFT JOIN weather_counts c USING (partition_date)
"""

SILVER_BACKFILL_SQL = REFRESH_COUNTS_SQL.rstrip().replace(
    "\nSELECT 'line_status' AS silver_table, d.partition_date", "\n, counted AS (SELECT 'line_status' AS silver_table, d.partition_date", 1
) + """
),
span AS (
  SELECT min(partition_date)::DATE AS lo, max(partition_date)::DATE AS hi
  FROM (SELECT partition_date FROM status_dates UNION ALL SELECT partition_date FROM weather_dates)
),
all_dates AS (SELECT strftime(unnest(generate_series(lo, hi, INTERVAL 1 DAY)), '%Y-%m-%d') AS partition_date FROM span),
tables AS (SELECT unnest(['line_status', 'weather_hourly']) AS silver_table)
SELECT t.silver_table, a.partition_date, coalesce(c.row_count, 0) AS row_count
FROM tables t CROSS JOIN all_dates a LEFT JOIN counted c USING (silver_table, partition_date)
"""

def _point_coverage_sql() -> str:
    ctes = weather_silver_ctes("TIMESTAMP '9999-12-31'")
    # Carry object_key through the fragment, so rows can be traced to their object.
    ctes = ctes.replace('envelopes_placeholder', '')
    ctes = ctes.replace(
        "SELECT point_id, year, month, day, json_extract_string(envelope, '$.ingested_at') AS ingested_text,",
        "SELECT object_key, point_id, year, month, day, json_extract_string(envelope, '$.ingested_at') AS ingested_text,",
    ).replace(
        "weather_all AS (\n  SELECT point_id,", "weather_all AS (\n  SELECT object_key, point_id,"
    ).replace(
        "SELECT point_id, year, month, day, body, unnest(string_split", "SELECT object_key, point_id, year, month, day, body, unnest(string_split"
    ).replace(
        "SELECT point_id, year, month, day, body AS envelope, 1 AS envelope_no", "SELECT object_key, point_id, year, month, day, body AS envelope, 1 AS envelope_no"
    ).replace(
        "SELECT point_id, year, month, day, line AS envelope, line_no AS envelope_no", "SELECT object_key, point_id, year, month, day, line AS envelope, line_no AS envelope_no"
    )
    return ctes + """,
usable AS (
  SELECT DISTINCT object_key FROM weather_all WHERE observation_time <= TIMESTAMP '9999-12-31'
)
SELECT f.point_id, make_date(f.year, f.month, f.day) AS day, count(DISTINCT f.object_key) AS objects,
       count(DISTINCT f.network_id) AS requesters,
       count(DISTINCT CASE WHEN u.object_key IS NULL THEN f.object_key END) AS unusable_objects
FROM forecast_objects f LEFT JOIN usable u ON f.object_key = u.object_key
GROUP BY f.point_id, make_date(f.year, f.month, f.day)
"""


FORECAST_POINT_COVERAGE_SQL = _point_coverage_sql()
