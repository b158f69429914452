"""Status joined with weather: each status row gets its line's point and that hour's forecast.

The line catalog and point table are small dimension tables; plain joins let adaptive execution
broadcast them once their runtime size is known to be under the broadcast threshold, and fall
back to a shuffle join when it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railcast.functions.features import is_peak_hour
from railcast.functions.timeparse import utc_to_wall_clock, wall_clock_to_utc
from railcast.operators.asof import asof_lookup
from railcast.plans.sql_fragments import status_silver_ctes, weather_silver_ctes

WEATHER_COLUMNS = ("temperature_c", "precipitation_mm", "wind_speed_kmh", "weather_code", "is_heavy_rain", "visibility_m")
# Exposure thresholds: visibility below 1000 m is fog; wind above 50 km/h is strong wind.
LOW_VISIBILITY_BELOW_M = 1000.0
STRONG_WIND_ABOVE_KMH = 50.0


def _line_points(lines: DataFrame) -> DataFrame:
    return lines.select("line_id", "point_id")


def weather_by_utc_hour(latest: DataFrame, points: DataFrame) -> DataFrame:
    """Newest forecast per point and UTC hour; the latest wall-clock time wins a clash."""
    utc = latest.join(points.select("point_id", "timezone"), "point_id").withColumn(
        "observation_utc", wall_clock_to_utc(F.col("observation_time"), F.col("timezone"))
    )
    packed = F.max(F.struct("observation_time", *WEATHER_COLUMNS))
    return utc.groupBy("point_id", "observation_utc").agg(packed.alias("_w")).select(
        "point_id", F.col("observation_utc").alias("hour"), *[F.col(f"_w.{c}").alias(c) for c in WEATHER_COLUMNS]
    )


def status_with_weather(status: DataFrame, latest: DataFrame, lines: DataFrame, points: DataFrame) -> DataFrame:
    rows = status.join(_line_points(lines), "line_id", "left").withColumn(
        "hour", F.date_trunc("hour", "ingested_at")
    )
    weather = weather_by_utc_hour(latest, points)
    return rows.join(weather, ["point_id", "hour"], "left").select(
        "network_id", "line_id", "mode_name", "status_id", "severity", "is_disrupted", "ingested_at",
        "partition_date", "point_id", "temperature_c", "precipitation_mm", "wind_speed_kmh", "weather_code",
        "is_heavy_rain",
    )


def line_weather_exposure_daily(status: DataFrame, latest: DataFrame, lines: DataFrame, points: DataFrame) -> DataFrame:
    """Per line and UTC day, over the hours the line reported: how many were disrupted, how
    many had a forecast for its point, and how many of those were heavy rain, low visibility or
    strong wind (and disrupted in heavy rain).

    Status rows collapse to line-hours first (a partial aggregate), then meet the newest
    forecast per point and UTC hour in one equi-join.
    """
    hours = (
        status.where(F.col("ingested_at").isNotNull())
        .join(_line_points(lines).where(F.col("point_id").isNotNull()), "line_id")
        .groupBy("line_id", "point_id", F.date_trunc("hour", "ingested_at").alias("hour"))
        .agg(F.max("is_disrupted").alias("disrupted"), F.min("network_id").alias("network_id"))
    )
    weather = weather_by_utc_hour(latest, points).select(
        "point_id", "hour", F.lit(True).alias("has_weather"), "is_heavy_rain", "visibility_m", "wind_speed_kmh"
    )
    joined = hours.join(weather, ["point_id", "hour"], "left")
    heavy = F.coalesce(F.col("is_heavy_rain"), F.lit(False))
    return joined.groupBy("line_id", F.to_date("hour").alias("day")).agg(
        F.min("network_id").alias("network_id"),
        F.count(F.lit(1)).alias("reported_hours"),
        F.count_if("disrupted").alias("disrupted_hours"),
        F.count_if(F.coalesce("has_weather", F.lit(False))).alias("hours_with_weather"),
        F.count_if(heavy).alias("heavy_rain_hours"),
        F.count_if(F.coalesce(F.col("visibility_m") < LOW_VISIBILITY_BELOW_M, F.lit(False))).alias("low_visibility_hours"),
        F.count_if(F.coalesce(F.col("wind_speed_kmh") > STRONG_WIND_ABOVE_KMH, F.lit(False))).alias("strong_wind_hours"),
        F.count_if(heavy & F.col("disrupted")).alias("disrupted_heavy_rain_hours"),
    ).select(
        "line_id", "network_id", "day", "reported_hours", "disrupted_hours", "hours_with_weather", "heavy_rain_hours",
        "low_visibility_hours", "strong_wind_hours", "disrupted_heavy_rain_hours",
    )


def _snapshot_weather(sw: DataFrame) -> DataFrame:
    return sw.groupBy("line_id", "ingested_at").agg(
        F.max("is_disrupted").alias("disrupted"),
        F.min("network_id").alias("network_id"),
        F.first("weather_code", ignorenulls=True).alias("weather_code"),
        F.first("is_heavy_rain", ignorenulls=True).alias("is_heavy_rain"),
        F.first("precipitation_mm", ignorenulls=True).alias("precipitation_mm"),
    )


def disruption_rate_by_weather(sw: DataFrame, codes: DataFrame) -> DataFrame:
    snaps = _snapshot_weather(sw.where(F.col("weather_code").isNotNull()))
    named = snaps.join(codes.select(F.col("code").alias("weather_code"), "category"), "weather_code", "left")
    return named.groupBy(F.coalesce("category", F.lit("unknown")).alias("category"), "is_heavy_rain").agg(
        F.count(F.lit(1)).alias("snapshots"), F.count_if("disrupted").alias("disrupted_snapshots")
    ).withColumn("disruption_rate", F.col("disrupted_snapshots") / F.col("snapshots"))


def rain_disruption_lift(sw: DataFrame) -> DataFrame:
    snaps = _snapshot_weather(sw.where(F.col("is_heavy_rain").isNotNull()))
    agg = snaps.groupBy("network_id").agg(
        F.count_if("is_heavy_rain").alias("heavy_snapshots"),
        F.count_if(F.col("is_heavy_rain") & F.col("disrupted")).alias("heavy_disrupted"),
        F.count_if(~F.col("is_heavy_rain")).alias("other_snapshots"),
        F.count_if(~F.col("is_heavy_rain") & F.col("disrupted")).alias("other_disrupted"),
    )
    heavy_rate = F.when(F.col("heavy_snapshots") > 0, F.col("heavy_disrupted") / F.col("heavy_snapshots"))
    other_rate = F.when(F.col("other_snapshots") > 0, F.col("other_disrupted") / F.col("other_snapshots"))
    return agg.withColumn("heavy_rate", heavy_rate).withColumn("other_rate", other_rate).withColumn(
        "lift", F.when(F.col("other_rate") != 0, F.col("heavy_rate") / F.col("other_rate"))
    )


def status_weather_correlation(sw: DataFrame) -> DataFrame:
    snaps = _snapshot_weather(sw.where(F.col("precipitation_mm").isNotNull())).withColumn(
        "y", F.col("disrupted").cast("double")
    )
    agg = snaps.groupBy("network_id").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.corr("precipitation_mm", "y").alias("_r"),
        F.var_pop("precipitation_mm").alias("_vx"),
        F.var_pop("y").alias("_vy"),
    )
    ok = (F.col("snapshots") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return agg.select("network_id", "snapshots", F.when(ok, F.col("_r")).alias("correlation"))


def peak_hour_disruption_rate(status: DataFrame, lines: DataFrame, points: DataFrame) -> DataFrame:
    zones = _line_points(lines).join(points.select("point_id", "timezone"), "point_id")
    rows = status.where(F.col("ingested_at").isNotNull()).join(zones, "line_id")
    local_hour = F.hour(utc_to_wall_clock(F.col("ingested_at"), F.col("timezone")))
    snaps = rows.groupBy("network_id", "mode_name", "line_id", "ingested_at", is_peak_hour(local_hour).alias("is_peak")).agg(
        F.max("is_disrupted").alias("disrupted")
    )
    return snaps.groupBy("network_id", "mode_name", "is_peak").agg(
        F.count(F.lit(1)).alias("snapshots"), F.count_if("disrupted").alias("disrupted_snapshots")
    ).withColumn("disruption_rate", F.col("disrupted_snapshots") / F.col("snapshots"))


def status_weather_asof(status: DataFrame, weather_utc: DataFrame, lines: DataFrame) -> DataFrame:
    """Each status row with the forecast for its hour known at that moment, and its age.

    Candidates are the point's forecasts of that UTC hour with ingested_at at or before the
    status time; the newest wins (ties to greater temperature, then precipitation, nulls last).
    """
    rows = (
        status.where(F.col("ingested_at").isNotNull())
        .join(_line_points(lines), "line_id", "left")
        .select("line_id", "ingested_at", "status_id", "is_disrupted", "point_id",
                F.date_trunc("hour", "ingested_at").alias("hour"))
    )
    candidates = _candidates(weather_utc)
    attached = asof_lookup(rows, candidates, ["point_id", "hour"], "ingested_at", "forecast_ingested_at", "fc")
    lead = F.floor(
        (F.unix_micros("ingested_at") - F.unix_micros(F.col("fc.at"))) / F.lit(60_000_000)
    ).cast("bigint")
    return attached.select(
        "line_id", "ingested_at", "status_id", "is_disrupted", "point_id",
        F.col("fc.at").alias("forecast_ingested_at"), lead.alias("lead_minutes"),
        F.col("fc.precipitation_mm").alias("precipitation_mm"), F.col("fc.temperature_c").alias("temperature_c"),
        F.col("fc.is_heavy_rain").alias("is_heavy_rain"),
    )


def _candidates(weather_utc: DataFrame) -> DataFrame:
    """One forecast per point, UTC hour and forecast time (the preferred one among ties)."""
    rows = weather_utc.where(F.col("ingested_at").isNotNull())
    packed = F.max(
        F.struct(
            F.col("temperature_c").isNotNull().alias("a"), F.col("temperature_c").alias("b"),
            F.col("precipitation_mm").isNotNull().alias("c"), F.col("precipitation_mm").alias("d"),
            F.col("is_heavy_rain").alias("e"),
        )
    )
    best = rows.groupBy("point_id", F.col("observation_utc").alias("hour"), "ingested_at").agg(packed.alias("_p"))
    return best.select(
        "point_id", "hour", F.col("ingested_at").alias("forecast_ingested_at"),
        F.struct(
            F.col("ingested_at").alias("at"), F.col("_p.b").alias("temperature_c"),
            F.col("_p.d").alias("precipitation_mm"), F.col("_p.e").alias("is_heavy_rain"),
        ).alias("fc"),
    )


# DuckDB statements of the status-with-weather join and the rates built on it (as_of = now).
def _status_with_weather_ctes() -> str:
    status = status_silver_ctes()
    weather = weather_silver_ctes()
    # Both fragments start with WITH; join them into one CTE list.
    return (
        status
        + ",\n"
        + weather[len("WITH "):]
        + """,
s AS (SELECT *, severity < 10 AS is_disrupted FROM silver_status WHERE line_id IS NOT NULL AND severity IS NOT NULL),
newest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY point_id, observation_time
      ORDER BY ingested_at DESC, temperature_c DESC NULLS LAST, precipitation_mm DESC NULLS LAST,
               wind_speed_kmh DESC NULLS LAST, visibility_m DESC NULLS LAST, weather_code DESC NULLS LAST,
               cloud_cover_pct DESC NULLS LAST) AS rn
    FROM silver_weather WHERE ingested_at IS NOT NULL) WHERE rn = 1
),
by_hour AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT n.point_id, timezone('UTC', timezone(p.timezone, n.observation_time)) AS hour,
           n.temperature_c, n.precipitation_mm, n.wind_speed_kmh, n.weather_code, n.is_heavy_rain, n.visibility_m,
           row_number() OVER (PARTITION BY n.point_id, timezone('UTC', timezone(p.timezone, n.observation_time))
                              ORDER BY n.observation_time DESC) AS rn
    FROM newest n JOIN forecast_points p ON n.point_id = p.point_id) WHERE rn = 1
),
sw AS (
  SELECT s.network_id, s.line_id, s.mode_name, s.status_id, s.severity, s.is_disrupted, s.ingested_at,
         s.partition_date, l.point_id, w.temperature_c, w.precipitation_mm, w.wind_speed_kmh, w.weather_code,
         w.is_heavy_rain
  FROM s LEFT JOIN transit_lines l ON s.line_id = l.line_id
  LEFT JOIN by_hour w ON w.point_id = l.point_id AND w.hour = date_trunc('hour', s.ingested_at)
)"""
    )


STATUS_WITH_WEATHER_SQL = _status_with_weather_ctes() + """
SELECT * FROM sw
"""

DISRUPTION_RATE_BY_WEATHER_SQL = _status_with_weather_ctes() + """,
snap AS (
  SELECT line_id, ingested_at, bool_or(is_disrupted) AS disrupted, any_value(weather_code) AS weather_code,
         any_value(is_heavy_rain) AS is_heavy_rain
  FROM sw WHERE weather_code IS NOT NULL GROUP BY line_id, ingested_at
)
SELECT coalesce(c.category, 'unknown') AS category, is_heavy_rain, count(*) AS snapshots,
       count(*) FILTER (WHERE disrupted) AS disrupted_snapshots, (count(*) FILTER (WHERE disrupted)) / count(*) AS disruption_rate
FROM snap LEFT JOIN weather_codes c ON snap.weather_code = c.code
GROUP BY coalesce(c.category, 'unknown'), is_heavy_rain
"""

RAIN_DISRUPTION_LIFT_SQL = _status_with_weather_ctes() + """,
snap AS (
  SELECT line_id, ingested_at, min(network_id) AS network_id, bool_or(is_disrupted) AS disrupted,
         any_value(is_heavy_rain) AS heavy
  FROM sw WHERE is_heavy_rain IS NOT NULL GROUP BY line_id, ingested_at
),
agg AS (
  SELECT network_id, count(*) FILTER (WHERE heavy) AS heavy_snapshots,
         count(*) FILTER (WHERE heavy AND disrupted) AS heavy_disrupted,
         count(*) FILTER (WHERE NOT heavy) AS other_snapshots,
         count(*) FILTER (WHERE NOT heavy AND disrupted) AS other_disrupted
  FROM snap GROUP BY network_id
),
rates AS (
  SELECT *, CASE WHEN heavy_snapshots > 0 THEN heavy_disrupted / heavy_snapshots END AS heavy_rate,
            CASE WHEN other_snapshots > 0 THEN other_disrupted / other_snapshots END AS other_rate
  FROM agg
)
SELECT *, CASE WHEN other_rate <> 0 THEN heavy_rate / other_rate END AS lift FROM rates
"""

PEAK_HOUR_DISRUPTION_RATE_SQL = status_silver_ctes() + """,
s AS (SELECT *, severity < 10 AS is_disrupted FROM silver_status WHERE line_id IS NOT NULL AND severity IS NOT NULL),
z AS (SELECT l.line_id, p.timezone FROM transit_lines l JOIN forecast_points p ON l.point_id = p.point_id),
snap AS (
  SELECT s.network_id, s.mode_name, s.line_id, s.ingested_at,
         coalesce(hour(timezone(z.timezone, timezone('UTC', s.ingested_at))) BETWEEN 7 AND 9
                  OR hour(timezone(z.timezone, timezone('UTC', s.ingested_at))) BETWEEN 17 AND 19, false) AS is_peak,
         bool_or(s.is_disrupted) AS disrupted
  FROM s JOIN z ON s.line_id = z.line_id WHERE s.ingested_at IS NOT NULL
  GROUP BY ALL
)
SELECT network_id, mode_name, is_peak, count(*) AS snapshots, count(*) FILTER (WHERE disrupted) AS disrupted_snapshots,
       (count(*) FILTER (WHERE disrupted)) / count(*) AS disruption_rate
FROM snap GROUP BY network_id, mode_name, is_peak
"""

STATUS_WEATHER_CORRELATION_SQL = _status_with_weather_ctes() + """,
snap AS (
  SELECT line_id, ingested_at, min(network_id) AS network_id, any_value(precipitation_mm) AS x,
         CASE WHEN bool_or(is_disrupted) THEN 1.0 ELSE 0.0 END AS y
  FROM sw WHERE precipitation_mm IS NOT NULL GROUP BY line_id, ingested_at
)
SELECT network_id, count(*) AS snapshots,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS correlation
FROM snap GROUP BY network_id
"""

STATUS_WEATHER_ASOF_SQL = _status_with_weather_ctes() + """,
cand AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT point_id, observation_utc AS hour, ingested_at AS f_at, temperature_c, precipitation_mm, is_heavy_rain,
           row_number() OVER (PARTITION BY point_id, observation_utc, ingested_at
                              ORDER BY temperature_c DESC NULLS LAST, precipitation_mm DESC NULLS LAST,
                                       is_heavy_rain DESC NULLS LAST) AS rn
    FROM weather_utc WHERE ingested_at IS NOT NULL) WHERE rn = 1
),
r AS (
  SELECT s.line_id, s.ingested_at, s.status_id, s.is_disrupted, l.point_id, date_trunc('hour', s.ingested_at) AS hour
  FROM s LEFT JOIN transit_lines l ON s.line_id = l.line_id WHERE s.ingested_at IS NOT NULL
)
SELECT r.line_id, r.ingested_at, r.status_id, r.is_disrupted, r.point_id, c.f_at AS forecast_ingested_at,
       CAST(floor((epoch_us(r.ingested_at) - epoch_us(c.f_at)) / 60000000) AS BIGINT) AS lead_minutes,
       c.precipitation_mm, c.temperature_c, c.is_heavy_rain
FROM r ASOF LEFT JOIN cand c ON r.point_id = c.point_id AND r.hour = c.hour AND r.ingested_at >= c.f_at
"""

LINE_WEATHER_EXPOSURE_DAILY_SQL = _status_with_weather_ctes() + """,
lh AS (
  SELECT s.line_id, l.point_id, date_trunc('hour', s.ingested_at) AS hour, bool_or(s.is_disrupted) AS disrupted,
         min(s.network_id) AS network_id
  FROM s JOIN transit_lines l ON s.line_id = l.line_id
  WHERE s.ingested_at IS NOT NULL AND l.point_id IS NOT NULL
  GROUP BY s.line_id, l.point_id, date_trunc('hour', s.ingested_at)
),
j AS (
  SELECT lh.*, w.point_id IS NOT NULL AS has_weather, coalesce(w.is_heavy_rain, false) AS heavy,
         coalesce(w.visibility_m < 1000, false) AS low_vis, coalesce(w.wind_speed_kmh > 50, false) AS windy
  FROM lh LEFT JOIN by_hour w ON w.point_id = lh.point_id AND w.hour = lh.hour
)
SELECT line_id, min(network_id) AS network_id, CAST(hour AS DATE) AS day, count(*) AS reported_hours,
       count(*) FILTER (WHERE disrupted) AS disrupted_hours, count(*) FILTER (WHERE has_weather) AS hours_with_weather,
       count(*) FILTER (WHERE heavy) AS heavy_rain_hours, count(*) FILTER (WHERE low_vis) AS low_visibility_hours,
       count(*) FILTER (WHERE windy) AS strong_wind_hours, count(*) FILTER (WHERE heavy AND disrupted) AS disrupted_heavy_rain_hours
FROM j GROUP BY line_id, CAST(hour AS DATE)
"""
