"""Fixed schemas: how envelopes are parsed and what the Silver tables hold.

Leaf values the feeds send with varying types (severity as number or quoted text, ids) are read
as text and typed afterwards, so one odd value never blanks its neighbours.
"""

from pyspark.sql import types as T

# Line-status envelope, parsed with a fixed schema (no inference pass over Bronze).
STATUS_ENVELOPE_DDL = (
    "ingested_at string, source string, data_type string, record_count string, "
    "records array<struct<id string, name string, modeName string, "
    "lineStatuses array<struct<id string, statusSeverity string, "
    "statusSeverityDescription string, reason string>>>>"
)

# Disruption envelope: the notices' fields that the jobs read.
DISRUPTION_ENVELOPE_DDL = (
    "ingested_at string, source string, data_type string, record_count string, "
    "records array<struct<category string, type string, categoryDescription string, "
    "description string, additionalInfo string, created string, lastUpdate string, "
    "closureText string, isWholeLine string>>"
)

# The seven hourly arrays that Silver weather keeps, in zip order, with their Silver names.
HOURLY_FIELDS = (
    ("time", "time"),
    ("temperature_2m", "temperature_c"),
    ("precipitation", "precipitation_mm"),
    ("wind_speed_10m", "wind_speed_kmh"),
    ("visibility", "visibility_m"),
    ("weather_code", "weather_code"),
    ("cloud_cover", "cloud_cover_pct"),
)

# Whole-number measures are read as double: providers also write 2 as 2.0.
WHOLE_MEASURES = ("weather_code", "cloud_cover_pct")

FORECAST_ENVELOPE_DDL = (
    "ingested_at string, source string, records struct<hourly struct<"
    "time array<string>, temperature_2m array<double>, precipitation array<double>, "
    "wind_speed_10m array<double>, visibility array<double>, weather_code array<double>, "
    "cloud_cover array<double>, relative_humidity_2m array<double>>>"
)

SILVER_LINE_STATUS = T.StructType(
    [
        T.StructField("network_id", T.LongType()),
        T.StructField("line_id", T.StringType()),
        T.StructField("line_name", T.StringType()),
        T.StructField("mode_name", T.StringType()),
        T.StructField("status_id", T.LongType()),
        T.StructField("severity", T.IntegerType()),
        T.StructField("severity_description", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("is_disrupted", T.BooleanType()),
        T.StructField("partition_date", T.StringType()),
    ]
)

SILVER_WEATHER_HOURLY = T.StructType(
    [
        T.StructField("point_id", T.LongType()),
        T.StructField("observation_time", T.TimestampType()),
        T.StructField("temperature_c", T.DoubleType()),
        T.StructField("precipitation_mm", T.DoubleType()),
        T.StructField("wind_speed_kmh", T.DoubleType()),
        T.StructField("visibility_m", T.DoubleType()),
        T.StructField("weather_code", T.LongType()),
        T.StructField("cloud_cover_pct", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("hour_of_day", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("is_peak_hour", T.BooleanType()),
        T.StructField("is_heavy_rain", T.BooleanType()),
        T.StructField("partition_date", T.StringType()),
    ]
)

SILVER_LINE_STATUS_COLUMNS = [f.name for f in SILVER_LINE_STATUS.fields]
SILVER_WEATHER_COLUMNS = [f.name for f in SILVER_WEATHER_HOURLY.fields]
