"""DuckDB statements that state what the Silver jobs return, used as independent checks.

They read the landed-object tables registered as views under their table names and follow the
same rules as the Spark plans, written the plain relational way: latest landing by a ranking
window, envelopes by line, JSON paths per field.
"""

from __future__ import annotations


def latest_landing_cte(table: str, name: str, extra: str = "") -> str:
    """``name``: one row per object_key and partition date of ``table``, its latest landing."""
    return f"""
{name} AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT object_key, network_id, year, month, day, hour, landed_at, body{extra},
           row_number() OVER (PARTITION BY object_key, year, month, day ORDER BY landed_at DESC, body DESC) AS rn
    FROM {table}) WHERE rn = 1
)"""


def all_objects_cte(name: str = "o") -> str:
    """``name``: the three object tables as one, with ``feed`` and ``target``."""
    cols = "object_key, network_id, year, month, day, hour, landed_at, body"
    return f"""
{name} AS (
  SELECT 'line_status' AS feed, {cols}, mode AS target FROM status_objects
  UNION ALL SELECT 'disruptions', {cols}, mode FROM disruption_objects
  UNION ALL SELECT 'forecast', {cols}, CAST(point_id AS VARCHAR) FROM forecast_objects
)"""


def latest_per_key_cte(source: str, name: str) -> str:
    """``name``: one row per feed and object_key of ``source``, its latest landing (whole table)."""
    return f"""
{name} AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY feed, object_key
      ORDER BY landed_at DESC, body DESC, network_id DESC, year DESC, month DESC, day DESC, hour DESC, target DESC) AS rn
    FROM {source}) WHERE rn = 1
)"""


def envelopes_cte(source: str, name: str, cols: str) -> str:
    """``name``: one row per envelope (``envelope``) of each body in ``source``."""
    one = "(json_valid(body) AND coalesce(json_type(TRY_CAST(body AS JSON)) = 'OBJECT', false))"
    return f"""
{name}_lines AS (
  SELECT {cols}, body, unnest(string_split(body, chr(10))) AS line,
         generate_subscripts(string_split(body, chr(10)), 1) AS line_no
  FROM {source} WHERE NOT {one}
),
{name} AS (
  SELECT {cols}, body AS envelope, 1 AS envelope_no FROM {source} WHERE {one}
  UNION ALL
  SELECT {cols}, line AS envelope, line_no AS envelope_no FROM {name}_lines
  WHERE json_valid(line) AND coalesce(json_type(TRY_CAST(line AS JSON)) = 'OBJECT', false)
)"""


def integer_text(expr: str, sql_type: str) -> str:
    """A JSON integer or integer text as ``sql_type``; anything else null."""
    return (
        f"CASE WHEN regexp_matches({expr}, '^\\s*[+-]?[0-9]+\\s*$') "
        f"THEN TRY_CAST(regexp_replace({expr}, '^\\s+|\\s+$', '', 'g') AS {sql_type}) END"
    )


def status_silver_ctes() -> str:
    """CTEs ending in ``silver_status``: Silver line-status rows of every date."""
    sev = "json_extract_string(st, '$.statusSeverity')"
    sid = "json_extract_string(st, '$.id')"
    return (
        "WITH "
        + latest_landing_cte("status_objects", "latest_status")
        + ","
        + envelopes_cte("latest_status", "status_env", "network_id, year, month, day")
        + f""",
status_records AS (
  SELECT network_id, year, month, day, json_extract_string(envelope, '$.ingested_at') AS ingested_text,
         unnest(json_extract(envelope, '$.records[*]')) AS rec
  FROM status_env
),
status_entries AS (
  SELECT network_id, year, month, day, ingested_text,
         json_extract_string(rec, '$.id') AS line_id,
         json_extract_string(rec, '$.name') AS line_name,
         json_extract_string(rec, '$.modeName') AS mode_name,
         unnest(json_extract(rec, '$.lineStatuses[*]')) AS st
  FROM status_records
),
silver_status AS (
  SELECT network_id, line_id, line_name, mode_name,
         {integer_text(sid, "BIGINT")} AS status_id,
         {integer_text(sev, "INTEGER")} AS severity,
         json_extract_string(st, '$.statusSeverityDescription') AS severity_description,
         json_extract_string(st, '$.reason') AS reason,
         timezone('UTC', TRY_CAST(ingested_text AS TIMESTAMPTZ)) AS ingested_at,
         printf('%04d-%02d-%02d', year, month, day) AS partition_date
  FROM status_entries
)"""
    )


HOURLY_SQL_FIELDS = (
    ("temperature_2m", "temperature_c", "DOUBLE"),
    ("precipitation", "precipitation_mm", "DOUBLE"),
    ("wind_speed_10m", "wind_speed_kmh", "DOUBLE"),
    ("visibility", "visibility_m", "DOUBLE"),
    ("weather_code", "weather_code", "BIGINT"),
    ("cloud_cover", "cloud_cover_pct", "BIGINT"),
)


def weather_silver_ctes(as_of_sql: str = "timezone('UTC', now())") -> str:
    """CTEs ending in ``silver_weather`` (Silver weather rows of every date, cut at ``as_of_sql``
    on the wall clock), with ``weather_all`` (uncut, plus ``relative_humidity_pct``) and
    ``weather_utc`` (plus ``observation_utc`` in the point's zone, cut on that instant)."""
    arrays = ",\n         ".join(
        f"from_json(json_extract(envelope, '$.records.hourly.{src}'), '[\"{t}\"]') AS a_{dst}"
        for src, dst, t in HOURLY_SQL_FIELDS
    )
    present = " AND ".join(f"a_{dst} IS NOT NULL" for _, dst, _ in HOURLY_SQL_FIELDS)
    longest = ", ".join(f"len(a_{dst})" for _, dst, _ in HOURLY_SQL_FIELDS)
    picks = ",\n         ".join(f"a_{dst}[pos + 1] AS {dst}" for _, dst, _ in HOURLY_SQL_FIELDS)
    features = """CAST(hour(observation_time) AS INTEGER) AS hour_of_day,
         CAST(dayofweek(observation_time) + 1 AS INTEGER) AS day_of_week,
         coalesce(hour(observation_time) BETWEEN 7 AND 9 OR hour(observation_time) BETWEEN 17 AND 19, false) AS is_peak_hour,
         coalesce(precipitation_mm > 5, false) AS is_heavy_rain"""
    return (
        "WITH "
        + latest_landing_cte("forecast_objects", "latest_fc", ", point_id")
        + ","
        + envelopes_cte("latest_fc", "fc_env", "point_id, year, month, day")
        + f""",
fc_arrays AS (
  SELECT point_id, year, month, day, json_extract_string(envelope, '$.ingested_at') AS ingested_text,
         from_json(json_extract(envelope, '$.records.hourly.time'), '["VARCHAR"]') AS a_time,
         {arrays},
         from_json(json_extract(envelope, '$.records.hourly.relative_humidity_2m'), '["BIGINT"]') AS a_humidity
  FROM fc_env
),
fc_positions AS (
  SELECT *, unnest(range(greatest(len(a_time), {longest}))) AS pos
  FROM fc_arrays WHERE a_time IS NOT NULL AND {present}
),
weather_all AS (
  SELECT point_id,
         try_strptime(a_time[pos + 1], '%Y-%m-%dT%H:%M') AS observation_time,
         {picks},
         a_humidity[pos + 1] AS relative_humidity_pct,
         timezone('UTC', TRY_CAST(ingested_text AS TIMESTAMPTZ)) AS ingested_at,
         printf('%04d-%02d-%02d', year, month, day) AS partition_date
  FROM fc_positions
),
silver_weather AS (
  SELECT point_id, observation_time, temperature_c, precipitation_mm, wind_speed_kmh, visibility_m,
         weather_code, cloud_cover_pct, ingested_at,
         {features},
         partition_date
  FROM weather_all WHERE observation_time <= {as_of_sql}
),
weather_utc AS (
  SELECT w.point_id, observation_time,
         timezone('UTC', timezone(p.timezone, observation_time)) AS observation_utc,
         temperature_c, precipitation_mm, wind_speed_kmh, visibility_m, weather_code, cloud_cover_pct, ingested_at,
         {features},
         partition_date
  FROM weather_all w JOIN forecast_points p ON w.point_id = p.point_id
  WHERE timezone('UTC', timezone(p.timezone, observation_time)) <= {as_of_sql}
)"""
    )
