"""Shared test helpers: building object rows and comparing result multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

OBJECT_SCHEMA = (
    "object_key string, network_id bigint, mode string, year int, month int, day int, hour int, "
    "landed_at timestamp, body string"
)
FORECAST_SCHEMA = (
    "object_key string, point_id bigint, network_id bigint, year int, month int, day int, hour int, "
    "landed_at timestamp, body string"
)
TABLES = ("status_objects", "forecast_objects", "disruption_objects", "forecast_points", "transit_lines", "weather_codes")


def status_object(spark, rows):
    """rows: (key_suffix_datetime, landed_at, body) tuples -> a status object table."""
    out = []
    for run, landed, body in rows:
        key = (
            f"transit/line_status/network=t0/mode=tube/year={run:%Y}/month={run:%m}/day={run:%d}/"
            f"hour={run:%H}/{run:%Y%m%d_%H%M%S}.json"
        )
        out.append((key, 1, "tube", run.year, run.month, run.day, run.hour, landed, body))
    return spark.createDataFrame(out, OBJECT_SCHEMA)


def forecast_object(spark, rows, point_id=7):
    out = []
    for run, landed, body in rows:
        key = (
            f"weather/forecast/point={point_id}/year={run:%Y}/month={run:%m}/day={run:%d}/"
            f"hour={run:%H}/{run:%Y%m%d_%H%M%S}.json"
        )
        out.append((key, point_id, 1, run.year, run.month, run.day, run.hour, landed, body))
    return spark.createDataFrame(out, FORECAST_SCHEMA)


def _norm(value):
    if value is None:
        return None
    if isinstance(value, (list, tuple)) or (hasattr(value, "tolist") and getattr(value, "ndim", 0) > 0):
        return tuple(_norm(v) for v in list(value))
    if isinstance(value, float):
        if math.isnan(value):
            return None
        if value.is_integer() and abs(value) < 2**53:
            return int(value)  # ids that pandas turned into floats because of nulls
        return float(f"{value:.9g}")
    if isinstance(value, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(value)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "item"):
        return _norm(value.item())
    if value is pd.NaT:
        return None
    return value


def rows_of(pdf: pd.DataFrame, columns) -> list:
    pdf = pdf[list(columns)].astype(object).where(pd.notna(pdf[list(columns)]), None)
    return sorted((tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False)), key=repr)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    # A non-UTC session zone: the statements must not depend on it.
    con.execute("SET TimeZone = 'America/New_York'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def assert_same(spark_df, con, sql):
    expected = con.execute(sql).fetchdf()
    got = spark_df.toPandas()
    cols = list(got.columns)
    for field in spark_df.schema.fields:
        if field.dataType.simpleString() == "date" and field.name in expected.columns:
            expected[field.name] = [None if pd.isna(v) else pd.Timestamp(v).date() for v in expected[field.name]]
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    a, b = rows_of(got, cols), rows_of(expected, cols)
    assert len(a) == len(b), (len(a), len(b))
    assert a == b
