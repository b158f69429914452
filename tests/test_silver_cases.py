"""Hand-written envelopes that sit on every threshold and null rule of the Silver jobs.

All bodies are made up for the tests.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from railcast.plans import silver
from railcast.sources import objects as obj
from tests.helpers import forecast_object, status_object

RUN = dt.datetime(2024, 6, 15, 8, 0)
LANDED = dt.datetime(2024, 6, 15, 8, 0, 30)

STATUS_BODY = (
    '{"ingested_at": "2024-06-15T08:00:00+00:00", "source": "transit_api", "data_type": "line_status", '
    '"record_count": 6, "records": ['
    '{"id": "a", "name": "A", "modeName": "tube", "lineStatuses": [{"id": 0, "statusSeverity": 10, "statusSeverityDescription": "normal"}]},'
    '{"id": "b", "name": "B", "modeName": "tube", "lineStatuses": ['
    '{"id": 1, "statusSeverity": 9, "statusSeverityDescription": "slow", "reason": "signal"},'
    '{"id": 2, "statusSeverity": 0, "statusSeverityDescription": "special", "reason": "event"}]},'
    '{"id": "c", "name": "C", "modeName": "tube", "lineStatuses": [{"id": 3, "statusSeverity": 20, "statusSeverityDescription": "closed"}]},'
    '{"id": "d", "name": "D", "modeName": "tube", "lineStatuses": []},'
    '{"id": null, "name": "E", "modeName": "tube", "lineStatuses": [{"id": 4, "statusSeverity": 5}]},'
    '{"id": "f", "name": "F", "modeName": "tube", "lineStatuses": [{"id": 5, "statusSeverity": null}]}]}'
)

WEATHER_BODY = (
    '{"ingested_at": "2024-06-15T08:00:00+00:00", "source": "weather_api", "records": {"hourly": {'
    '"time": ["2024-06-15T06:00", "2024-06-15T07:00", "2024-06-15T09:00", "2024-06-15T10:00", '
    '"2024-06-15T16:00", "2024-06-15T17:00", "2024-06-15T19:00", "2024-06-15T20:00", "2024-06-15T21:00", "bad"],'
    '"temperature_2m": [11.0, 12.0, 13.5, 15.0, 18.0, 17.5, 16.0, 15.0, 14.0, 13.0],'
    '"precipitation": [0.0, 5.0, 5.1, null, 0.0, 0.0, 12.0, 0.0, 0.0, 0.0],'
    '"wind_speed_10m": [5.0, 6.0, 7.0, 8.0, 9.0, 9.0, 8.0, 7.0, 6.0, 5.0],'
    '"visibility": [9000.0, 8000.0, 4000.0, 9000.0, 9000.0, 9000.0, 2000.0, 9000.0, 9000.0, 9000.0],'
    '"weather_code": [0, 61, 63, 3, 1, 1, 65, 2, 2, 2],'
    '"cloud_cover": [10, 90, 100],'
    '"relative_humidity_2m": [70, 85, 95, 80, 60, 60, 95, 75, 75, 75]}}}'
)


def test_line_status_rules(spark):
    rows = silver.silver_line_status_rows(status_object(spark, [(RUN, LANDED, STATUS_BODY)]), "2024-06-15")
    got = sorted((r.line_id, r.status_id, r.severity, r.reason, r.is_disrupted) for r in rows.collect())
    assert got == [
        ("a", 0, 10, None, False),
        ("b", 1, 9, "signal", True),
        ("b", 2, 0, "event", True),
        ("c", 3, 20, None, False),
    ]


def test_severity_text_forms(spark):
    # Made-up envelope with quoted, padded, fractional and out-of-range severities.
    body = (
        '{"ingested_at": "2024-06-15T08:00:00.250000+00:00", "records": [{"id": " X ", "lineStatuses": ['
        '{"id": 0, "statusSeverity": "9"}, {"id": 1, "statusSeverity": " +7 "}, {"id": 2, "statusSeverity": 9.5},'
        '{"id": 3, "statusSeverity": 99}, {"id": 4, "statusSeverity": "n/a"}, {"id": 5}]}]}'
    )
    rows = silver.line_status_rows(status_object(spark, [(RUN, LANDED, body)])).collect()
    assert sorted((r.status_id, r.severity) for r in rows) == [(0, 9), (1, 7), (3, 99)]
    assert {r.line_id for r in rows} == {" X "}
    assert rows[0].ingested_at == dt.datetime(2024, 6, 15, 8, 0, 0, 250000)


def test_envelopes_latest_landing_and_lines(spark):
    one = STATUS_BODY
    two_lines = STATUS_BODY + "\n" + STATUS_BODY.replace("08:00:00+00:00", "08:30:00+00:00")
    truncated = STATUS_BODY[:200]
    later = dt.datetime(2024, 6, 15, 9, 0)
    objects = status_object(spark, [(RUN, LANDED, truncated), (RUN, later, two_lines)])
    rows = silver.line_status_rows(objects).collect()
    # The later landing wins and holds two envelopes on two lines.
    assert len(rows) == 8
    assert {r.ingested_at.minute for r in rows} == {0, 30}
    pretty = one.replace(", ", ",\n  ")
    rows = silver.line_status_rows(status_object(spark, [(RUN, LANDED, pretty)])).collect()
    assert len(rows) == 4


def test_weather_rules(spark):
    objects = forecast_object(spark, [(RUN, LANDED, WEATHER_BODY)])
    rows = silver.silver_weather_rows(objects, "2024-06-15", as_of="2024-06-15T20:00:00").collect()
    got = sorted((r.hour_of_day, r.precipitation_mm, r.cloud_cover_pct, r.is_peak_hour, r.is_heavy_rain) for r in rows)
    assert got == [
        (6, 0.0, 10, False, False),
        (7, 5.0, 90, True, False),
        (9, 5.1, 100, True, True),
        (10, None, None, False, False),
        (16, 0.0, None, False, False),
        (17, 0.0, None, True, False),
        (19, 12.0, None, True, True),
        (20, 0.0, None, False, False),
    ]
    assert {r.day_of_week for r in rows} == {7}


def test_weather_null_array_gives_no_rows(spark):
    body = WEATHER_BODY.replace('"visibility": [9000.0, 8000.0, 4000.0, 9000.0, 9000.0, 9000.0, 2000.0, 9000.0, 9000.0, 9000.0]', '"visibility": null')
    objects = forecast_object(spark, [(RUN, LANDED, body)])
    assert silver.weather_rows(objects, "2030-01-01T00:00:00").count() == 0


def test_humidity_and_utc(spark):
    objects = forecast_object(spark, [(RUN, LANDED, WEATHER_BODY)])
    rows = silver.weather_rows(objects, "2030-01-01T00:00:00", with_humidity=True).collect()
    assert sorted(r.relative_humidity_pct for r in rows)[:2] == [60, 60]
    points = spark.createDataFrame([(7, "Europe/London")], "point_id bigint, timezone string")
    utc = silver.weather_rows(objects, "2030-01-01T00:00:00", points=points).collect()
    six = [r for r in utc if r.hour_of_day == 6][0]
    assert six.observation_utc == dt.datetime(2024, 6, 15, 5, 0)


def test_daylight_saving_rules(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 31, 1, 30),), (dt.datetime(2024, 10, 27, 1, 30),)], "wall timestamp"
    )
    got = [r[0] for r in df.select(F.to_utc_timestamp("wall", F.lit("Europe/London"))).collect()]
    # A skipped wall time moves forward by the gap; a repeated one takes its earlier instant.
    assert got == [dt.datetime(2024, 3, 31, 1, 30), dt.datetime(2024, 10, 27, 0, 30)]


def test_daily_job_partitions(spark, scratch):
    table = f"{scratch}/status_objects.parquet"
    day14 = dt.datetime(2024, 6, 14, 8, 0)
    status_object(spark, [(RUN, LANDED, STATUS_BODY), (day14, LANDED, STATUS_BODY)]).write.parquet(table)
    out = f"{scratch}/silver"
    assert silver.run_silver_line_status(spark, table, "2024-06-14", out) == 4
    assert silver.run_silver_line_status(spark, table, "2024-06-15", out) == 4
    stored = silver.read_silver_line_status(spark, out)
    assert sorted(r[0] for r in stored.groupBy("partition_date").count().select("partition_date").collect()) == [
        "2024-06-14", "2024-06-15"
    ]
    # A rerun whose rows are all filtered out leaves that partition present but empty.
    empty_table = f"{scratch}/status_objects_empty.parquet"
    status_object(spark, [(RUN, LANDED, '{"ingested_at": "2024-06-15T08:00:00+00:00", "records": []}')]).write.parquet(empty_table)
    assert silver.run_silver_line_status(spark, empty_table, "2024-06-15", out) == 0
    assert os.path.isdir(f"{out}/partition_date=2024-06-15")
    assert silver.read_silver_line_status(spark, out).where("partition_date = '2024-06-15'").count() == 0
    assert silver.read_silver_line_status(spark, out).where("partition_date = '2024-06-14'").count() == 4
    with pytest.raises(ValueError):
        silver.run_silver_line_status(spark, table, "2024-6-15", out)
    with pytest.raises(ValueError):
        silver.run_silver_line_status(spark, table, "2024-06-20", out)


def test_on_date_reaches_the_scan(spark, scratch):
    table = f"{scratch}/o.parquet"
    status_object(spark, [(RUN, LANDED, STATUS_BODY)]).write.parquet(table)
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = obj.on_date(spark.read.parquet(table), "2024-06-15")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "EqualTo(day,15)" in plan


def test_daily_weather_job(spark, scratch):
    table = f"{scratch}/forecast_objects.parquet"
    forecast_object(spark, [(RUN, LANDED, WEATHER_BODY)]).write.parquet(table)
    out = f"{scratch}/weather"
    assert silver.run_silver_weather_hourly(spark, table, "2024-06-15", out, as_of="2024-06-15T20:00:00") == 8
    assert silver.run_silver_weather_hourly(spark, table, "2024-06-15", out, as_of="2024-06-15T06:30:00") == 1
    assert silver.read_silver_weather(spark, out).count() == 1
    with pytest.raises(ValueError):
        silver.run_silver_weather_hourly(spark, table, "15-06-2024", out)


def test_silver_plans_stay_in_the_jvm(spark, data_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    base = f"{data_root}/sf0.001"
    status = obj.read_objects(spark, base, "line_status")
    forecast = obj.read_objects(spark, base, "forecast")
    for df in (silver.silver_line_status_rows(status, "2024-03-26"), silver.silver_weather_rows(forecast, "2024-03-26")):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan
        assert "PushedFilters" in plan and "EqualTo(day,26)" in plan
