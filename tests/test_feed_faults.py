"""Inputs that feeds produce now and then, and what the jobs make of them."""

import datetime as dt
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from railcast.functions.envelopes import is_json_object
from railcast.functions.timeparse import only_instant, parse_instant
from railcast.plans import silver, status_marts, weather_marts
from railcast.sources import bronze
from railcast.sources.parquet_store import read_partitioned, write_date_partition, write_date_partitions
from railcast.schemas import SILVER_WEATHER_HOURLY

from tests.helpers import forecast_object

RUN = dt.datetime(2024, 3, 1, 10, 0)


def forecast_body(**changes):
    hourly = {"time": ["2024-03-01T00:00", "2024-03-01T01:00"], "weather_code": [1, 2.0], "cloud_cover": [3.0, 4]}
    for name in ("temperature_2m", "precipitation", "wind_speed_10m", "visibility", "relative_humidity_2m"):
        hourly[name] = [1, 2]
    return json.dumps({"ingested_at": "2024-03-01T10:00:00+00:00", "source": "s", "records": {"hourly": hourly | changes}})


def test_whole_numbers_written_with_a_point_are_kept(spark):
    objects = forecast_object(spark, [(RUN, RUN, forecast_body())])
    rows = silver.forecast_hours(silver.forecast_envelopes(objects)).orderBy("pos").collect()
    assert [(r.weather_code, r.cloud_cover_pct) for r in rows] == [(1, 3), (2, 4)]


def test_only_dates_with_times_are_instants(spark):
    df = spark.createDataFrame([("10:15",), ("2024",), ("2024-03-01T10:00:00",), ("2024-03-01T10:00:00Z",)], "t string")
    rows = df.select(parse_instant(df.t).isNotNull().alias("a"), only_instant(df.t).isNotNull().alias("b")).collect()
    assert [tuple(r) for r in rows] == [(False, False), (False, False), (True, False), (True, True)]


def test_current_status_does_not_depend_on_the_process_time_zone(spark, monkeypatch):
    status = spark.sql("SELECT timestamp'2024-03-01 10:00:00Z' AS at").selectExpr(
        "1L AS network_id", "'a' AS line_id", "'A' AS line_name", "'m' AS mode_name", "0L AS status_id", "9 AS severity",
        "'d' AS severity_description", "'r' AS reason", "true AS is_disrupted", "at AS ingested_at", "'2024-03-01' AS partition_date",
    )
    try:
        monkeypatch.setenv("TZ", "Asia/Tokyo")
        time.tzset()
        assert status_marts.line_status_current(status, dt.datetime(2024, 3, 1, 11)).count() == 1
        assert status_marts.line_status_current(status, dt.datetime(2024, 3, 1, 9)).count() == 0
    finally:
        monkeypatch.undo()
        time.tzset()


def test_rain_spells_need_steps_of_one_hour(spark):
    hours = ["10:00", "11:00", "11:30", "13:00"]
    rows = [(1, dt.datetime.fromisoformat(f"2024-03-01T{h}+00:00"), True, 9.0) for h in hours]
    latest = spark.createDataFrame(rows, "point_id bigint, observation_time timestamp, is_heavy_rain boolean, precipitation_mm double")
    assert sorted(r.hours for r in weather_marts.heavy_rain_spells(latest).collect()) == [1, 1, 2]


def test_dates_get_few_files(spark, scratch):
    rows = spark.range(4000).selectExpr("id AS point_id", "concat('2024-03-0', 1 + id % 5) AS partition_date").repartition(8)
    assert write_date_partitions(rows, f"{scratch}/t") == [f"2024-03-0{d}" for d in range(1, 6)]
    files = [f for _, _, names in os.walk(f"{scratch}/t") for f in names if f.endswith(".parquet")]
    assert len(files) == 5


def test_a_broken_date_loses_its_old_rows(spark, scratch):
    rows = spark.createDataFrame([(7, "2024-03-01")], SILVER_WEATHER_HOURLY.__class__([SILVER_WEATHER_HOURLY["point_id"], SILVER_WEATHER_HOURLY["partition_date"]]))
    objects = forecast_object(spark, [(RUN, RUN, "{")])
    for df, count in ((rows, 1), (rows.limit(0), 0)):
        report = silver.backfill_table(spark, objects, df, f"{scratch}/w", SILVER_WEATHER_HOURLY, "2024-03-01", "2024-03-01")
        assert [r.row_count for r in report.collect()] == [count]
    assert read_partitioned(spark, f"{scratch}/w", SILVER_WEATHER_HOURLY).count() == 0


def test_one_failed_response_fails_the_landing(spark, scratch):
    good = {"feed": "line_status", "network_code": "t0", "mode": "m", "point_id": None, "run_time": RUN, "source": "s", "payload": "[]"}
    responses = spark.createDataFrame(
        [(*good.values(), 500), (*good.values(), 200)],
        "feed string, network_code string, mode string, point_id bigint, run_time timestamp, source string, payload string, status int",
    )
    with pytest.raises(Exception, match="HTTP 500"):
        bronze.land_responses(responses, f"file://{scratch}/b", f"{scratch}/m")


def test_daily_command(spark, data_root, scratch, capsys):
    from railcast import daily

    objects = f"{data_root}/sf0.01/status_objects.parquet"
    rows = daily.main(["line_status", "2024-03-31", objects, f"{scratch}/silver"])
    assert rows == silver.read_silver_line_status(spark, f"{scratch}/silver").count()
    assert capsys.readouterr().out == f"line_status 2024-03-31: {rows} rows\n"
    with pytest.raises(SystemExit):
        daily.main(["line_status", "2024-3-x", objects, scratch])


def test_valid_json_too_large_for_a_variant_fails_loudly(spark):
    items = F.repeat(F.lit("1,"), (F.col("id") + 30_000_000).cast("int"))
    body = spark.range(1).select(F.concat(F.lit('{"records":['), items, F.lit("1]}")).alias("body"))
    with pytest.raises(Exception, match="too large to read"):
        body.select(is_json_object(F.col("body"))).collect()
    broken = body.select(F.concat("body", F.lit("{")).alias("body"))
    assert broken.select(is_json_object(F.col("body"))).first()[0] is False


def test_compaction_keeps_empty_partitions(spark, scratch):
    fields = [SILVER_WEATHER_HOURLY["point_id"], SILVER_WEATHER_HOURLY["partition_date"]]
    schema = SILVER_WEATHER_HOURLY.__class__(fields)
    rows = spark.createDataFrame([(7, "2024-03-01"), (8, "2024-03-01")], schema)
    write_date_partition(rows, f"{scratch}/c", "2024-03-01")
    write_date_partition(rows.limit(0), f"{scratch}/c", "2024-03-02")
    report = silver.compact_table(spark, f"{scratch}/c", schema, 1, f"{scratch}/d").orderBy("partition_date").collect()
    assert [tuple(r)[:3] for r in report] == [("2024-03-01", 2, 2), ("2024-03-02", 0, 0)]
    assert os.path.isdir(f"{scratch}/d/partition_date=2024-03-02")
