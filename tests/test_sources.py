"""HTTP request tables with a file-backed (fake) transport, and Bronze landing round trips.

Every response body here is made up for the test.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from railcast.sources.bronze import land_responses, read_bronze_json


def fake_transport(url, params, timeout_s):
    if "fail" in url:
        return 500, "boom"
    return 200, json.dumps([{"id": "x", "url": url, "hourly": params.get("hourly")}])


def test_landing_round_trip(spark, scratch):
    run = dt.datetime(2024, 6, 15, 23, 30, 0, 120000)
    payload = '[{"id": "a", "extra": null, "lineStatuses": [{"statusSeverity": 9, "new": {"k": 1}}]}]'
    responses = spark.createDataFrame(
        [("line_status", "t0", "tube", None, run, "transit_api", 200, payload),
         ("forecast", None, None, 7, run.replace(microsecond=0), "weather_api", 200, '{"hourly": {"time": []}}')],
        "feed string, network_code string, mode string, point_id bigint, run_time timestamp, source string, status int, payload string",
    )
    manifest = {r.feed: r for r in land_responses(responses, f"{scratch}/bronze", f"{scratch}/manifest").collect()}
    status = manifest["line_status"]
    assert status.object_key == "transit/line_status/network=t0/mode=tube/year=2024/month=06/day=15/hour=23/20240615_233000.json"
    assert status.ingested_at == "2024-06-15T23:30:00.120000+00:00" and status.record_count == 1
    assert manifest["forecast"].ingested_at == "2024-06-15T23:30:00+00:00" and manifest["forecast"].record_count is None
    with open(f"{scratch}/bronze/{status.object_key}") as f:
        envelope = json.loads(f.read())
    assert envelope["records"] == json.loads(payload)  # nulls and unknown fields survive
    read = read_bronze_json(spark, f"{scratch}/bronze", "transit", "ingested_at string, record_count bigint").collect()
    assert [(r.ingested_at, r.record_count) for r in read] == [("2024-06-15T23:30:00.120000+00:00", 1)]
    failing = responses.withColumn("status", F.lit(503))
    with pytest.raises(Exception):
        land_responses(failing, f"{scratch}/bronze2", f"{scratch}/manifest2")


def test_key_uses_the_utc_run_time(spark, scratch):
    responses = spark.createDataFrame(
        [("line_status", "t0", "tube", None, "2024-06-16T00:30:00+01:00", "transit_api", 200, "[]")],
        "feed string, network_code string, mode string, point_id bigint, run_text string, source string, status int, payload string",
    ).withColumn("run_time", F.col("run_text").cast("timestamp")).drop("run_text")
    row = land_responses(responses, f"{scratch}/bronze", f"{scratch}/manifest").first()
    assert "/year=2024/month=06/day=15/hour=23/20240615_233000.json" in row.object_key
    assert row.ingested_at == "2024-06-15T23:30:00+00:00" and row.record_count == 0
