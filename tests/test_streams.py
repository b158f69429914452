"""Streaming jobs on a landing folder that a test fills in two steps (made-up status bodies)."""

import datetime as dt
import json

from railcast.streaming import jobs as sj
from railcast.streaming.landing import LANDING_SCHEMA


def _status_body(run, severity):
    return json.dumps({
        "ingested_at": f"{run:%Y-%m-%dT%H:%M:%S}+00:00",
        "records": [{"id": "l1", "lineStatuses": [{"id": 0, "statusSeverity": severity}]}],
    })


def _land(spark, landing, items):
    rows = []
    for run, landed, severity in items:
        key = f"transit/line_status/network=t0/mode=tube/year={run:%Y}/month={run:%m}/day={run:%d}/hour={run:%H}/{run:%Y%m%d_%H%M%S}.json"
        rows.append(("line_status", key, 1, None, "tube", run.year, run.month, run.day, run.hour, landed, _status_body(run, severity)))
    spark.createDataFrame(rows, LANDING_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def test_late_snapshot_revises_alerts(spark, scratch):
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    t = dt.datetime(2024, 6, 15, 8, 0)
    hour = dt.timedelta(hours=1)
    # First landings: good, then disrupted two hours later.
    _land(spark, landing, [(t, t, 10), (t + 2 * hour, t + 2 * hour, 5)])
    sj.disruption_alerts(spark, landing, state)
    first = sorted((r.alert_at, r.alert) for r in sj.disruption_alerts_result(spark, state).collect())
    assert first == [(t + 2 * hour, "started")]
    # After a restart, a late snapshot lands between them (disrupted), and one after (good).
    _land(spark, landing, [(t + hour, t + 5 * hour, 6), (t + 3 * hour, t + 3 * hour, 10)])
    sj.disruption_alerts(spark, landing, state)
    got = sorted((r.alert_at, r.alert, r.severity) for r in sj.disruption_alerts_result(spark, state).collect())
    assert got == [(t + hour, "started", 6), (t + 3 * hour, "cleared", None)]
    # Nothing new: running again changes nothing.
    sj.disruption_alerts(spark, landing, state)
    again = sorted((r.alert_at, r.alert, r.severity) for r in sj.disruption_alerts_result(spark, state).collect())
    assert again == got


def test_relanded_key_replaces_its_counts(spark, scratch):
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    t = dt.datetime(2024, 6, 15, 8, 0)
    _land(spark, landing, [(t, t, 5)])
    sj.status_window_counts(spark, landing, state)
    # The same key lands again later with a good status: its earlier contribution goes away.
    _land(spark, landing, [(t, t + dt.timedelta(minutes=30), 10)])
    sj.status_window_counts(spark, landing, state)
    rows = sj.status_window_counts_result(spark, state).collect()
    assert [(r.window_start, r.status_rows, r.disrupted_rows) for r in rows] == [(t, 1, 0)]


def _forecast_body(run, temps):
    times = [f"{run.replace(hour=0) + dt.timedelta(hours=h):%Y-%m-%dT%H:%M}" for h in range(len(temps))]
    hourly = {"time": times, "temperature_2m": temps, "precipitation": [0.0] * len(temps),
              "wind_speed_10m": [1.0] * len(temps), "visibility": [9000.0] * len(temps),
              "weather_code": [0] * len(temps), "cloud_cover": [10] * len(temps)}
    return json.dumps({"ingested_at": f"{run:%Y-%m-%dT%H:%M:%S}+00:00", "records": {"hourly": hourly}})


def test_relanded_forecast_replaces_served_values(spark, scratch):
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    run = dt.datetime(2024, 6, 15, 8, 0)
    key = f"weather/forecast/point=7/year=2024/month=06/day=15/hour=08/{run:%Y%m%d_%H%M%S}.json"

    def land(landed, temps):
        body = _forecast_body(run, temps) if temps else "{"
        row = ("forecast", key, 1, 7, None, 2024, 6, 15, 8, landed, body)
        spark.createDataFrame([row], LANDING_SCHEMA).write.mode("append").parquet(landing)

    land(run, [20.0, 21.0])
    sj.weather_latest(spark, landing, state, as_of="2030-01-01T00:00:00")
    # Re-landed with a fresh, colder payload: same envelope time, the later landing wins.
    land(run + dt.timedelta(minutes=20), [5.0, 6.0])
    sj.weather_latest(spark, landing, state, as_of="2030-01-01T00:00:00")
    got = sorted((r.observation_time.hour, r.temperature_c) for r in sj.weather_latest_result(spark, state).collect())
    assert got == [(0, 5.0), (1, 6.0)]
    # Re-landed broken: the date has no rows any more.
    land(run + dt.timedelta(minutes=40), None)
    sj.weather_latest(spark, landing, state, as_of="2030-01-01T00:00:00")
    assert sj.weather_latest_result(spark, state).count() == 0
