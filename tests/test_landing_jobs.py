"""Fetching, landing and reading files; the weather archive; dates to run again. All answers here are made up."""

import collections
import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from railcast.plans import archive, reruns, silver
from railcast.sources import objects as obj
from tests.helpers import forecast_object, status_object

RUN = dt.datetime(2024, 3, 1, 10, 0)


def status_body(*severities, at="2024-03-01T10:00:00+00:00", **options):
    lines = [{"id": f"l{i}", "name": "L", "modeName": "tube", "lineStatuses": [{"id": 0, "statusSeverity": s}]} for i, s in enumerate(severities)]
    return json.dumps({"ingested_at": at, "source": "s", "records": lines}, **options)


def requests_for(spark, names):
    rows = [("line_status", f"transit/{n}/20240301_100000.json", f"/{n}", {}, None, "s", RUN) for n in names]
    return spark.createDataFrame(rows, "feed string, object_key string, url string, params map<string,string>, timeout_s int, source string, run_time timestamp")


def test_dates_to_run_again(spark):
    day = lambda d, h=10: dt.datetime(2024, 3, d, h)
    objects = status_object(spark, [
        (day(1), day(1), status_body(9, 9)), (day(1), day(2, 2), status_body(9, 5)),  # landed again, too late, with one row changed
        (day(2), day(2), status_body(9)), (day(2), day(4), status_body(9)),  # landed late without a change
        (day(3), day(5), status_body(1, 1)), (day(4), day(5, 1), status_body(2)),
    ])
    found = {r.partition_date[-1]: tuple(r)[2:] for r in reruns.stale_dates(objects, silver.resolved_status_rows, "line_status").collect()}
    assert found == {"1": (1, 2, 2, 1, 1, True), "2": (1, 1, 1, 0, 0, False), "3": (1, 0, 2, 2, 0, True), "4": (0, 1, 1, 0, 0, False)}


def test_rerun_counts_equal_two_full_builds(spark, data_root):
    objects = obj.read_objects(spark, f"{data_root}/odd", "forecast")
    cutoff = F.make_date("year", "month", "day").cast("timestamp") + F.expr("INTERVAL 25 HOURS")
    counted = lambda rows: collections.Counter(tuple(map(str, r)) for r in rows.collect())
    full = counted(silver.weather_rows(objects, "9999-01-01"))
    stored = counted(silver.weather_rows(objects.where(F.col("landed_at") <= cutoff), "9999-01-01"))
    of = lambda rows, date: sum(n for row, n in rows.items() if row[-1] == date)
    report = reruns.silver_rerun_dates(obj.read_objects(spark, f"{data_root}/odd", "line_status"), objects).where("silver_table = 'weather_hourly'").collect()
    assert report
    for r in report:
        expected = (of(stored, r.partition_date), of(full, r.partition_date), of(full - stored, r.partition_date), of(stored - full, r.partition_date))
        assert (r.stored_rows, r.full_rows, r.missing_rows, r.outdated_rows) == expected
