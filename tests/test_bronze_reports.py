"""Bronze reports on made-up bodies: broken, multi-envelope, missing records, repeats."""

import datetime as dt

from pyspark.sql import functions as F

from railcast.functions.envelopes import envelope_array, is_json_object
from railcast.plans import bronze_reports as br

RUN = dt.datetime(2024, 6, 15, 8, 0)
KEY = "transit/line_status/network=t0/mode=tube/year=2024/month=06/day=15/hour=08/20240615_080000.json"
GOOD = '{"ingested_at": "2024-06-15T08:00:00+00:00", "source": "s", "data_type": "line_status", "record_count": 2, "records": [{"id": "a"}]}'


def _objects(spark, rows):
    data = [
        ("line_status", key, 1, "tube", 2024, 6, 15, 8, landed, body)
        for key, landed, body in rows
    ]
    return spark.createDataFrame(
        data, "feed string, object_key string, network_id bigint, target string, year int, month int, day int, hour int, landed_at timestamp, body string"
    )


def test_is_json_object(spark):
    texts = ['{"a": 1}', ' {"a": 1} \r', '{"a": 1},', '{"a":1}\n{"a":2}', "{'a': 1}", "[1]", '{"a": 1', "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(is_json_object(F.col("t"))).collect()]
    assert got == [True, True, False, False, False, False, False, False, False]
    body = '{"a":1}\nnot json\n{"b":2}'
    envs = spark.createDataFrame([(body,)], "b string").select(envelope_array(F.col("b")).alias("e")).first()["e"]
    assert [(e.envelope_no, e.envelope) for e in envs] == [(1, '{"a":1}'), (3, '{"b":2}')]


def test_quarantine_and_manifest(spark):
    later = RUN + dt.timedelta(hours=2)
    k2 = KEY.replace("080000", "080001")
    k3 = KEY.replace("080000", "080002")
    k4 = KEY.replace("080000", "080003")
    rows = [
        (KEY, RUN, GOOD[:40]),  # superseded by the later landing below
        (KEY, later, GOOD),
        (k2, RUN, GOOD + "\n" + GOOD),
        (k3, RUN, GOOD[:40]),
        (k4, RUN, '{"ingested_at": "yesterday", "records": {}}'),
    ]
    objects = _objects(spark, rows)
    problems = sorted((r.object_key[-11:], r.problem) for r in br.bronze_quarantine(objects).collect())
    assert problems == [
        ("080001.json", "multi_envelope"),
        ("080002.json", "broken_json"),
        ("080003.json", "bad_ingested_at"),
        ("080003.json", "no_records"),
    ]
    manifest = {r.object_key[-11:]: r for r in br.bronze_manifest(objects).collect()}
    assert manifest["080000.json"].delay_seconds == 7200
    assert manifest["080000.json"].record_count == 1
    assert manifest["080001.json"].envelopes == 2 and manifest["080001.json"].record_count == 2
    assert manifest["080002.json"].envelopes == 0 and manifest["080002.json"].record_count is None
    audit = {(r.object_key[-11:], r.envelope_no): (r.record_count, r.records_found) for r in br.record_count_audit(objects).collect()}
    assert audit[("080000.json", 1)] == (2, 1)
    dup = br.duplicate_landings(objects.unionByName(objects.limit(1))).collect()
    assert len(dup) == 1 and dup[0].copies == 3


def test_latest_landing_ties_go_to_greater_body(spark):
    objects = _objects(spark, [(KEY, RUN, "b"), (KEY, RUN, "a"), (KEY, RUN, "b")])
    row = br.latest_landing(objects).first()
    assert (row.body, row.copies, row.distinct_bodies) == ("b", 3, 2)


def test_envelope_edge_cases(spark):
    # Made-up bodies: CRLF line ends, a byte-order mark, blank lines and braces inside strings.
    bodies = [
        '{"a": 1}\r\n{"b": 2}\r\n',
        '﻿{"a": 1}',
        '\n\n  {"a": "}{"}  \n',
        '{"a": "line one\\nline two"}',
        '{"a": 1}\n\n{"b": [1, {"c": "]"}]}',
        '   ',
    ]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, b string")
    got = {r.i: [(e.envelope_no, e.envelope.strip()) for e in r.e] for r in df.select("i", envelope_array(F.col("b")).alias("e")).collect()}
    assert got[0] == [(1, '{"a": 1}'), (2, '{"b": 2}')]
    assert got[1] == []
    assert got[2] == [(1, '{"a": "}{"}')]
    assert got[3] == [(1, '{"a": "line one\\nline two"}')]
    assert got[4] == [(1, '{"a": 1}'), (3, '{"b": [1, {"c": "]"}]}')]
    assert got[5] == []


def test_feed_readiness_lists_missing_feeds(spark):
    def row(feed, target, hour):
        key = f"x/{feed}/{target}/hour={hour:02d}/20240615_{hour:02d}0000.json"
        return (feed, key, 1, target, 2024, 6, 15, hour, dt.datetime(2024, 6, 15, hour, 5), "{}")

    rows = [
        row("line_status", "tube", 8), row("disruptions", "tube", 8), row("forecast", "7", 8),
        row("line_status", "tube", 9), row("forecast", "7", 9),
        row("line_status", "tube", 10), row("disruptions", "tube", 10),
    ]
    objects = spark.createDataFrame(
        rows, "feed string, object_key string, network_id bigint, target string, year int, month int, day int, hour int, landed_at timestamp, body string"
    )
    points = spark.createDataFrame([(7, 1), (8999, None)], "point_id bigint, network_id bigint")
    got = {r.run_hour.hour: (r.ready, list(r.missing)) for r in br.feed_readiness(objects, points).collect()}
    assert got == {8: (True, []), 9: (False, ["disruptions"]), 10: (False, ["forecast"])}
