"""Property: nesting random status entries into envelopes and flattening them returns them.

The records are generated (made up) for the test; severity appears as a JSON integer, as
integer text, as a fraction or missing, and line ids may be null, blank or padded.
"""

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from railcast.plans import silver
from tests.helpers import forecast_object, status_object

RUN = dt.datetime(2024, 6, 15, 8, 0)

severity = st.one_of(
    st.integers(min_value=-5, max_value=30),
    st.integers(min_value=0, max_value=20).map(str),
    st.just(9.5),
    st.none(),
)
entry = st.fixed_dictionaries({"id": st.integers(0, 3), "statusSeverity": severity, "reason": st.one_of(st.none(), st.text(max_size=8))})
record = st.fixed_dictionaries(
    {
        "id": st.one_of(st.none(), st.sampled_from(["a", "b", " c ", "", "D"])),
        "name": st.text(max_size=5),
        "lineStatuses": st.lists(entry, max_size=3),
    }
)


def expected_rows(records):
    out = []
    for r in records:
        for s in r["lineStatuses"]:
            sev = s["statusSeverity"]
            value = None
            if isinstance(sev, bool):
                value = None
            elif isinstance(sev, int):
                value = sev
            elif isinstance(sev, str) and sev.strip().lstrip("+-").isdigit():
                value = int(sev.strip())
            if r["id"] is None or value is None:
                continue
            out.append((r["id"], s["id"], value, s["reason"], value < 10))
    return sorted(out, key=repr)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(record, max_size=5), min_size=1, max_size=6))
def test_nest_then_flatten(spark, snapshots):
    rows = []
    for i, records in enumerate(snapshots):
        run = RUN + dt.timedelta(hours=i)
        envelope = {"ingested_at": f"{run:%Y-%m-%dT%H:%M:%S}+00:00", "records": records}
        rows.append((run, run + dt.timedelta(minutes=1), json.dumps(envelope)))
    got = silver.line_status_rows(status_object(spark, rows)).collect()
    want = expected_rows([r for records in snapshots for r in records])
    assert sorted(((g.line_id, g.status_id, g.severity, g.reason, g.is_disrupted) for g in got), key=repr) == want


FIELDS = ("temperature_2m", "precipitation", "wind_speed_10m", "visibility", "weather_code", "cloud_cover")
value = st.one_of(st.none(), st.integers(0, 12).map(float))
times = st.lists(st.one_of(st.integers(0, 47).map(lambda h: f"{(RUN.replace(hour=0) + dt.timedelta(hours=h)):%Y-%m-%dT%H:%M}"), st.just("bad")), max_size=6)


@st.composite
def hourly(draw):
    out = {"time": draw(times)}
    for f in FIELDS:
        arr = draw(st.one_of(st.none(), st.lists(value, max_size=6)))
        if arr is not None and f in ("weather_code", "cloud_cover"):
            arr = [None if v is None else int(v) for v in arr]
        out[f] = arr
    return out


@settings(max_examples=5, deadline=None)
@given(st.lists(hourly(), min_size=1, max_size=6))
def test_zip_then_flatten(spark, envelopes):
    rows = []
    want = []
    for i, h in enumerate(envelopes):
        run = RUN + dt.timedelta(hours=i)
        body = {"ingested_at": f"{run:%Y-%m-%dT%H:%M:%S}+00:00", "records": {"hourly": h}}
        rows.append((run, run, json.dumps(body)))
        if any(h[f] is None for f in FIELDS):
            continue
        n = max([len(h["time"])] + [len(h[f]) for f in FIELDS])
        for pos in range(n):
            t = h["time"][pos] if pos < len(h["time"]) else None
            if t is None or t == "bad":
                continue
            want.append(tuple([t] + [h[f][pos] if pos < len(h[f]) else None for f in ("precipitation", "cloud_cover")]))
    got = silver.weather_rows(forecast_object(spark, rows), "2030-01-01T00:00:00").collect()
    have = [(f"{g.observation_time:%Y-%m-%dT%H:%M}", g.precipitation_mm, g.cloud_cover_pct) for g in got]
    assert sorted(have, key=repr) == sorted(want, key=repr)


@settings(max_examples=3, deadline=None)
@given(st.lists(st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2100, 1, 1)), min_size=1, max_size=20))
def test_utc_iso_text_round_trip(spark, stamps):
    from pyspark.sql import functions as F

    from railcast.functions.timeparse import parse_instant, utc_iso_string

    df = spark.createDataFrame([(s,) for s in stamps], "t timestamp")
    rows = df.select("t", utc_iso_string(F.col("t")).alias("s")).select("t", "s", parse_instant(F.col("s")).alias("back")).collect()
    for r in rows:
        assert r.back == r.t
        assert r.s.endswith("+00:00")
        assert ("." in r.s) == (r.t.microsecond != 0)
