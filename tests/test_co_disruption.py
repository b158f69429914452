"""Lines disrupted in the same hours, against a comparison of all pairs."""

import random
from datetime import datetime, timedelta, timezone
from itertools import combinations

import pytest

from railcast import jobs
from railcast.plans.co_disruption import co_disruption_components

SCHEMA = "network_id bigint, line_id string, ingested_at timestamp, is_disrupted boolean"


def all_pairs(rows, m):
    hours = {}
    for network, line, at, disrupted in rows:
        if disrupted and at is not None:
            hours.setdefault((network, line), set()).add(int(at.timestamp()) // 3600)
    group = {line: line for line in hours}
    for a, b in combinations(hours, 2):
        if a[0] == b[0] and len(hours[a] & hours[b]) >= m:
            old, new = group[a], group[b]
            group = {line: new if g == old else g for line, g in group.items()}
    members = {}
    for line, g in group.items():
        members.setdefault(g, []).append(line)
    return {(n, line, min(x[1] for x in own), len(own)) for own in members.values() if len(own) > 1 for n, line in own}


@pytest.mark.parametrize("block", [2048, 5])
def test_equal_to_all_pairs(spark, block):
    r, start = random.Random(3), datetime(2024, 3, 1, tzinfo=timezone.utc)
    rows = [
        (network, line, start + timedelta(minutes=r.randrange(60 * 60)), r.random() < 0.9)
        for network in (1, 2, None) for line in ["", "é", "Z", *(f"line{i}" for i in range(25))] for _ in range(r.randrange(3, 14))
    ]
    rows += [*rows[:5], (1, "never", None, True), (1, "fine", start, False)]
    # A chain: each line shares hours with its neighbours only.
    rows += [(3, f"c{i:02}", start + timedelta(hours=2 * i + k), True) for i in range(30) for k in range(5)]
    found = co_disruption_components(spark.createDataFrame(rows, SCHEMA), 3, block).collect()
    assert len(found) == len(set(found)) and {tuple(x) for x in found} == all_pairs(rows, 3)
    assert (3, "c29", "c00", 30) in set(map(tuple, found))


def test_no_rows(spark):
    assert co_disruption_components(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_landed_tables(spark, data_root, size):
    base = f"{data_root}/{size}"
    rows = jobs.status_rows(spark, base).select("network_id", "line_id", "ingested_at", "is_disrupted").collect()
    assert {tuple(x) for x in jobs.co_disruption_components(spark, base).collect()} == all_pairs(rows, 3)
