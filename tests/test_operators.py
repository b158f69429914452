"""Operators against brute-force versions on small made-up rows, odd rows included."""

import datetime as dt
import random

from pyspark.sql import functions as F

from railcast.operators.asof import asof_lookup
from railcast.operators.runs import number_consecutive, number_runs


def test_asof_lookup_matches_brute_force(spark):
    rng = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    left = [(k, base + dt.timedelta(minutes=rng.randrange(0, 300)), i) for i, k in enumerate(rng.choice("abc") for _ in range(60))]
    left.append(("a", None, 999))
    left.append((None, base, 1000))
    right_times = {}
    for k in "abcd":
        for m in rng.sample(range(0, 300), 12):
            right_times[(k, base + dt.timedelta(minutes=m))] = m
    right = [(k, t, m) for (k, t), m in right_times.items()]
    ldf = spark.createDataFrame(left, "k string, t timestamp, id int")
    rdf = spark.createDataFrame(right, "k string, rt timestamp, v int").withColumn("val", F.struct("v"))
    for strict in (False, True):
        got = {r.id: (r.val.v if r.val else None) for r in asof_lookup(ldf, rdf, ["k"], "t", "rt", "val", strict=strict).collect()}
        for k, t, i in left:
            cands = [(rt, m) for (kk, rt), m in right_times.items() if kk == k and t is not None and (rt < t if strict else rt <= t)]
            want = max(cands)[1] if cands else None
            assert got[i] == want, (k, t, i, strict)


def test_number_runs_and_consecutive(spark):
    rows = [("x", 1, 5), ("x", 2, 5), ("x", 3, None), ("x", 4, None), ("x", 5, 5), ("y", 1, 1), ("y", 3, 1)]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    runs = {(r.k, r.t): r.run_id for r in number_runs(df, ["k"], F.col("t"), F.col("v")).collect()}
    assert [runs[("x", t)] for t in range(1, 6)] == [1, 1, 2, 2, 3]
    assert runs[("y", 1)] == runs[("y", 3)]
    cons = {(r.k, r.t): r.run_id for r in number_consecutive(df, ["k"], F.col("t")).collect()}
    assert cons[("y", 1)] != cons[("y", 3)]
    assert len({cons[("x", t)] for t in range(1, 6)}) == 1
