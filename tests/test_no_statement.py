"""Jobs with no exact statement: checked against brute force, tolerance or held-out accuracy."""

import re
import unicodedata
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from railcast import jobs
from railcast.plans import bronze_reports as br
from railcast.plans import models
from railcast.plans import weather_marts as wm


def _rank_ok(values, reported, q):
    """``reported`` equals a value whose 1-based rank lies within 0.01 n of q n."""
    ordered = sorted(values)
    n = len(ordered)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == reported]
    return any(abs(r - q * n) <= 0.01 * n + 1e-9 for r in ranks)


def test_approx_distinct_lines_within_five_percent(spark, data_root):
    base = f"{data_root}/sf0.01"
    est = {r.partition_date: r.lines_estimate for r in jobs.approx_distinct_lines_daily(spark, base).collect()}
    counted = jobs.status_rows(spark, base).groupBy("partition_date").agg(F.count_distinct("line_id"))
    exact = {r[0]: r[1] for r in counted.collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_latency_quantiles_rank_error(spark, data_root):
    base = f"{data_root}/odd"
    manifest = br.bronze_manifest(jobs.feeds(spark, base)).select("feed", "delay_seconds").toPandas()
    for row in jobs.approx_latency_quantiles(spark, base).collect():
        values = manifest.loc[manifest.feed == row.feed, "delay_seconds"].dropna().astype(float).tolist()
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _rank_ok(values, got, q), (row.feed, q, got)


def test_precip_quantiles_rank_error(spark, data_root):
    base = f"{data_root}/sf0.01"
    latest = wm.forecast_latest_per_hour(jobs.weather_rows(spark, base)).select("point_id", "precipitation_mm").toPandas()
    for row in jobs.approx_precip_quantiles(spark, base).collect():
        values = latest.loc[latest.point_id == row.point_id, "precipitation_mm"].dropna().tolist()
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _rank_ok(values, got, q), (row.point_id, q, got)


def test_reason_terms_brute_force(spark, data_root):
    base = f"{data_root}/odd"
    reasons = [r.reason for r in jobs.status_rows(spark, base).select("reason").collect()]
    rows, occ = Counter(), Counter()
    for text in reasons:
        if text is None or not re.search(r"\S", text):
            continue
        folded = unicodedata.normalize("NFKC", text).casefold()
        terms = re.findall(r"[^\W_]+", folded)
        occ.update(terms)
        rows.update(set(terms))
    got = {r.term: (r.rows, r.occurrences) for r in jobs.reason_terms(spark, base).collect()}
    assert got == {t: (rows[t], occ[t]) for t in rows}


def test_classifier_held_out_accuracy(spark, data_root):
    base = f"{data_root}/sf0.01"
    scored = jobs.disruption_classifier(spark, base).toPandas()
    assert len(scored) > 0 and scored.score.between(0, 1).all()
    pos, neg = scored[scored.label], scored[~scored.label]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos.score for n in neg.score)
    auc = wins / (len(pos) * len(neg))
    assert auc >= 0.55, auc
    hours = jobs.status_rows(spark, base).where("ingested_at is not null").select("ingested_at").toPandas()
    assert scored.hour.min() > pd.Timestamp(hours.ingested_at.min())


def test_training_examples_are_spread_as_they_grow(spark):
    for rows in (400, 4000):
        one_task = spark.range(rows, numPartitions=1)
        spread = models.in_even_tasks(one_task, ["id"], at_most=100)
        sizes = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == rows and max(sizes) < 200
    assert models.in_even_tasks(one_task, ["id"], at_most=4000) is one_task


def test_regimes_read_the_days_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for rows in batches:
            read.add(len(rows))
            yield rows

    days = spark.range(40).selectExpr("id AS point_id", "DATE'2024-03-01' AS local_date", *(f"CAST(id % {n} AS DOUBLE) AS {c}" for n, c in enumerate(models.REGIME_FEATURES, 5)))
    assert models.weather_regimes(days.mapInPandas(counted, days.schema)).count() == 40
    assert read.value == 40


def test_regimes_cover_every_point_day(spark, data_root):
    base = f"{data_root}/sf0.01"
    regimes = jobs.weather_regime_clusters(spark, base).toPandas()
    daily = wm.weather_daily_summary(jobs.latest_weather(spark, base)).select("point_id", "local_date").toPandas()
    assert len(regimes) == len(daily)
    assert set(regimes.regime) <= {"wet", "windy", "dry", "mixed"}
    wet = regimes[regimes.regime == "wet"].total_precipitation_mm.mean()
    dry = regimes[regimes.regime == "dry"].total_precipitation_mm.mean()
    assert wet > dry


def test_silver_rule_counts_add_up(spark, data_root):
    base = f"{data_root}/odd"
    counts = {(r.feed, r.partition_date, r.rule): r.rows for r in jobs.silver_rule_counts(spark, base).collect()}
    status = {r.partition_date: r["count"] for r in jobs.status_rows(spark, base).groupBy("partition_date").count().collect()}
    weather = {r.partition_date: r["count"] for r in jobs.weather_rows(spark, base).groupBy("partition_date").count().collect()}
    for d, n in status.items():
        assert counts[("line_status", d, "kept")] == n
        assert counts[("line_status", d, "entries")] == n + counts[("line_status", d, "null_line_id")] + counts[("line_status", d, "null_severity")]
    for d, n in weather.items():
        assert counts[("forecast", d, "kept")] == n
        total = counts[("forecast", d, "positions")]
        assert total == n + counts[("forecast", d, "unparseable_time")] + counts[("forecast", d, "after_as_of")]
