"""Table-writing jobs: upserts equal their batch counterparts; compaction keeps every row."""

from railcast import jobs
from railcast.plans import silver, status_marts
from railcast.schemas import SILVER_LINE_STATUS
from tests.helpers import rows_of


def _same(a, b):
    cols = a.columns
    assert rows_of(a.toPandas(), cols) == rows_of(b.select(*cols).toPandas(), cols)


def test_line_status_merge_equals_current(spark, data_root):
    base = f"{data_root}/sf0.001"
    current = status_marts.line_status_current(jobs.status_rows(spark, base), "9999-01-01 00:00:00")
    _same(jobs.line_status_merge(spark, base), current)


def test_weather_merge_equals_latest(spark, data_root):
    base = f"{data_root}/sf0.001"
    _same(jobs.weather_hourly_merge(spark, base), jobs.forecast_latest_per_hour(spark, base))


def test_compaction_keeps_rows(spark, data_root, scratch):
    base = f"{data_root}/odd"
    table = f"{scratch}/line_status"
    jobs.status_rows(spark, base).repartition(7).write.partitionBy("partition_date").parquet(table)
    stats = silver.compact_table(spark, table, SILVER_LINE_STATUS, 2, f"{scratch}/compacted").collect()
    assert stats and all(r.rows_before == r.rows_after and 1 <= r.files_after <= 2 for r in stats)
    before = silver.read_silver_line_status(spark, table)
    after = silver.read_silver_line_status(spark, f"{scratch}/compacted")
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0


def test_backfill_counts_match_daily_rows(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    counts = {(r.silver_table, r.partition_date): r.row_count for r in jobs.silver_backfill(spark, base).collect()}
    status = jobs.status_rows(spark, base).groupBy("partition_date").count().collect()
    for r in status:
        assert counts[("line_status", r.partition_date)] == r["count"]
    assert all(v >= 0 for v in counts.values())
