"""Runnable jobs over a folder of landed tables: each takes ``(spark, base_dir)``.

``base_dir`` holds one Parquet table per name (``status_objects.parquet`` and so on). Every job
reads whole tables; jobs that write tables put them in a fresh folder under the session's
shared checkpoint directory and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.plans import bronze_reports as br
from railcast.plans import co_disruption, notices, silver, status_marts as sm, status_weather as sw, weather_marts as wm
from railcast.schemas import SILVER_LINE_STATUS, SILVER_WEATHER_HOURLY
from railcast.session import new_run_dir, shared_root
from railcast.sources import objects as obj
from railcast.sources.parquet_store import read_partitioned, write_date_partitions


# --- shared inputs ---------------------------------------------------------------------------


def feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three landed-object tables as one, with feed and target columns."""
    return obj.all_feeds(spark, base_dir)


def status_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver line-status rows for every date present."""
    return silver.line_status_rows(obj.read_objects(spark, base_dir, "line_status"))


def weather_rows(spark: SparkSession, base_dir: str, as_of=None, **kwargs) -> DataFrame:
    """Silver weather rows for every date present, one cutoff for the run."""
    return silver.weather_rows(obj.read_objects(spark, base_dir, "forecast"), silver.resolve_as_of(as_of), **kwargs)


def weather_utc_rows(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Silver weather rows of every date with the true UTC instant of each forecast hour."""
    points = obj.read_table(spark, base_dir, "forecast_points")
    return weather_rows(spark, base_dir, as_of, points=points)


def latest_weather(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """The newest forecast per point and hour."""
    return wm.forecast_latest_per_hour(weather_rows(spark, base_dir, as_of))


def lines(spark, base_dir):
    """The line catalog."""
    return obj.read_table(spark, base_dir, "transit_lines")


def points(spark, base_dir):
    """The forecast points."""
    return obj.read_table(spark, base_dir, "forecast_points")


def codes(spark, base_dir):
    """The WMO weather codes."""
    return obj.read_table(spark, base_dir, "weather_codes")


# --- Silver ------------------------------------------------------------------------------------


def silver_line_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the daily line-status job for every date present (one partition per date) and
    return the written Silver table."""
    out = new_run_dir(spark, "silver-line-status")
    write_date_partitions(status_rows(spark, base_dir), out)
    return silver.read_silver_line_status(spark, out)


def silver_line_status_day(spark: SparkSession, base_dir: str, date: str = "2024-03-31") -> DataFrame:
    """Run the daily line-status job for one date and return its partition."""
    out = new_run_dir(spark, "silver-line-status-day")
    silver.run_silver_line_status(spark, f"{base_dir}/status_objects.parquet", date, out)
    return silver.read_silver_line_status(spark, out)


def silver_weather_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the daily weather job for every date present (one partition per date, as_of = now) and return the written Silver table."""
    out = new_run_dir(spark, "silver-weather-hourly")
    write_date_partitions(weather_rows(spark, base_dir), out)
    return silver.read_silver_weather(spark, out)


def weather_hourly_humidity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver weather rows that also carry the relative humidity the feed fetches."""
    return weather_rows(spark, base_dir, with_humidity=True)


def weather_hourly_utc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver weather rows with the forecast hour as a true UTC instant (each point's own zone), written partitioned by date."""
    rows = weather_utc_rows(spark, base_dir)
    out = new_run_dir(spark, "weather-hourly-utc")
    write_date_partitions(rows, out)
    schema = rows.schema
    return read_partitioned(spark, out, schema).select(*rows.columns)


def forecast_latest_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """One weather row per point and hour from the newest forecast, the base for joins."""
    return latest_weather(spark, base_dir)


def silver_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild both Silver tables over the whole span of landed dates in one run."""
    status_path = obj.table_path(base_dir, obj.FEED_TABLES["line_status"])
    forecast_path = obj.table_path(base_dir, obj.FEED_TABLES["forecast"])
    spans = [silver.date_span(spark.read.parquet(p)) for p in (status_path, forecast_path)]
    spans = [s for s in spans if s]
    first, last = min(s[0] for s in spans), max(s[1] for s in spans)
    return silver.run_silver_backfill(
        spark, status_path, forecast_path, first, last, new_run_dir(spark, "silver-backfill")
    )


def silver_rerun_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dates of both Silver tables that late landings have changed since the date's last hourly run."""
    from railcast.plans import reruns

    return reruns.silver_rerun_dates(obj.read_objects(spark, base_dir, "line_status"), obj.read_objects(spark, base_dir, "forecast"))


# --- Bronze reports ------------------------------------------------------------------------


def latest_landing(spark, base_dir):
    """Per feed and key, the landing a reader must use, how often the key landed and how many different bodies it had."""
    return br.latest_landing(feeds(spark, base_dir))


def bronze_manifest(spark, base_dir):
    """Every landed object once, with feed, target, run time, partition hour, lateness, envelope and record counts."""
    return br.bronze_manifest(feeds(spark, base_dir))


def bronze_quarantine(spark, base_dir):
    """Write problem objects to a quarantine table and return it."""
    problems = br.bronze_quarantine(feeds(spark, base_dir))
    out = new_run_dir(spark, "bronze-quarantine")
    problems.write.mode("overwrite").partitionBy("feed").parquet(out)
    return spark.read.schema(problems.schema).parquet(out).select(*problems.columns)


def duplicate_landings(spark, base_dir):
    """Keys landed more than once, separating exact repeats from re-fetched payloads."""
    return br.duplicate_landings(feeds(spark, base_dir))


def late_landings(spark, base_dir):
    """Every landing that arrived more than an hour after its run; incremental jobs must still take these in."""
    return br.late_landings(feeds(spark, base_dir))


def landing_latency(spark, base_dir):
    """Per feed and run day: objects, landing delay range and mean, and how many landed late."""
    return br.landing_latency(br.landing_delays(feeds(spark, base_dir)))


def approx_latency_quantiles(spark, base_dir):
    """Approximate median, 90th and 99th percentile of landing delay per feed."""
    return br.approx_latency_quantiles(br.landing_delays(feeds(spark, base_dir)))


def feed_coverage_daily(spark, base_dir):
    """Per feed, network and day: hours and objects that landed and objects that cannot be read."""
    return br.feed_coverage_daily(feeds(spark, base_dir))


def feed_volume_anomalies(spark, base_dir):
    """Days on which a network's feed landed unusually few or many objects (|z| above 3)."""
    return br.feed_volume_anomalies(br.feed_coverage_daily(feeds(spark, base_dir)))


def record_count_audit(spark, base_dir):
    """Transit envelopes whose stated record_count is missing, not an integer, or wrong."""
    return br.record_count_audit(feeds(spark, base_dir))


def schema_drift_report(spark, base_dir):
    """Envelope fields added or missing against the expected envelope, per feed and day."""
    return br.schema_drift_report(feeds(spark, base_dir))


def bad_value_report(spark, base_dir):
    """Counts of bad or suspicious values inside parsed envelopes, per feed and kind of problem."""
    return br.bad_value_report(feeds(spark, base_dir))


def feed_readiness(spark, base_dir):
    """For every network and UTC run hour, whether all three feeds landed and which are missing."""
    return br.feed_readiness(feeds(spark, base_dir), points(spark, base_dir))


def forecast_point_coverage(spark, base_dir):
    """Per forecast point and day: objects landed, distinct requesters and objects giving no Silver row."""
    forecast = obj.read_objects(spark, base_dir, "forecast")
    usable = silver.weather_rows(forecast, silver.resolve_as_of("9999-12-31T00:00:00"), keep=("object_key",))
    return br.forecast_point_coverage(forecast, usable.select("object_key").distinct())


# --- line status marts -------------------------------------------------------------------------


def disruption_rate_by_line_day(spark, base_dir):
    """Daily share of each line's snapshots that showed any disruption."""
    return sm.disruption_rate_by_line_day(status_rows(spark, base_dir))


def top_disrupted_lines(spark, base_dir):
    """The five lines of each network with the most disrupted snapshots."""
    return sm.top_disrupted_lines(status_rows(spark, base_dir), k=5)


def severity_histogram(spark, base_dir):
    """How often each severity code is reported per mode, and by how many lines."""
    return sm.severity_histogram(status_rows(spark, base_dir))


def status_severity_pivot(spark, base_dir):
    """Per line and day, status rows counted in fixed severity buckets laid out as columns."""
    return sm.status_severity_pivot(status_rows(spark, base_dir))


def network_status_rollup(spark, base_dir):
    """Status and disruption row counts per network and mode, per network and overall."""
    return sm.network_status_rollup(status_rows(spark, base_dir))


def mode_hourly_disruption_counts(spark, base_dir):
    """Per mode and UTC hour, lines reporting and lines disrupted."""
    return sm.mode_hourly_disruption_counts(status_rows(spark, base_dir))


def line_status_current(spark, base_dir):
    """Status of every line as of now."""
    return sm.line_status_current(status_rows(spark, base_dir), silver.resolve_as_of(None))


def status_change_events(spark, base_dir):
    """Every moment a line's headline severity changed between consecutive snapshots."""
    return sm.status_change_events(status_rows(spark, base_dir))


def line_status_intervals(spark, base_dir):
    """Runs of identical consecutive snapshots per line, as intervals with first and last time seen."""
    return sm.line_status_intervals(status_rows(spark, base_dir))


def disruption_episodes(spark, base_dir):
    """Runs of a line's consecutive disrupted snapshots, with start, end, length and worst severity."""
    return sm.disruption_episodes(status_rows(spark, base_dir))


def longest_disruptions(spark, base_dir):
    """The twenty longest disruption episodes across all lines."""
    return sm.longest_disruptions(sm.disruption_episodes(status_rows(spark, base_dir)), k=20)


def line_availability_daily(spark, base_dir):
    """Share of each line's in-service snapshots per day that showed good service on every status."""
    return sm.line_availability_daily(status_rows(spark, base_dir))


def line_reliability_rank(spark, base_dir):
    """Lines of each network ranked by their overall share of good-service snapshots."""
    rows = status_rows(spark, base_dir)
    return sm.line_reliability_rank(rows, sm.line_availability_daily(rows))


def line_name_history(spark, base_dir):
    """Dated history of the names each line was reported under, one version per unbroken run."""
    return sm.line_name_history(status_rows(spark, base_dir))


def line_hourly_grid(spark, base_dir):
    """A complete line-by-hour grid carrying each line's latest snapshot forward."""
    return sm.line_hourly_grid(status_rows(spark, base_dir))


def reason_normalize(spark, base_dir):
    """Distinct disruption reasons after white-space and Unicode clean-up, with counts and times seen."""
    return sm.reason_normalize(status_rows(spark, base_dir))


def reason_terms(spark, base_dir):
    """Word counts over disruption reasons (Unicode-folded), by rows holding each term and occurrences."""
    return sm.reason_terms(status_rows(spark, base_dir))


def line_catalog_reconcile(spark, base_dir):
    """Lines reported but missing from the catalog, and catalogued lines that never report."""
    return sm.line_catalog_reconcile(status_rows(spark, base_dir), lines(spark, base_dir))


def line_point_audit(spark, base_dir):
    """Catalogued lines whose forecast point is missing, unknown or owned by another network."""
    return sm.line_point_audit(lines(spark, base_dir), points(spark, base_dir))


def approx_distinct_lines_daily(spark, base_dir):
    """Approximate number of distinct lines reporting each day (HyperLogLog++)."""
    return sm.approx_distinct_lines_daily(status_rows(spark, base_dir))


def network_daily_mart(spark, base_dir):
    """Build the daily network mart, write it partitioned by date, and return it."""
    mart = sm.network_daily_mart(status_rows(spark, base_dir), latest_weather(spark, base_dir), points(spark, base_dir))
    out = new_run_dir(spark, "network-daily-mart")
    write_date_partitions(mart, out)
    return read_partitioned(spark, out, mart.schema).select(*mart.columns)


# --- weather marts -------------------------------------------------------------------------------


def weather_code_mix(spark, base_dir):
    """Mix of weather categories per point from the newest forecast of each hour."""
    return wm.weather_code_mix(latest_weather(spark, base_dir), codes(spark, base_dir))


def weather_daily_summary(spark, base_dir):
    """Daily weather per point from the newest forecast of every hour."""
    return wm.weather_daily_summary(latest_weather(spark, base_dir))


def rolling_precip_24h(spark, base_dir):
    """Rain over the 24 hours ending at each hour, per point."""
    return wm.rolling_precip_24h(latest_weather(spark, base_dir))


def heavy_rain_spells(spark, base_dir):
    """Each point's spells of consecutive heavy-rain hours, with length and rain total."""
    return wm.heavy_rain_spells(latest_weather(spark, base_dir))


def forecast_revisions(spark, base_dir):
    """How the forecast for each point and hour changed across the snapshots that predicted it."""
    return wm.forecast_revisions(weather_rows(spark, base_dir))


def approx_precip_quantiles(spark, base_dir):
    """Approximate median, 90th and 99th percentile of hourly precipitation per point."""
    return wm.approx_precip_quantiles(latest_weather(spark, base_dir))


def forecast_error_by_lead(spark, base_dir):
    """Forecast error against the newest forecast of the same hour, by hours of lead."""
    as_of = silver.resolve_as_of(None)
    return wm.forecast_error_by_lead(weather_utc_rows(spark, base_dir, as_of), latest_weather(spark, base_dir, as_of))


# --- status with weather -----------------------------------------------------------------------


def status_with_weather(spark, base_dir):
    """Every Silver status row with the newest forecast of its line's point for the same UTC hour."""
    return sw.status_with_weather(
        status_rows(spark, base_dir), latest_weather(spark, base_dir), lines(spark, base_dir), points(spark, base_dir)
    )


def disruption_rate_by_weather(spark, base_dir):
    """Disruption rate of line snapshots by weather category and heavy rain."""
    return sw.disruption_rate_by_weather(status_with_weather(spark, base_dir), codes(spark, base_dir))


def rain_disruption_lift(spark, base_dir):
    """Per network, how much more often lines are disrupted in heavy-rain hours than in others."""
    return sw.rain_disruption_lift(status_with_weather(spark, base_dir))


def status_weather_correlation(spark, base_dir):
    """Per network, the correlation between rainfall at a line's point and its disruption."""
    return sw.status_weather_correlation(status_with_weather(spark, base_dir))


def peak_hour_disruption_rate(spark, base_dir):
    """Disruption rates inside and outside local peak hours, per network and mode."""
    return sw.peak_hour_disruption_rate(status_rows(spark, base_dir), lines(spark, base_dir), points(spark, base_dir))


def status_weather_asof(spark, base_dir):
    """Each status row with the forecast for its hour known at that moment, and how old it was."""
    return sw.status_weather_asof(status_rows(spark, base_dir), weather_utc_rows(spark, base_dir), lines(spark, base_dir))


# --- disruption notices ------------------------------------------------------------------------


def disruption_records(spark, base_dir):
    """The landed disruption notices flattened to one row per notice per snapshot."""
    return notices.disruption_records(obj.read_objects(spark, base_dir, "disruptions"))


def disruption_active_intervals(spark, base_dir):
    """How long each distinct disruption notice stayed published, per network."""
    return notices.disruption_active_intervals(disruption_records(spark, base_dir))


# --- sources ---------------------------------------------------------------------------------


def historical_backfill(spark, base_dir, chunk_days: int = 7):
    """Archive requests for every forecast point over the span of landed forecast dates."""
    from railcast.sources.http import archive_requests

    span = silver.date_span(obj.read_objects(spark, base_dir, "forecast"))
    return archive_requests(points(spark, base_dir), span[0], span[1], chunk_days)


# --- table maintenance -------------------------------------------------------------------------


def _dates_present(objects: DataFrame) -> list[str]:
    rows = obj.with_partition_date(objects.select("year", "month", "day")).select("partition_date").distinct()
    return sorted(r[0] for r in rows.collect())


def _merge_order(dates: list[str]) -> list[str]:
    """Newest first, then the first date again: any order and a repeat give the same table."""
    order = list(reversed(dates))
    return order + order[:1]


def line_status_merge(spark, base_dir):
    """Upsert each landed date's Silver status into a current-status table, newest date first
    and one date twice, and return the final table."""
    from railcast.plans import merge

    objects = obj.read_objects(spark, base_dir, "line_status")
    path = new_run_dir(spark, "line-status-current")
    merge.create_table(spark, path, merge.STATUS_TABLE, "bucket")
    for date in _merge_order(_dates_present(objects)):
        merge.merge_line_status(spark, path, silver.silver_line_status_rows(objects, date))
    return merge.read_table(spark, path, merge.STATUS_TABLE).select(*sm.CURRENT_COLUMNS)


def weather_hourly_merge(spark, base_dir):
    """Upsert each landed date's Silver weather into a newest-forecast table (one as_of)."""
    from railcast.plans import merge
    from railcast.schemas import SILVER_WEATHER_COLUMNS

    as_of = silver.resolve_as_of(None)
    objects = obj.read_objects(spark, base_dir, "forecast")
    path = new_run_dir(spark, "weather-hourly-newest")
    merge.create_table(spark, path, merge.WEATHER_TABLE, "observation_date")
    for date in _merge_order(_dates_present(objects)):
        merge.merge_weather_hourly(spark, path, silver.silver_weather_rows(objects, date, as_of))
    return merge.read_table(spark, path, merge.WEATHER_TABLE).select(*SILVER_WEATHER_COLUMNS)


def silver_compaction(spark, base_dir, files_per_partition: int = 2):
    """Backfill Silver line status over all dates, then compact every partition into at most
    ``files_per_partition`` files."""
    root = new_run_dir(spark, "silver-compaction")
    write_date_partitions(status_rows(spark, base_dir).repartition(16), f"{root}/line_status")
    return silver.compact_table(spark, f"{root}/line_status", SILVER_LINE_STATUS, files_per_partition, f"{root}/line_status_compacted")


# --- models ---------------------------------------------------------------------------------------


def disruption_classifier(spark, base_dir):
    """Train a disruption classifier on earlier hours, keep the model, score the later hours."""
    from railcast.plans import models

    examples = models.disruption_examples(status_rows(spark, base_dir), lines(spark, base_dir))
    features = models.example_features(examples, weather_utc_rows(spark, base_dir)).checkpoint(eager=True)
    return models.train_and_score(features, None, new_run_dir(spark, "disruption-model"))


def weather_regime_clusters(spark, base_dir):
    """Weather regimes (wet, windy, dry, mixed) of point-days, for use as model features."""
    from railcast.plans import models

    shared_root(spark)
    return models.weather_regimes(wm.weather_daily_summary(latest_weather(spark, base_dir)))


def silver_rule_counts(spark, base_dir):
    """What each Silver rule removed, per feed and date, next to the rows kept (as_of = now)."""
    return silver.silver_rule_counts(
        obj.read_objects(spark, base_dir, "line_status"), obj.read_objects(spark, base_dir, "forecast")
    )


def disruption_notice_lines(spark, base_dir):
    """Disruption notices matched to the catalog lines of their network by name."""
    return notices.disruption_notice_lines(disruption_records(spark, base_dir), lines(spark, base_dir))


def line_weather_exposure_daily(spark, base_dir):
    """Per line and UTC day: reported and disrupted hours, and hours under heavy rain, low
    visibility or strong wind at its forecast point."""
    return sw.line_weather_exposure_daily(
        status_rows(spark, base_dir), latest_weather(spark, base_dir), lines(spark, base_dir), points(spark, base_dir)
    )


def co_disruption_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of a network that are disrupted in the same hours, at least three, as components."""
    return co_disruption.co_disruption_components(status_rows(spark, base_dir))
