"""Reports over the Bronze layer: which objects landed, when, how often and in what shape.

All of them read the three landed-object tables as one (``sources.objects.all_feeds``). Bodies
are compared through their SHA-256 digest wherever only equality matters, so a shuffle moves
32 bytes instead of the whole payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railcast.functions.envelopes import envelope_array, is_json_object, strip_ws
from railcast.functions.timeparse import (
    is_iso_instant,
    partition_hour,
    run_time_from_key,
    whole_seconds_between,
)
from railcast.plans.sql_fragments import all_objects_cte, envelopes_cte, latest_per_key_cte
from railcast.sources import objects as obj

# Top-level fields every envelope of a feed is expected to carry.
EXPECTED_FIELDS = {
    "line_status": ("ingested_at", "source", "data_type", "record_count", "records"),
    "disruptions": ("ingested_at", "source", "data_type", "record_count", "records"),
    "forecast": ("ingested_at", "source", "records"),
}
LATE_AFTER_SECONDS = 3600


def body_digest(body: Column) -> Column:
    return F.sha2(body, 256)


def latest_per_key(objects: DataFrame) -> DataFrame:
    """Latest landing per feed and object key, over the unified object table."""
    return obj.latest_landings(objects, keys=("feed", "object_key"))


def latest_landing(objects: DataFrame) -> DataFrame:
    """One row per feed and key: the landing a reader must use, how often the key landed and
    how many different bodies it had."""
    packed = F.struct("landed_at", "body")
    return (
        objects.groupBy("feed", "object_key")
        .agg(
            F.max(packed).alias("_latest"),
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(body_digest(F.col("body"))).alias("distinct_bodies"),
        )
        .select(
            "feed",
            "object_key",
            F.col("_latest.landed_at").alias("landed_at"),
            F.col("_latest.body").alias("body"),
            "copies",
            "distinct_bodies",
        )
    )


def _records_lengths(feed: Column, envelopes: Column) -> Column:
    """Sum of the records-array lengths over a body's envelopes (transit only)."""
    lengths = F.transform(
        envelopes,
        lambda e: F.coalesce(
            F.size(F.from_json(e["envelope"], "records array<string>")["records"]),
            F.lit(0),
        ),
    )
    total = F.aggregate(lengths, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    return F.when((feed != "forecast") & (F.size(envelopes) > 0), total)


def bronze_manifest(objects: DataFrame) -> DataFrame:
    """Every landed object once (latest landing), with target, run time, lateness and counts."""
    latest = latest_per_key(objects)
    envelopes = envelope_array(F.col("body"))
    run_time = run_time_from_key(F.col("object_key"))
    return latest.select(
        "feed",
        "object_key",
        "network_id",
        "target",
        run_time.alias("run_time"),
        partition_hour(F.col("year"), F.col("month"), F.col("day"), F.col("hour")).alias("partition_hour"),
        "landed_at",
        whole_seconds_between(run_time, F.col("landed_at")).alias("delay_seconds"),
        F.size(envelopes).cast("int").alias("envelopes"),
        _records_lengths(F.col("feed"), envelopes).alias("record_count"),
    )


def duplicate_landings(objects: DataFrame) -> DataFrame:
    """Keys landed more than once; exact repeats are copies with the same time and body."""
    digest = body_digest(F.col("body"))
    return (
        objects.groupBy("feed", "object_key")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(digest).alias("distinct_bodies"),
            F.count_distinct(F.col("landed_at"), digest).alias("_distinct_pairs"),
            F.count_distinct("network_id").alias("networks"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .where(F.col("copies") > 1)
        .select(
            "feed",
            "object_key",
            "copies",
            "distinct_bodies",
            (F.col("copies") - F.col("_distinct_pairs")).alias("exact_repeats"),
            "networks",
            "first_landed_at",
            "last_landed_at",
        )
    )


def late_landings(objects: DataFrame, threshold_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Every landing (repeats included, equal ones once) more than ``threshold_seconds`` after its run."""
    run_time = run_time_from_key(F.col("object_key"))
    delay = whole_seconds_between(run_time, F.col("landed_at"))
    return (
        objects.select("feed", "object_key", "landed_at", run_time.alias("run_time"), delay.alias("delay_seconds"))
        .where(F.col("delay_seconds") > threshold_seconds)
        .dropDuplicates(["feed", "object_key", "landed_at"])
    )


def landing_delays(objects: DataFrame) -> DataFrame:
    """Per landed object its run time and the seconds until its latest landing; bodies are not read."""
    run_time = run_time_from_key(F.col("object_key"))
    latest = objects.groupBy("feed", "object_key").agg(F.max("landed_at").alias("landed_at"))
    return latest.select("feed", run_time.alias("run_time"), whole_seconds_between(run_time, F.col("landed_at")).alias("delay_seconds"))


def landing_latency(manifest: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per feed and run day: objects, delay range and mean, and how many landed late."""
    return manifest.groupBy("feed", F.to_date("run_time").alias("day")).agg(
        F.count(F.lit(1)).alias("objects"),
        F.min("delay_seconds").alias("min_delay_seconds"),
        F.max("delay_seconds").alias("max_delay_seconds"),
        F.avg("delay_seconds").alias("mean_delay_seconds"),
        F.count_if(F.col("delay_seconds") > late_after).alias("late_objects"),
    )


def approx_latency_quantiles(manifest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of landing delay per feed (mergeable sketch)."""
    q = F.percentile_approx(F.col("delay_seconds").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return manifest.groupBy("feed").agg(q.alias("q")).select(
        "feed", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def _broken_keys(objects: DataFrame) -> DataFrame:
    latest = latest_per_key(objects.select("feed", "object_key", "landed_at", "body"))
    return latest.select(
        "feed", "object_key", (F.size(envelope_array(F.col("body"))) == 0).alias("broken")
    )


def feed_coverage_daily(objects: DataFrame) -> DataFrame:
    """Per feed, network and day: hours and objects that landed, and objects that cannot be read."""
    day = F.make_date("year", "month", "day")
    keyed = objects.select("feed", "network_id", day.alias("day"), "hour", "object_key")
    per_key = keyed.join(_broken_keys(objects), ["feed", "object_key"], "left")
    return per_key.groupBy("feed", "network_id", "day").agg(
        F.count_distinct("hour").alias("hours_present"),
        F.count_distinct("object_key").alias("objects"),
        F.count_distinct(F.when(F.col("broken"), F.col("object_key"))).alias("broken_objects"),
    )


def feed_volume_anomalies(coverage: DataFrame, z_limit: float = 3.0) -> DataFrame:
    """Days on which a network's feed landed unusually few or many objects (|z| above 3)."""
    w = Window.partitionBy("feed", "network_id")
    stats = coverage.select(
        "feed",
        "network_id",
        "day",
        "objects",
        F.avg("objects").over(w).alias("mean_objects"),
        F.stddev_pop("objects").over(w).alias("std_objects"),
    )
    z = F.when(F.col("std_objects") != 0, (F.col("objects") - F.col("mean_objects")) / F.col("std_objects"))
    return stats.withColumn("z", z).withColumn("is_anomaly", F.coalesce(F.abs("z") > z_limit, F.lit(False)))


def _parsed_envelopes(latest: DataFrame) -> DataFrame:
    """Envelopes of latest landings with their variant parse, for shape checks."""
    return obj.explode_envelopes(latest, with_variant=True)


def bronze_quarantine(objects: DataFrame) -> DataFrame:
    """Latest landings that are not clean envelopes, one row per object and problem."""
    latest = latest_per_key(objects.select("feed", "object_key", "landed_at", "body"))
    lines = F.filter(F.split(F.col("body"), "\n"), lambda l: strip_ws(l) != "")
    whole_ok = is_json_object(F.col("body"))
    good_lines = F.size(F.filter(lines, lambda l: is_json_object(l)))
    body_problems = latest.select(
        "feed",
        "object_key",
        "landed_at",
        "body",
        F.array_compact(
            F.array(
                F.when(~whole_ok & F.exists(lines, lambda l: ~is_json_object(l)), F.lit("broken_json")),
                F.when(~whole_ok & (good_lines >= 2), F.lit("multi_envelope")),
            )
        ).alias("problems"),
    )
    env = _parsed_envelopes(latest.select("feed", "object_key", "body"))
    records = F.try_variant_get("v", "$.records", "variant")
    is_array = F.try_variant_get("v", "$.records", "array<variant>").isNotNull()
    records_missing = records.isNull() | F.is_variant_null(records)
    ingested = F.try_variant_get("v", "$.ingested_at", "string")
    env_problems = (
        env.select(
            "feed",
            "object_key",
            F.when(records_missing | ((F.col("feed") != "forecast") & ~is_array), F.lit("no_records")).alias("a"),
            F.when(~is_iso_instant(ingested), F.lit("bad_ingested_at")).alias("b"),
        )
        .select("feed", "object_key", F.explode(F.array_compact(F.array("a", "b"))).alias("problem"))
        .distinct()
    )
    from_body = body_problems.select("feed", "object_key", F.explode("problems").alias("problem"))
    problems = from_body.unionByName(env_problems)
    return problems.join(latest, ["feed", "object_key"]).select(
        "feed", "object_key", "landed_at", "problem", "body"
    )


def record_count_audit(objects: DataFrame) -> DataFrame:
    """Transit envelopes whose stated record_count is missing, not an integer, or wrong."""
    transit = objects.where(F.col("feed").isin("line_status", "disruptions"))
    latest = latest_per_key(transit.select("feed", "object_key", "landed_at", "body"))
    env = _parsed_envelopes(latest)
    count_value = F.try_variant_get("v", "$.record_count", "variant")
    is_int = F.schema_of_variant(count_value) == "BIGINT"
    stated = F.when(is_int, F.try_variant_get("v", "$.record_count", "bigint"))
    found = F.size(F.try_variant_get("v", "$.records", "array<variant>")).cast("bigint")
    return (
        env.select(
            "feed",
            "object_key",
            F.col("envelope_no").cast("int").alias("envelope_no"),
            stated.alias("record_count"),
            found.alias("records_found"),
        )
        .where(F.col("records_found").isNotNull())
        .where(F.col("record_count").isNull() | (F.col("record_count") != F.col("records_found")))
    )


def schema_drift_report(objects: DataFrame) -> DataFrame:
    """Envelopes whose top-level fields differ from the feed's expected envelope, per day."""
    latest = latest_per_key(objects.select("feed", "object_key", "landed_at", "body", "year", "month", "day"))
    env = obj.explode_envelopes(latest.withColumn("day", F.make_date("year", "month", "day")))
    expected = F.when(F.col("feed") == "forecast", F.array(*[F.lit(x) for x in EXPECTED_FIELDS["forecast"]])).otherwise(
        F.array(*[F.lit(x) for x in EXPECTED_FIELDS["line_status"]])
    )
    keys = F.array_distinct(F.coalesce(F.json_object_keys("envelope"), F.array().cast("array<string>")))
    changes = F.array_union(
        F.transform(F.array_except(keys, expected), lambda f: F.struct(f.alias("field"), F.lit("added").alias("change"))),
        F.transform(F.array_except(expected, keys), lambda f: F.struct(f.alias("field"), F.lit("missing").alias("change"))),
    )
    return (
        env.select("feed", "day", F.inline(changes))
        .groupBy("feed", "day", "field", "change")
        .agg(F.count(F.lit(1)).alias("envelopes"))
    )


def _severity_problem(entry: Column) -> Column:
    sev = F.try_variant_get(entry, "$.statusSeverity", "variant")
    kind = F.schema_of_variant(sev)
    text = F.try_variant_get(entry, "$.statusSeverity", "string")
    as_int = F.try_variant_get(entry, "$.statusSeverity", "bigint")
    return F.array_compact(
        F.array(
            F.when(sev.isNull() | (kind == "VOID"), F.lit("severity_missing")),
            F.when((kind == "STRING") & text.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.lit("severity_quoted")),
            F.when(
                sev.isNotNull()
                & (kind != "VOID")
                & (kind != "BIGINT")
                & ~((kind == "STRING") & F.coalesce(text.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.lit(False))),
                F.lit("severity_not_integer"),
            ),
            F.when((kind == "BIGINT") & ~as_int.between(0, 20), F.lit("severity_out_of_range")),
        )
    )


def bad_value_report(objects: DataFrame) -> DataFrame:
    """Counts of bad or suspicious values inside parsed envelopes, per feed and kind of problem."""
    # Envelopes as the Silver jobs see them: keys resolved within their partition date.
    dated = ("feed", "object_key", "year", "month", "day")
    status = objects.where(F.col("feed") == "line_status").select(*dated, "landed_at", "body")
    forecast = objects.where(F.col("feed") == "forecast").select(*dated, "landed_at", "body")

    s_env = _parsed_envelopes(obj.latest_landings(status, keys=dated))
    rec = s_env.select(F.explode(F.try_variant_get("v", "$.records", "array<variant>")).alias("r"))
    line_id = F.try_variant_get("r", "$.id", "string")
    statuses = F.try_variant_get("r", "$.lineStatuses", "array<variant>")
    record_problems = rec.select(
        F.array_compact(
            F.array(
                F.when(line_id.isNull(), F.lit("line_id_null")),
                F.when(line_id.rlike(r"(?U)^\s*$"), F.lit("line_id_blank")),
                F.when(line_id.rlike(r"(?U)^\s|\s$"), F.lit("line_id_untrimmed")),
                F.when(line_id != F.lower(line_id), F.lit("line_id_not_lower")),
                F.when(F.coalesce(F.size(statuses), F.lit(0)) == 0, F.lit("statuses_empty")),
            )
        ).alias("p"),
        statuses.alias("statuses"),
    )
    by_record = record_problems.select(F.explode("p").alias("problem"))
    by_entry = record_problems.select(F.explode("statuses").alias("s")).select(
        F.explode(_severity_problem(F.col("s"))).alias("problem")
    )

    f_env = _parsed_envelopes(obj.latest_landings(forecast, keys=dated))
    names = ("time", "temperature_2m", "precipitation", "wind_speed_10m", "visibility", "weather_code", "cloud_cover")
    arrays = [F.try_variant_get("v", f"$.records.hourly.{n}", "array<variant>") for n in names]
    lengths = F.array_compact(F.array(*[F.size(a) for a in arrays]))
    envelope_problems = f_env.select(
        F.array_compact(
            F.array(
                F.when(F.exists(F.array(*[a.isNull() for a in arrays]), lambda x: x), F.lit("array_missing")),
                F.when(F.size(F.array_distinct(lengths)) > 1, F.lit("length_mismatch")),
            )
        ).alias("p"),
        F.try_variant_get("v", "$.records.hourly.time", "array<string>").alias("times"),
    )
    by_envelope = envelope_problems.select(F.explode("p").alias("problem"))
    by_time = envelope_problems.select(F.explode("times").alias("t")).select(
        F.when(
            F.col("t").isNull() | ~F.coalesce(F.col("t").rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$"), F.lit(False))
            | F.try_to_timestamp("t", F.lit("yyyy-MM-dd'T'HH:mm")).isNull(),
            F.lit("time_unparseable"),
        ).alias("problem")
    ).where(F.col("problem").isNotNull())

    status_counts = by_record.unionByName(by_entry).groupBy("problem").count().select(
        F.lit("line_status").alias("feed"), "problem", F.col("count").alias("occurrences")
    )
    forecast_counts = by_envelope.unionByName(by_time).groupBy("problem").count().select(
        F.lit("forecast").alias("feed"), "problem", F.col("count").alias("occurrences")
    )
    return status_counts.unionByName(forecast_counts)


def feed_readiness(objects: DataFrame, points: DataFrame) -> DataFrame:
    """For every network and UTC run hour, whether all three feeds landed and which are missing."""
    hour_col = partition_hour(F.col("year"), F.col("month"), F.col("day"), F.col("hour"))
    landed = objects.select("feed", "network_id", "target", hour_col.alias("run_hour"))
    span = landed.agg(F.min("run_hour").alias("lo"), F.max("run_hour").alias("hi")).first()
    networks = landed.select("network_id").distinct()
    if span is None or span["lo"] is None:
        return networks.select(
            "network_id",
            F.lit(None).cast("timestamp").alias("run_hour"),
            F.lit(None).cast("boolean").alias("ready"),
            F.lit(None).cast("array<string>").alias("missing"),
        ).limit(0)
    hours = F.sequence(F.lit(span["lo"]), F.lit(span["hi"]), F.expr("INTERVAL 1 HOUR"))
    grid = networks.select("network_id", F.explode(hours).alias("run_hour"))

    transit = landed.where(F.col("feed") != "forecast")
    expected_transit = transit.groupBy("feed", "network_id").agg(F.count_distinct("target").alias("expected"))
    present_transit = transit.groupBy("feed", "network_id", "run_hour").agg(
        F.count_distinct("target").alias("present")
    )
    owners = points.where(F.col("network_id").isNotNull()).select(
        F.col("point_id").cast("string").alias("target"), F.col("network_id").alias("owner")
    )
    forecast = landed.where(F.col("feed") == "forecast").select("target", "run_hour").distinct()
    expected_forecast = owners.groupBy(F.col("owner").alias("network_id")).agg(
        F.count(F.lit(1)).alias("expected")
    ).withColumn("feed", F.lit("forecast"))
    present_forecast = (
        forecast.join(owners, "target")
        .groupBy(F.col("owner").alias("network_id"), "run_hour")
        .agg(F.count_distinct("target").alias("present"))
        .withColumn("feed", F.lit("forecast"))
    )
    expected = expected_transit.unionByName(expected_forecast)
    present = present_transit.unionByName(present_forecast)
    cells = (
        grid.join(expected, "network_id")
        .join(present, ["feed", "network_id", "run_hour"], "left")
        .where(F.col("expected") > F.coalesce(F.col("present"), F.lit(0)))
        .groupBy("network_id", "run_hour")
        .agg(F.array_sort(F.collect_set("feed")).alias("missing_feeds"))
    )
    missing = F.coalesce(F.col("missing_feeds"), F.array().cast("array<string>"))
    return grid.join(cells, ["network_id", "run_hour"], "left").select(
        "network_id", "run_hour", (F.size(missing) == 0).alias("ready"), missing.alias("missing")
    )


def forecast_point_coverage(forecast_objects: DataFrame, usable_keys: DataFrame) -> DataFrame:
    """Per point and day: objects landed, distinct requesters, and objects giving no Silver row.

    ``usable_keys`` lists the object keys that yield at least one Silver weather row.
    """
    day = F.make_date("year", "month", "day")
    keyed = forecast_objects.select("point_id", day.alias("day"), "network_id", "object_key")
    flagged = keyed.join(usable_keys.withColumn("usable", F.lit(True)), "object_key", "left")
    return flagged.groupBy("point_id", "day").agg(
        F.count_distinct("object_key").alias("objects"),
        F.count_distinct("network_id").alias("requesters"),
        F.count_distinct(F.when(F.col("usable").isNull(), F.col("object_key"))).alias("unusable_objects"),
    )


# DuckDB statements of the landing reports, over the three object tables.
_ALL_OBJECTS = """
WITH o AS (
  SELECT 'line_status' AS feed, object_key, network_id, landed_at, body FROM status_objects
  UNION ALL SELECT 'disruptions', object_key, network_id, landed_at, body FROM disruption_objects
  UNION ALL SELECT 'forecast', object_key, network_id, landed_at, body FROM forecast_objects
)
"""

LATEST_LANDING_SQL = _ALL_OBJECTS + """
SELECT feed, object_key, timezone('UTC', max(landed_at)) AS landed_at,
       arg_max(body, (landed_at, body)) AS body, count(*) AS copies, count(DISTINCT body) AS distinct_bodies
FROM o GROUP BY feed, object_key
"""

DUPLICATE_LANDINGS_SQL = _ALL_OBJECTS + """
SELECT feed, object_key, count(*) AS copies, count(DISTINCT body) AS distinct_bodies,
       count(*) - count(DISTINCT (landed_at, body)) AS exact_repeats, count(DISTINCT network_id) AS networks,
       timezone('UTC', min(landed_at)) AS first_landed_at, timezone('UTC', max(landed_at)) AS last_landed_at
FROM o GROUP BY feed, object_key HAVING count(*) > 1
"""

LATE_LANDINGS_SQL = _ALL_OBJECTS + """,
t AS (
  SELECT DISTINCT feed, object_key, timezone('UTC', landed_at) AS landed_at,
         try_strptime(regexp_extract(object_key, '([0-9]{8}_[0-9]{6})\\.json$', 1), '%Y%m%d_%H%M%S') AS run_time
  FROM o
)
SELECT feed, object_key, landed_at, run_time,
       CAST(floor(epoch_us(landed_at - run_time) / 1000000) AS BIGINT) AS delay_seconds
FROM t WHERE floor(epoch_us(landed_at - run_time) / 1000000) > 3600
"""

_LATEST_ENVELOPES = (
    "WITH "
    + all_objects_cte()
    + ","
    + latest_per_key_cte("o", "latest")
    + ","
    + envelopes_cte("latest", "env", "feed, object_key, network_id, year, month, day, hour, landed_at, target")
)

_MANIFEST = _LATEST_ENVELOPES + """,
per_key AS (
  SELECT l.feed, l.object_key, count(e.envelope) AS envelopes,
         sum(CASE WHEN json_type(json_extract(e.envelope, '$.records')) = 'ARRAY'
                  THEN json_array_length(json_extract(e.envelope, '$.records')) ELSE 0 END) AS records
  FROM latest l LEFT JOIN env e ON l.feed = e.feed AND l.object_key = e.object_key
  GROUP BY l.feed, l.object_key
),
timed AS (
  SELECT l.*, try_strptime(regexp_extract(l.object_key, '([0-9]{8}_[0-9]{6})\\.json$', 1), '%Y%m%d_%H%M%S') AS run_time
  FROM latest l
),
manifest AS (
  SELECT t.feed, t.object_key, t.network_id, t.target, t.run_time,
         make_timestamp(t.year, t.month, t.day, t.hour, 0, 0) AS partition_hour,
         timezone('UTC', t.landed_at) AS landed_at,
         CAST(floor(epoch_us(timezone('UTC', t.landed_at) - t.run_time) / 1000000) AS BIGINT) AS delay_seconds,
         CAST(p.envelopes AS INTEGER) AS envelopes,
         CASE WHEN t.feed <> 'forecast' AND p.envelopes > 0 THEN CAST(p.records AS BIGINT) END AS record_count
  FROM timed t JOIN per_key p ON t.feed = p.feed AND t.object_key = p.object_key
)
"""

BRONZE_MANIFEST_SQL = _MANIFEST + """
SELECT * FROM manifest
"""

LANDING_LATENCY_SQL = _MANIFEST + """
SELECT feed, CAST(run_time AS DATE) AS day, count(*) AS objects, min(delay_seconds) AS min_delay_seconds,
       max(delay_seconds) AS max_delay_seconds, avg(delay_seconds) AS mean_delay_seconds,
       count(*) FILTER (WHERE delay_seconds > 3600) AS late_objects
FROM manifest GROUP BY feed, CAST(run_time AS DATE)
"""

FEED_COVERAGE_DAILY_SQL = _LATEST_ENVELOPES + """,
broken AS (
  SELECT l.feed, l.object_key FROM latest l
  WHERE NOT EXISTS (SELECT 1 FROM env e WHERE e.feed = l.feed AND e.object_key = l.object_key)
)
SELECT o.feed, o.network_id, make_date(o.year, o.month, o.day) AS day, count(DISTINCT o.hour) AS hours_present,
       count(DISTINCT o.object_key) AS objects,
       count(DISTINCT CASE WHEN b.object_key IS NOT NULL THEN o.object_key END) AS broken_objects
FROM o LEFT JOIN broken b ON o.feed = b.feed AND o.object_key = b.object_key
GROUP BY o.feed, o.network_id, make_date(o.year, o.month, o.day)
"""

RECORD_COUNT_AUDIT_SQL = _LATEST_ENVELOPES + """,
t AS (
  SELECT feed, object_key, CAST(envelope_no AS INTEGER) AS envelope_no,
         CASE WHEN json_type(json_extract(envelope, '$.record_count')) IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(envelope, '$.record_count') AS BIGINT) END AS record_count,
         CASE WHEN json_type(json_extract(envelope, '$.records')) = 'ARRAY'
              THEN CAST(json_array_length(json_extract(envelope, '$.records')) AS BIGINT) END AS records_found
  FROM env WHERE feed IN ('line_status', 'disruptions')
)
SELECT * FROM t WHERE records_found IS NOT NULL AND (record_count IS NULL OR record_count <> records_found)
"""

SCHEMA_DRIFT_REPORT_SQL = _LATEST_ENVELOPES + """,
k AS (
  SELECT feed, make_date(year, month, day) AS day, list_distinct(json_keys(envelope)) AS keys,
         CASE WHEN feed = 'forecast' THEN ['ingested_at', 'source', 'records']
              ELSE ['ingested_at', 'source', 'data_type', 'record_count', 'records'] END AS expected
  FROM env
),
changes AS (
  SELECT feed, day, unnest(list_filter(keys, lambda x: NOT list_contains(expected, x))) AS field, 'added' AS change FROM k
  UNION ALL
  SELECT feed, day, unnest(list_filter(expected, lambda x: NOT list_contains(keys, x))), 'missing' FROM k
)
SELECT feed, day, field, change, count(*) AS envelopes FROM changes GROUP BY feed, day, field, change
"""

FEED_MONITOR_SQL = _LATEST_ENVELOPES + """,
rows_ AS (
  SELECT o.feed, o.object_key, o.landed_at, o.body,
         time_bucket(INTERVAL 10 MINUTE, timezone('UTC', o.landed_at)) AS window_start,
         epoch_us(timezone('UTC', o.landed_at))
           - epoch_us(try_strptime(regexp_extract(o.object_key, '([0-9]{8}_[0-9]{6})\\.json$', 1), '%Y%m%d_%H%M%S')) AS delay_us
  FROM o
),
bodies AS (
  SELECT DISTINCT body FROM rows_
),
readable AS (
  SELECT b.body,
         (json_valid(b.body) AND coalesce(json_type(TRY_CAST(b.body AS JSON)) = 'OBJECT', false))
         OR EXISTS (SELECT 1 FROM (SELECT unnest(string_split(b.body, chr(10))) AS line) x
                    WHERE json_valid(x.line) AND coalesce(json_type(TRY_CAST(x.line AS JSON)) = 'OBJECT', false)) AS ok
  FROM bodies b
)
SELECT r.feed, r.window_start, r.window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS landings,
       count(DISTINCT r.object_key) AS keys, count(*) FILTER (WHERE NOT d.ok) AS broken,
       count(*) FILTER (WHERE r.delay_us > 3600000000) AS late
FROM rows_ r JOIN readable d ON r.body = d.body
GROUP BY r.feed, r.window_start
"""

FEED_VOLUME_ANOMALIES_SQL = FEED_COVERAGE_DAILY_SQL.rstrip().replace(
    "\nSELECT o.feed, o.network_id, make_date", "\n, coverage AS (SELECT o.feed, o.network_id, make_date", 1
) + """
),
stats AS (
  SELECT feed, network_id, day, objects, avg(objects) OVER w AS mean_objects, stddev_pop(objects) OVER w AS std_objects
  FROM coverage WINDOW w AS (PARTITION BY feed, network_id)
)
SELECT *, CASE WHEN std_objects <> 0 THEN (objects - mean_objects) / std_objects END AS z,
       coalesce(abs(CASE WHEN std_objects <> 0 THEN (objects - mean_objects) / std_objects END) > 3, false) AS is_anomaly
FROM stats
"""

FEED_READINESS_SQL = "WITH " + all_objects_cte() + """,
landed AS (SELECT feed, network_id, target, make_timestamp(year, month, day, hour, 0, 0) AS run_hour FROM o),
span AS (SELECT min(run_hour) AS lo, max(run_hour) AS hi FROM landed),
grid AS (
  SELECT n.network_id, unnest(generate_series(span.lo, span.hi, INTERVAL 1 HOUR)) AS run_hour
  FROM (SELECT DISTINCT network_id FROM landed) n, span
),
owners AS (SELECT CAST(point_id AS VARCHAR) AS target, network_id FROM forecast_points WHERE network_id IS NOT NULL),
expected AS (
  SELECT feed, network_id, count(DISTINCT target) AS expected FROM landed WHERE feed <> 'forecast' GROUP BY feed, network_id
  UNION ALL
  SELECT 'forecast', network_id, count(*) FROM owners GROUP BY network_id
),
present AS (
  SELECT feed, network_id, run_hour, count(DISTINCT target) AS present FROM landed WHERE feed <> 'forecast'
  GROUP BY feed, network_id, run_hour
  UNION ALL
  SELECT 'forecast', w.network_id, l.run_hour, count(DISTINCT l.target)
  FROM (SELECT DISTINCT target, run_hour FROM landed WHERE feed = 'forecast') l JOIN owners w ON l.target = w.target
  GROUP BY w.network_id, l.run_hour
),
missing AS (
  SELECT g.network_id, g.run_hour, list_sort(list_distinct(list(e.feed))) AS feeds
  FROM grid g JOIN expected e ON g.network_id = e.network_id
  LEFT JOIN present p ON p.feed = e.feed AND p.network_id = g.network_id AND p.run_hour = g.run_hour
  WHERE e.expected > coalesce(p.present, 0)
  GROUP BY g.network_id, g.run_hour
)
SELECT g.network_id, g.run_hour, coalesce(len(m.feeds), 0) = 0 AS ready,
       coalesce(m.feeds, CAST([] AS VARCHAR[])) AS missing
FROM grid g LEFT JOIN missing m ON g.network_id = m.network_id AND g.run_hour = m.run_hour
"""

_VALID_OBJ = "(json_valid({x}) AND coalesce(json_type(TRY_CAST({x} AS JSON)) = 'OBJECT', false))"

BRONZE_QUARANTINE_SQL = "WITH " + all_objects_cte() + "," + latest_per_key_cte("o", "latest") + "," + envelopes_cte(
    "latest", "env", "feed, object_key"
) + f""",
lines AS (
  SELECT feed, object_key, unnest(string_split(body, chr(10))) AS line FROM latest
  WHERE NOT {_VALID_OBJ.format(x="body")}
),
body_problems AS (
  SELECT feed, object_key, 'broken_json' AS problem FROM lines
  WHERE trim(line, ' ' || chr(9) || chr(10) || chr(13)) <> '' AND NOT {_VALID_OBJ.format(x="line")}
  GROUP BY feed, object_key
  UNION ALL
  SELECT feed, object_key, 'multi_envelope' FROM lines WHERE {_VALID_OBJ.format(x="line")}
  GROUP BY feed, object_key HAVING count(*) >= 2
),
env_problems AS (
  SELECT DISTINCT feed, object_key, 'no_records' AS problem FROM env
  WHERE json_extract(envelope, '$.records') IS NULL OR json_type(json_extract(envelope, '$.records')) = 'NULL'
     OR (feed <> 'forecast' AND json_type(json_extract(envelope, '$.records')) <> 'ARRAY')
  UNION ALL
  SELECT DISTINCT feed, object_key, 'bad_ingested_at' FROM env
  WHERE NOT coalesce(
    regexp_matches(json_extract_string(envelope, '$.ingested_at'),
                   '^\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}(:\\d{{2}}(\\.\\d{{1,9}})?)?(Z|[+-]\\d{{2}}:?\\d{{2}})$')
    AND TRY_CAST(json_extract_string(envelope, '$.ingested_at') AS TIMESTAMPTZ) IS NOT NULL, false)
)
SELECT l.feed, l.object_key, timezone('UTC', l.landed_at) AS landed_at, p.problem, l.body
FROM (SELECT * FROM body_problems UNION ALL SELECT * FROM env_problems) p
JOIN latest l ON l.feed = p.feed AND l.object_key = p.object_key
"""

BAD_VALUE_REPORT_SQL = (
    "WITH "
    + all_objects_cte()
    + """,
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY feed, object_key, year, month, day ORDER BY landed_at DESC, body DESC) AS rn
    FROM o WHERE feed IN ('line_status', 'forecast')) WHERE rn = 1
),"""
    + envelopes_cte("latest", "env", "feed, object_key")
    + """,
recs AS (SELECT unnest(json_extract(envelope, '$.records[*]')) AS r FROM env
         WHERE feed = 'line_status' AND json_type(json_extract(envelope, '$.records')) = 'ARRAY'),
rec_p AS (
  SELECT json_extract_string(r, '$.id') AS id,
         CASE WHEN json_type(json_extract(r, '$.lineStatuses')) = 'ARRAY' THEN json_array_length(json_extract(r, '$.lineStatuses')) ELSE 0 END AS n_st,
         r FROM recs
),
record_problems AS (
  SELECT 'line_id_null' AS problem FROM rec_p WHERE id IS NULL
  UNION ALL SELECT 'line_id_blank' FROM rec_p WHERE regexp_matches(id, '^\\s*$')
  UNION ALL SELECT 'line_id_untrimmed' FROM rec_p WHERE regexp_matches(id, '^\\s|\\s$')
  UNION ALL SELECT 'line_id_not_lower' FROM rec_p WHERE id <> lower(id)
  UNION ALL SELECT 'statuses_empty' FROM rec_p WHERE n_st = 0
),
entries AS (
  SELECT json_extract(st, '$.statusSeverity') AS v FROM (
    SELECT unnest(json_extract(r, '$.lineStatuses[*]')) AS st FROM rec_p WHERE json_type(json_extract(r, '$.lineStatuses')) = 'ARRAY')
),
typed AS (SELECT v, json_type(v) AS t, json_extract_string(v, '$') AS txt FROM entries),
entry_problems AS (
  SELECT 'severity_missing' AS problem FROM typed WHERE v IS NULL OR t = 'NULL'
  UNION ALL SELECT 'severity_quoted' FROM typed WHERE t = 'VARCHAR' AND regexp_matches(txt, '^\\s*[+-]?[0-9]+\\s*$')
  UNION ALL SELECT 'severity_not_integer' FROM typed
    WHERE v IS NOT NULL AND t NOT IN ('NULL', 'BIGINT', 'UBIGINT') AND NOT (t = 'VARCHAR' AND regexp_matches(txt, '^\\s*[+-]?[0-9]+\\s*$'))
  UNION ALL SELECT 'severity_out_of_range' FROM typed
    WHERE t IN ('BIGINT', 'UBIGINT') AND NOT (TRY_CAST(txt AS HUGEINT) BETWEEN 0 AND 20)
),
fc AS (
  SELECT envelope, [json_extract(envelope, '$.records.hourly.' || k) FOR k IN
         ['time', 'temperature_2m', 'precipitation', 'wind_speed_10m', 'visibility', 'weather_code', 'cloud_cover']] AS arrs
  FROM env WHERE feed = 'forecast'
),
fc_p AS (
  SELECT envelope,
         list_bool_or([a IS NULL OR json_type(a) <> 'ARRAY' FOR a IN arrs]) AS missing,
         len(list_distinct([json_array_length(a) FOR a IN arrs IF a IS NOT NULL AND json_type(a) = 'ARRAY'])) > 1 AS mismatch
  FROM fc
),
envelope_problems AS (
  SELECT 'array_missing' AS problem FROM fc_p WHERE missing
  UNION ALL SELECT 'length_mismatch' FROM fc_p WHERE mismatch
),
times AS (
  SELECT unnest(from_json(json_extract(envelope, '$.records.hourly.time'), '["VARCHAR"]')) AS t FROM env
  WHERE feed = 'forecast' AND json_type(json_extract(envelope, '$.records.hourly.time')) = 'ARRAY'
),
time_problems AS (
  SELECT 'time_unparseable' AS problem FROM times
  WHERE t IS NULL OR NOT regexp_matches(t, '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}$') OR try_strptime(t, '%Y-%m-%dT%H:%M') IS NULL
)
SELECT 'line_status' AS feed, problem, count(*) AS occurrences
FROM (SELECT * FROM record_problems UNION ALL SELECT * FROM entry_problems) GROUP BY problem
UNION ALL
SELECT 'forecast', problem, count(*) FROM (SELECT * FROM envelope_problems UNION ALL SELECT * FROM time_problems) GROUP BY problem
"""
)
