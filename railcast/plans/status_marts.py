"""Marts and reports over Silver line status.

A *snapshot* is the set of a line's status rows from one envelope time (``ingested_at``). Most
reports first collapse rows into snapshots with a grouped aggregate (partial aggregation runs
map-side, so a hot line does not land in one task), then order a line's snapshots in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railcast.functions.features import GOOD_SERVICE, SERVICE_CLOSED
from railcast.functions.text import normalize_reason, casefold_nfkc
from railcast.functions.timeparse import utc_literal
from railcast.operators.runs import number_runs
from railcast.plans.sql_fragments import status_silver_ctes, weather_silver_ctes


def snapshots(status: DataFrame, keys=("line_id", "ingested_at")) -> DataFrame:
    """Collapse status rows into snapshots.

    Columns: the keys, ``rows``, ``disrupted`` (any row disrupted), ``severity`` of the row with
    the smallest status_id (ties to the smallest severity), ``reason`` of that row,
    ``worst_severity`` (smallest severity among disrupted rows), ``all_good``, ``all_closed``,
    ``line_name`` (greatest non-null) and ``network_id`` (least).
    """
    headline = F.min(
        F.struct(
            F.col("status_id").isNull().alias("k0"),
            F.col("status_id").alias("k1"),
            F.col("severity").alias("k2"),
            F.col("reason").alias("k3"),
        )
    )
    extra = [F.max("line_name").alias("line_name")] if "line_name" not in keys else []
    if "network_id" not in keys:
        extra.append(F.min("network_id").alias("network_id"))
    return status.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("is_disrupted").alias("disrupted_rows"),
        F.max("is_disrupted").alias("disrupted"),
        headline.alias("_head"),
        F.min(F.when(F.col("is_disrupted"), F.col("severity"))).alias("worst_severity"),
        F.bool_and(F.col("severity") == GOOD_SERVICE).alias("all_good"),
        F.bool_and(F.col("severity") == SERVICE_CLOSED).alias("all_closed"),
        *extra,
    ).select(
        *keys,
        "rows",
        "disrupted_rows",
        "disrupted",
        F.col("_head.k2").alias("severity"),
        F.col("_head.k3").alias("reason"),
        "worst_severity",
        "all_good",
        "all_closed",
        *[c for c in ("line_name", "network_id") if c not in keys],
    )


def timed(status: DataFrame) -> DataFrame:
    return status.where(F.col("ingested_at").isNotNull())


def disruption_rate_by_line_day(status: DataFrame) -> DataFrame:
    snaps = snapshots(status, keys=("line_id", "partition_date", "ingested_at"))
    return snaps.groupBy("line_id", "partition_date").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count_if("disrupted").alias("disrupted_snapshots"),
    ).withColumn("disruption_rate", F.col("disrupted_snapshots") / F.col("snapshots"))


def top_disrupted_lines(status: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` lines of each network with the most disrupted snapshots (ties by line_id)."""
    snaps = snapshots(status, keys=("network_id", "line_id", "ingested_at"))
    per_line = (
        snaps.where("disrupted")
        .groupBy("network_id", "line_id")
        .agg(F.count(F.lit(1)).alias("disrupted_snapshots"))
    )
    w = Window.partitionBy("network_id").orderBy(F.desc("disrupted_snapshots"), F.asc("line_id"))
    return (
        per_line.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("network_id", "rank", "line_id", "disrupted_snapshots")
    )


def severity_histogram(status: DataFrame) -> DataFrame:
    per_line = status.groupBy("mode_name", "severity", "line_id").agg(F.count(F.lit(1)).alias("n"))
    return per_line.groupBy("mode_name", "severity").agg(
        F.sum("n").alias("status_rows"), F.count(F.lit(1)).alias("lines")
    )


# Severity buckets laid out as columns: name and the codes it holds; "other" takes the rest.
SEVERITY_BUCKETS = (
    ("good", (10,)),
    ("minor", (9,)),
    ("severe", (6,)),
    ("closure", (1, 2, 3, 4, 5)),
    ("closed", (20,)),
)


def status_severity_pivot(status: DataFrame) -> DataFrame:
    known = [code for _, codes in SEVERITY_BUCKETS for code in codes]
    aggs = [F.count_if(F.col("severity").isin(*codes)).alias(name) for name, codes in SEVERITY_BUCKETS]
    aggs.append(F.count_if(~F.col("severity").isin(*known)).alias("other"))
    return status.groupBy("line_id", "partition_date").agg(*aggs)


def network_status_rollup(status: DataFrame) -> DataFrame:
    """Row counts per network and mode, per network, and overall (one rollup pass)."""
    rolled = status.rollup("network_id", "mode_name").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("status_rows"),
        F.count_if("is_disrupted").alias("disrupted_rows"),
    )
    level = F.when(F.col("_gid") == 0, "mode").when(F.col("_gid") == 1, "network").otherwise("all")
    return rolled.select(level.alias("level"), "network_id", "mode_name", "status_rows", "disrupted_rows")


def mode_hourly_disruption_counts(status: DataFrame) -> DataFrame:
    per_line = (
        timed(status)
        .groupBy("mode_name", F.date_trunc("hour", "ingested_at").alias("hour"), "line_id")
        .agg(F.max("is_disrupted").alias("disrupted"))
    )
    return per_line.groupBy("mode_name", "hour").agg(
        F.count(F.lit(1)).alias("lines_reporting"), F.count_if("disrupted").alias("lines_disrupted")
    )


CURRENT_COLUMNS = [
    "network_id", "line_id", "status_id", "severity", "severity_description",
    "reason", "is_disrupted", "ingested_at",
]


def latest_snapshot_rows(status: DataFrame) -> DataFrame:
    """Each line's rows from its latest snapshot, one per status_id (greater severity wins).

    The latest time per line is a small aggregate joined back to the rows; no window sorts a
    whole line's history, so a line with very many rows does not overload one task.
    """
    rows = timed(status)
    latest = rows.groupBy("line_id").agg(F.max("ingested_at").alias("_latest"))
    current = rows.join(latest, "line_id").where(F.col("ingested_at") == F.col("_latest"))
    packed = F.max(
        F.struct(
            "severity", "severity_description", "reason", "is_disrupted", "network_id", "ingested_at"
        )
    )
    return current.groupBy("line_id", "status_id").agg(packed.alias("_r")).select(
        F.col("_r.network_id").alias("network_id"),
        "line_id",
        "status_id",
        *[F.col(f"_r.{c}").alias(c) for c in ("severity", "severity_description", "reason", "is_disrupted", "ingested_at")],
    )


def line_status_current(status: DataFrame, as_of) -> DataFrame:
    """Every line's status as of instant ``as_of``, from its most recent snapshot."""
    cutoff = utc_literal(as_of)
    return latest_snapshot_rows(status.where(F.col("ingested_at") <= cutoff)).select(*CURRENT_COLUMNS)


def status_change_events(status: DataFrame) -> DataFrame:
    snaps = snapshots(timed(status)).select("line_id", "ingested_at", "severity")
    w = Window.partitionBy("line_id").orderBy("ingested_at")
    prev = F.lag("severity").over(w)
    first = F.row_number().over(w) == 1
    return (
        snaps.select("line_id", "ingested_at", "severity", prev.alias("prev"), first.alias("first"))
        .where(~F.col("first") & ~F.col("severity").eqNullSafe(F.col("prev")))
        .select(
            "line_id",
            F.col("ingested_at").alias("changed_at"),
            F.col("prev").alias("from_severity"),
            F.col("severity").alias("to_severity"),
        )
    )


def line_status_intervals(status: DataFrame) -> DataFrame:
    snaps = snapshots(timed(status)).select("line_id", "ingested_at", "severity", "reason")
    runs = number_runs(snaps, ["line_id"], F.col("ingested_at"), F.struct("severity", "reason"))
    return runs.groupBy("line_id", "run_id").agg(
        F.min("ingested_at").alias("first_at"),
        F.max("ingested_at").alias("last_at"),
        F.count(F.lit(1)).alias("snapshots"),
        F.first("severity").alias("severity"),
        F.first("reason").alias("reason"),
    ).drop("run_id")


def disruption_episodes(status: DataFrame) -> DataFrame:
    """Maximal runs of a line's consecutive disrupted snapshots; time gaps do not split them."""
    snaps = snapshots(timed(status)).select("line_id", "ingested_at", "disrupted", "worst_severity")
    w = Window.partitionBy("line_id").orderBy("ingested_at")
    with_next = snaps.withColumn("_next", F.lead("ingested_at").over(w))
    runs = number_runs(with_next, ["line_id"], F.col("ingested_at"), F.col("disrupted"))
    return (
        runs.where("disrupted")
        .groupBy("line_id", "run_id")
        .agg(
            F.min("ingested_at").alias("started_at"),
            F.max("ingested_at").alias("last_seen_at"),
            F.max_by("_next", "ingested_at").alias("ended_at"),
            F.count(F.lit(1)).alias("snapshots"),
            F.min("worst_severity").alias("worst_severity"),
        )
        .drop("run_id")
    )


def longest_disruptions(episodes: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` longest episodes overall: a global top-k (per-partition top-k, then a merge)."""
    order = [F.desc("snapshots"), F.asc("started_at"), F.asc("line_id")]
    top = episodes.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "rank", "line_id", "started_at", "last_seen_at", "ended_at", "snapshots", "worst_severity"
    )


def line_availability_daily(status: DataFrame) -> DataFrame:
    snaps = snapshots(timed(status)).withColumn("day", F.to_date("ingested_at"))
    daily = snaps.groupBy("line_id", "day").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count_if("all_closed").alias("closed_snapshots"),
        F.count_if("all_good").alias("good_snapshots"),
    )
    service = F.col("snapshots") - F.col("closed_snapshots")
    return daily.withColumn("availability", F.when(service > 0, F.col("good_snapshots") / service))


def line_reliability_rank(status: DataFrame, availability_daily: DataFrame) -> DataFrame:
    per_line = availability_daily.groupBy("line_id").agg(
        F.sum(F.col("snapshots") - F.col("closed_snapshots")).alias("service_snapshots"),
        F.sum("good_snapshots").alias("good_snapshots"),
    )
    networks = status.groupBy("line_id").agg(F.min("network_id").alias("network_id"))
    scored = per_line.join(networks, "line_id").withColumn(
        "availability",
        F.when(F.col("service_snapshots") > 0, F.col("good_snapshots") / F.col("service_snapshots")),
    )
    w = Window.partitionBy("network_id").orderBy(F.desc_nulls_last("availability"))
    return scored.select(
        "network_id", "line_id", "service_snapshots", "good_snapshots", "availability",
        F.dense_rank().over(w).cast("int").alias("rank"),
    )


def line_name_history(status: DataFrame) -> DataFrame:
    snaps = snapshots(timed(status)).select("line_id", "ingested_at", "line_name")
    runs = number_runs(snaps, ["line_id"], F.col("ingested_at"), F.col("line_name"))
    versions = runs.groupBy("line_id", "run_id").agg(
        F.first("line_name").alias("line_name"), F.min("ingested_at").alias("valid_from")
    )
    w = Window.partitionBy("line_id").orderBy("valid_from")
    return versions.withColumn("valid_to", F.lead("valid_from").over(w)).select(
        "line_id", "line_name", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")
    )


def line_hourly_grid(status: DataFrame) -> DataFrame:
    """Every line by every UTC hour of the span, carrying the latest snapshot forward.

    The hour grid is generated per line with ``sequence`` and merged with the line's snapshots
    in one ordered window, so no cross join is needed.
    """
    snaps = snapshots(timed(status)).select("line_id", "ingested_at", "severity")
    span = snaps.agg(
        F.date_trunc("hour", F.min("ingested_at")).alias("lo"), F.date_trunc("hour", F.max("ingested_at")).alias("hi")
    ).first()
    if span is None or span["lo"] is None:
        return snaps.select(
            "line_id", F.col("ingested_at").alias("hour"), F.col("ingested_at").alias("snapshot_at"),
            "severity", F.lit(None).cast("int").alias("stale_hours"),
        ).limit(0)
    hours = F.sequence(F.lit(span["lo"]), F.lit(span["hi"]), F.expr("INTERVAL 1 HOUR"))
    grid = snaps.select("line_id").distinct().select("line_id", F.explode(hours).alias("hour"))
    # A grid row stands at the end of its hour; a snapshot at exactly that instant is not before it.
    marks = grid.select(
        "line_id", "hour", (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("_t"), F.lit(0).alias("_side"),
        F.lit(None).cast("struct<at:timestamp,severity:int>").alias("_snap"),
    ).unionByName(
        snaps.select(
            "line_id", F.lit(None).cast("timestamp").alias("hour"), F.col("ingested_at").alias("_t"),
            F.lit(1).alias("_side"), F.struct(F.col("ingested_at").alias("at"), "severity").alias("_snap"),
        )
    )
    w = Window.partitionBy("line_id").orderBy("_t", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = marks.withColumn("_last", F.last("_snap", ignorenulls=True).over(w)).where(F.col("_side") == 0)
    snapshot_at = F.col("_last.at")
    stale = F.floor(
        (F.unix_seconds(F.col("hour")) - F.unix_seconds(F.date_trunc("hour", snapshot_at))) / F.lit(3600)
    ).cast("int")
    return carried.select(
        "line_id", "hour", snapshot_at.alias("snapshot_at"), F.col("_last.severity").alias("severity"),
        stale.alias("stale_hours"),
    )


def reason_normalize(status: DataFrame) -> DataFrame:
    """Distinct reasons after white-space and Unicode (NFC) clean-up, with counts and times.

    Rows are first aggregated per raw reason and line, so the Python normalisation runs once
    per distinct reason text rather than once per row.
    """
    per_raw = status.where(F.col("reason").isNotNull()).groupBy("reason", "line_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("ingested_at").alias("lo"), F.max("ingested_at").alias("hi")
    )
    normalized = per_raw.withColumn("normalized", normalize_reason(F.col("reason")))
    kept = normalized.where((F.col("normalized") != "") & (F.lower("normalized") != "n/a"))
    return kept.groupBy("normalized").agg(
        F.sum("n").alias("rows"),
        F.count_distinct("line_id").alias("lines"),
        F.min("lo").alias("first_seen"),
        F.max("hi").alias("last_seen"),
    )


# A term is a maximal run of Unicode letters and digits.
TERM_PATTERN = r"[\p{L}\p{N}]+"


def reason_terms(status: DataFrame) -> DataFrame:
    """Word counts over reasons (NFKC, case-folded): rows holding each term and occurrences.

    Rows are counted per distinct reason first; each distinct text is folded and split once.
    """
    per_reason = (
        status.where(F.col("reason").rlike(r"(?U)\S"))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("folded", casefold_nfkc(F.col("reason")))
    )
    counted = (
        per_reason.select("reason", "n", F.explode(F.regexp_extract_all("folded", F.lit(TERM_PATTERN), 0)).alias("term"))
        .groupBy("reason", "n", "term")
        .agg(F.count(F.lit(1)).alias("k"))
    )
    return counted.groupBy("term").agg(
        F.sum("n").alias("rows"), F.sum(F.col("n") * F.col("k")).alias("occurrences")
    )


def line_catalog_reconcile(status: DataFrame, lines: DataFrame) -> DataFrame:
    reported = status.groupBy("line_id").agg(
        F.count(F.lit(1)).alias("status_rows"), F.min("network_id").alias("status_network")
    )
    catalog = lines.select("line_id", F.col("network_id").alias("catalog_network"))
    both = reported.join(catalog, "line_id", "full_outer")
    uncatalogued = both.where(F.col("catalog_network").isNull())
    close = catalog.select(F.col("line_id").alias("close_match"))
    uncat = uncatalogued.join(
        close, F.lower(F.regexp_replace("line_id", r"(?U)^\s+|\s+$", "")) == F.col("close_match"), "left"
    ).select(
        "line_id", F.lit("uncatalogued").alias("side"), "status_rows",
        F.col("status_network").alias("network_id"), "close_match",
    )
    unrep = both.where(F.col("status_rows").isNull()).select(
        "line_id", F.lit("unreported").alias("side"), F.lit(0).cast("bigint").alias("status_rows"),
        F.col("catalog_network").alias("network_id"), F.lit(None).cast("string").alias("close_match"),
    )
    return uncat.unionByName(unrep)


def line_point_audit(lines: DataFrame, points: DataFrame) -> DataFrame:
    p = points.select("point_id", F.col("network_id").alias("point_network"), F.lit(True).alias("known"))
    joined = lines.join(p, "point_id", "left")
    problem = (
        F.when(F.col("point_id").isNull(), "unmapped")
        .when(F.col("known").isNull(), "unknown_point")
        .when(F.col("point_network").isNull() | (F.col("point_network") != F.col("network_id")), "other_network")
    )
    return joined.select("line_id", "network_id", "point_id", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def approx_distinct_lines_daily(status: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct lines per date; sketches merge map-side."""
    return status.groupBy("partition_date").agg(
        F.approx_count_distinct("line_id", rsd).cast("double").alias("lines_estimate")
    )


def network_daily_mart(status: DataFrame, latest_weather: DataFrame, points: DataFrame) -> DataFrame:
    snaps = snapshots(status, keys=("network_id", "partition_date", "line_id", "ingested_at"))
    per_line = snaps.groupBy("network_id", "partition_date", "line_id").agg(
        F.sum("rows").alias("rows"),
        F.sum("disrupted_rows").alias("drows"),
        F.count(F.lit(1)).alias("snaps"),
        F.count_if("disrupted").alias("dsnaps"),
    )
    base = per_line.groupBy("network_id", "partition_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("rows").alias("status_rows"),
        F.sum("drows").alias("disrupted_rows"),
        F.sum("snaps").alias("snapshots"),
        F.sum("dsnaps").alias("disrupted_snapshots"),
    )
    rain = (
        latest_weather.where("is_heavy_rain")
        .join(points.select("point_id", "network_id").where(F.col("network_id").isNotNull()), "point_id")
        .groupBy("network_id", F.date_format("observation_time", "yyyy-MM-dd").alias("partition_date"))
        .agg(F.count(F.lit(1)).alias("heavy_rain_hours"))
    )
    return base.join(rain, ["network_id", "partition_date"], "left").select(
        "network_id", "partition_date", "lines", "status_rows", "disrupted_rows", "snapshots",
        "disrupted_snapshots", F.coalesce("heavy_rain_hours", F.lit(0)).cast("bigint").alias("heavy_rain_hours"),
    )


# DuckDB statements of some of the reports above, over the Silver rows of every date.
_SILVER = status_silver_ctes() + """,
s AS (
  SELECT *, severity < 10 AS is_disrupted FROM silver_status WHERE line_id IS NOT NULL AND severity IS NOT NULL
)
"""

SEVERITY_HISTOGRAM_SQL = _SILVER + """
SELECT mode_name, severity, count(*) AS status_rows, count(DISTINCT line_id) AS lines
FROM s GROUP BY mode_name, severity
"""

STATUS_SEVERITY_PIVOT_SQL = _SILVER + """
SELECT line_id, partition_date,
       count(*) FILTER (WHERE severity = 10) AS good,
       count(*) FILTER (WHERE severity = 9) AS minor,
       count(*) FILTER (WHERE severity = 6) AS severe,
       count(*) FILTER (WHERE severity BETWEEN 1 AND 5) AS closure,
       count(*) FILTER (WHERE severity = 20) AS closed,
       count(*) FILTER (WHERE severity NOT IN (1, 2, 3, 4, 5, 6, 9, 10, 20)) AS other
FROM s GROUP BY line_id, partition_date
"""

DISRUPTION_RATE_BY_LINE_DAY_SQL = _SILVER + """,
snap AS (
  SELECT line_id, partition_date, ingested_at, bool_or(is_disrupted) AS disrupted
  FROM s GROUP BY line_id, partition_date, ingested_at
)
SELECT line_id, partition_date, count(*) AS snapshots, count(*) FILTER (WHERE disrupted) AS disrupted_snapshots,
       (count(*) FILTER (WHERE disrupted)) / count(*) AS disruption_rate
FROM snap GROUP BY line_id, partition_date
"""

NETWORK_STATUS_ROLLUP_SQL = _SILVER + """
SELECT 'mode' AS level, network_id, mode_name, count(*) AS status_rows, count(*) FILTER (WHERE is_disrupted) AS disrupted_rows
FROM s GROUP BY network_id, mode_name
UNION ALL
SELECT 'network', network_id, NULL, count(*), count(*) FILTER (WHERE is_disrupted) FROM s GROUP BY network_id
UNION ALL
SELECT 'all', NULL, NULL, count(*), count(*) FILTER (WHERE is_disrupted) FROM s
"""

MODE_HOURLY_DISRUPTION_COUNTS_SQL = _SILVER + """
SELECT mode_name, date_trunc('hour', ingested_at) AS hour, count(DISTINCT line_id) AS lines_reporting,
       count(DISTINCT line_id) FILTER (WHERE is_disrupted) AS lines_disrupted
FROM s WHERE ingested_at IS NOT NULL GROUP BY mode_name, date_trunc('hour', ingested_at)
"""

STATUS_CHANGE_EVENTS_SQL = _SILVER + """,
snap AS (
  SELECT line_id, ingested_at,
         arg_min(severity, (status_id IS NULL, status_id, severity)) AS severity
  FROM s WHERE ingested_at IS NOT NULL GROUP BY line_id, ingested_at
),
ordered AS (
  SELECT line_id, ingested_at, severity,
         lag(severity) OVER (PARTITION BY line_id ORDER BY ingested_at) AS prev,
         row_number() OVER (PARTITION BY line_id ORDER BY ingested_at) AS rn
  FROM snap
)
SELECT line_id, ingested_at AS changed_at, prev AS from_severity, severity AS to_severity
FROM ordered WHERE rn > 1 AND severity IS DISTINCT FROM prev
"""

LINE_POINT_AUDIT_SQL = """
SELECT l.line_id, l.network_id, l.point_id,
       CASE WHEN l.point_id IS NULL THEN 'unmapped'
            WHEN p.point_id IS NULL THEN 'unknown_point'
            ELSE 'other_network' END AS problem
FROM transit_lines l LEFT JOIN forecast_points p ON l.point_id = p.point_id
WHERE l.point_id IS NULL OR p.point_id IS NULL OR p.network_id IS NULL OR p.network_id <> l.network_id
"""

_SNAPSHOTS = _SILVER + """,
snap AS (
  SELECT line_id, ingested_at,
         bool_or(is_disrupted) AS disrupted,
         min(severity) FILTER (WHERE is_disrupted) AS worst_severity,
         arg_min(severity, (status_id IS NULL, status_id, severity)) AS severity,
         arg_min(reason, (status_id IS NULL, status_id, severity)) AS reason,
         bool_and(severity = 10) AS all_good, bool_and(severity = 20) AS all_closed,
         max(line_name) AS line_name
  FROM s WHERE ingested_at IS NOT NULL GROUP BY line_id, ingested_at
)
"""

LINE_STATUS_CURRENT_SQL = _SILVER + """,
latest AS (SELECT line_id, max(ingested_at) AS t FROM s WHERE ingested_at <= timezone('UTC', now()) GROUP BY line_id),
cur AS (
  SELECT s.*, row_number() OVER (
    PARTITION BY s.line_id, s.status_id
    ORDER BY severity DESC NULLS LAST, severity_description DESC NULLS LAST, reason DESC NULLS LAST,
             is_disrupted DESC NULLS LAST, network_id DESC NULLS LAST) AS rn
  FROM s JOIN latest ON s.line_id = latest.line_id AND s.ingested_at = latest.t
)
SELECT network_id, line_id, status_id, severity, severity_description, reason, is_disrupted, ingested_at
FROM cur WHERE rn = 1
"""

DISRUPTION_EPISODES_SQL = _SNAPSHOTS + """,
ordered AS (
  SELECT *, lead(ingested_at) OVER (PARTITION BY line_id ORDER BY ingested_at) AS next_at,
         sum(CASE WHEN disrupted THEN 0 ELSE 1 END) OVER (PARTITION BY line_id ORDER BY ingested_at) AS grp
  FROM snap
)
SELECT line_id, min(ingested_at) AS started_at, max(ingested_at) AS last_seen_at,
       arg_max(next_at, ingested_at) AS ended_at, count(*) AS snapshots, min(worst_severity) AS worst_severity
FROM ordered WHERE disrupted GROUP BY line_id, grp
"""

LINE_AVAILABILITY_DAILY_SQL = _SNAPSHOTS + """
SELECT line_id, CAST(ingested_at AS DATE) AS day, count(*) AS snapshots,
       count(*) FILTER (WHERE all_closed) AS closed_snapshots, count(*) FILTER (WHERE all_good) AS good_snapshots,
       CASE WHEN count(*) > count(*) FILTER (WHERE all_closed)
            THEN (count(*) FILTER (WHERE all_good)) / (count(*) - count(*) FILTER (WHERE all_closed)) END AS availability
FROM snap GROUP BY line_id, CAST(ingested_at AS DATE)
"""

TOP_DISRUPTED_LINES_SQL = _SILVER + """,
snap AS (
  SELECT network_id, line_id, ingested_at, bool_or(is_disrupted) AS disrupted
  FROM s GROUP BY network_id, line_id, ingested_at
),
per_line AS (
  SELECT network_id, line_id, count(*) AS disrupted_snapshots FROM snap WHERE disrupted GROUP BY network_id, line_id
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY network_id ORDER BY disrupted_snapshots DESC, line_id) AS INTEGER) AS rank
  FROM per_line
)
SELECT network_id, rank, line_id, disrupted_snapshots FROM ranked WHERE rank <= 5
"""

LINE_STATUS_INTERVALS_SQL = _SNAPSHOTS + """,
marked AS (
  SELECT *, CASE WHEN row_number() OVER w = 1
                   OR severity IS DISTINCT FROM lag(severity) OVER w
                   OR reason IS DISTINCT FROM lag(reason) OVER w THEN 1 ELSE 0 END AS changed
  FROM snap WINDOW w AS (PARTITION BY line_id ORDER BY ingested_at)
),
runs AS (SELECT *, sum(changed) OVER (PARTITION BY line_id ORDER BY ingested_at) AS run_id FROM marked)
SELECT line_id, min(ingested_at) AS first_at, max(ingested_at) AS last_at, count(*) AS snapshots,
       any_value(severity) AS severity, any_value(reason) AS reason
FROM runs GROUP BY line_id, run_id
"""

LINE_NAME_HISTORY_SQL = _SNAPSHOTS + """,
marked AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 OR line_name IS DISTINCT FROM lag(line_name) OVER w THEN 1 ELSE 0 END AS changed
  FROM snap WINDOW w AS (PARTITION BY line_id ORDER BY ingested_at)
),
runs AS (SELECT *, sum(changed) OVER (PARTITION BY line_id ORDER BY ingested_at) AS run_id FROM marked),
versions AS (SELECT line_id, any_value(line_name) AS line_name, min(ingested_at) AS valid_from FROM runs GROUP BY line_id, run_id)
SELECT line_id, line_name, valid_from, lead(valid_from) OVER (PARTITION BY line_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY line_id ORDER BY valid_from) IS NULL AS is_current
FROM versions
"""

LINE_CATALOG_RECONCILE_SQL = _SILVER + """,
reported AS (SELECT line_id, count(*) AS status_rows, min(network_id) AS network_id FROM s GROUP BY line_id)
SELECT r.line_id, 'uncatalogued' AS side, r.status_rows, r.network_id, c.line_id AS close_match
FROM reported r
LEFT JOIN transit_lines c ON lower(regexp_replace(r.line_id, '^\\s+|\\s+$', '', 'g')) = c.line_id
WHERE r.line_id NOT IN (SELECT line_id FROM transit_lines)
UNION ALL
SELECT l.line_id, 'unreported', 0, l.network_id, NULL
FROM transit_lines l WHERE l.line_id NOT IN (SELECT line_id FROM reported)
"""

LINE_RELIABILITY_RANK_SQL = _SNAPSHOTS + """,
daily AS (
  SELECT line_id, CAST(ingested_at AS DATE) AS day, count(*) AS snapshots,
         count(*) FILTER (WHERE all_closed) AS closed, count(*) FILTER (WHERE all_good) AS good
  FROM snap GROUP BY line_id, CAST(ingested_at AS DATE)
),
per_line AS (
  SELECT d.line_id, sum(snapshots - closed) AS service_snapshots, sum(good) AS good_snapshots
  FROM daily d GROUP BY d.line_id
),
nets AS (SELECT line_id, min(network_id) AS network_id FROM s GROUP BY line_id),
scored AS (
  SELECT n.network_id, p.line_id, CAST(p.service_snapshots AS BIGINT) AS service_snapshots,
         CAST(p.good_snapshots AS BIGINT) AS good_snapshots,
         CASE WHEN p.service_snapshots > 0 THEN p.good_snapshots / p.service_snapshots END AS availability
  FROM per_line p JOIN nets n ON p.line_id = n.line_id
)
SELECT *, CAST(dense_rank() OVER (PARTITION BY network_id ORDER BY availability DESC NULLS LAST) AS INTEGER) AS rank
FROM scored
"""

LINE_HOURLY_GRID_SQL = _SNAPSHOTS + """,
span AS (SELECT date_trunc('hour', min(ingested_at)) AS lo, date_trunc('hour', max(ingested_at)) AS hi FROM snap),
grid AS (
  SELECT l.line_id, unnest(generate_series(span.lo, span.hi, INTERVAL 1 HOUR)) AS hour
  FROM (SELECT DISTINCT line_id FROM snap) l, span
),
joined AS (
  SELECT g.line_id, g.hour, s.ingested_at AS snapshot_at, s.severity,
         row_number() OVER (PARTITION BY g.line_id, g.hour ORDER BY s.ingested_at DESC) AS rn
  FROM grid g LEFT JOIN snap s ON s.line_id = g.line_id AND s.ingested_at < g.hour + INTERVAL 1 HOUR
)
SELECT line_id, hour, snapshot_at, severity,
       CAST(floor((epoch(hour) - epoch(date_trunc('hour', snapshot_at))) / 3600) AS INTEGER) AS stale_hours
FROM joined WHERE rn = 1
"""

REASON_NORMALIZE_SQL = _SILVER + """,
n AS (
  SELECT *, trim(regexp_replace(nfc_normalize(reason), '\\s+', ' ', 'g')) AS normalized
  FROM s WHERE reason IS NOT NULL
)
SELECT normalized, count(*) AS rows, count(DISTINCT line_id) AS lines, min(ingested_at) AS first_seen,
       max(ingested_at) AS last_seen
FROM n WHERE normalized <> '' AND lower(normalized) <> 'n/a' GROUP BY normalized
"""

NETWORK_DAILY_MART_SQL = status_silver_ctes() + ",\n" + weather_silver_ctes()[len("WITH "):] + """,
s AS (SELECT *, severity < 10 AS is_disrupted FROM silver_status WHERE line_id IS NOT NULL AND severity IS NOT NULL),
newest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY point_id, observation_time
      ORDER BY ingested_at DESC, temperature_c DESC NULLS LAST, precipitation_mm DESC NULLS LAST,
               wind_speed_kmh DESC NULLS LAST, visibility_m DESC NULLS LAST, weather_code DESC NULLS LAST,
               cloud_cover_pct DESC NULLS LAST) AS rn
    FROM silver_weather WHERE ingested_at IS NOT NULL) WHERE rn = 1
),
snap AS (
  SELECT network_id, partition_date, line_id, ingested_at, bool_or(is_disrupted) AS disrupted
  FROM s GROUP BY network_id, partition_date, line_id, ingested_at
),
base AS (
  SELECT network_id, partition_date, count(DISTINCT line_id) AS lines,
         count(*) AS snapshots, count(*) FILTER (WHERE disrupted) AS disrupted_snapshots
  FROM snap GROUP BY network_id, partition_date
),
rows_ AS (
  SELECT network_id, partition_date, count(*) AS status_rows, count(*) FILTER (WHERE is_disrupted) AS disrupted_rows
  FROM s GROUP BY network_id, partition_date
),
rain AS (
  SELECT p.network_id, strftime(n.observation_time, '%Y-%m-%d') AS partition_date, count(*) AS heavy_rain_hours
  FROM newest n JOIN forecast_points p ON n.point_id = p.point_id
  WHERE n.is_heavy_rain AND p.network_id IS NOT NULL GROUP BY ALL
)
SELECT b.network_id, b.partition_date, b.lines, r.status_rows, r.disrupted_rows, b.snapshots, b.disrupted_snapshots,
       coalesce(rain.heavy_rain_hours, 0) AS heavy_rain_hours
FROM base b JOIN rows_ r USING (network_id, partition_date)
LEFT JOIN rain USING (network_id, partition_date)
"""

STATUS_WINDOW_COUNTS_SQL = _SILVER + """
SELECT network_id, date_trunc('hour', ingested_at) AS window_start,
       date_trunc('hour', ingested_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS status_rows, count(*) FILTER (WHERE is_disrupted) AS disrupted_rows
FROM s WHERE ingested_at IS NOT NULL GROUP BY network_id, date_trunc('hour', ingested_at)
"""

DISRUPTION_ALERTS_SQL = _SNAPSHOTS + """,
ordered AS (
  SELECT line_id, ingested_at, disrupted, worst_severity,
         lag(disrupted) OVER (PARTITION BY line_id ORDER BY ingested_at) AS prev
  FROM snap
)
SELECT line_id, ingested_at AS alert_at, CASE WHEN disrupted THEN 'started' ELSE 'cleared' END AS alert,
       CASE WHEN disrupted THEN worst_severity END AS severity
FROM ordered WHERE (prev IS NULL AND disrupted) OR (prev IS NOT NULL AND prev <> disrupted)
"""

LONGEST_DISRUPTIONS_SQL = DISRUPTION_EPISODES_SQL.rstrip().replace(
    "\nSELECT line_id, min(ingested_at) AS started_at", "\n, episodes AS (SELECT line_id, min(ingested_at) AS started_at", 1
) + """
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY snapshots DESC, started_at, line_id) AS INTEGER) AS rank, *
  FROM episodes) WHERE rank <= 20
"""
