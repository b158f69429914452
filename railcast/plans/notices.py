"""Disruption notices: the free-form records of the disruptions feed, flattened."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railcast.functions.text import normalize_reason
from railcast.functions.timeparse import only_instant, parse_instant
from railcast.plans.sql_fragments import all_objects_cte, envelopes_cte, latest_per_key_cte
from railcast.schemas import DISRUPTION_ENVELOPE_DDL
from railcast.sources import objects as obj

DISRUPTION_RECORD_COLUMNS = [
    "object_key", "network_id", "mode", "ingested_at", "category", "type", "description",
    "additional_info", "closure_text", "created", "last_update", "line_name",
]


def disruption_records(objects: DataFrame) -> DataFrame:
    """One row per envelope and notice of each object's latest landing."""
    latest = obj.latest_landings(objects.select(*obj.OBJECT_COLUMNS, "mode"))
    env = obj.explode_envelopes(latest.select("object_key", "network_id", "mode", "body"))
    parsed = env.select(
        "object_key", "network_id", "mode", F.from_json("envelope", DISRUPTION_ENVELOPE_DDL).alias("e")
    )
    notices = parsed.select(
        "object_key", "network_id", "mode", F.col("e.ingested_at").alias("_ia"), F.explode("e.records").alias("n")
    )
    description = F.col("n.description")
    colon = F.instr(description, ":")
    line_name = F.when(colon > 0, F.regexp_replace(F.substring_index(description, ":", 1), r"^\s+|\s+$", ""))
    return notices.select(
        "object_key",
        "network_id",
        "mode",
        parse_instant(F.col("_ia")).alias("ingested_at"),
        F.col("n.category").alias("category"),
        F.col("n.type").alias("type"),
        description.alias("description"),
        F.col("n.additionalInfo").alias("additional_info"),
        F.col("n.closureText").alias("closure_text"),
        only_instant(F.col("n.created")).alias("created"),
        only_instant(F.col("n.lastUpdate")).alias("last_update"),
        line_name.alias("line_name"),
    )


def disruption_active_intervals(records: DataFrame) -> DataFrame:
    """How long each distinct notice text stayed published, per network.

    Rows are aggregated per raw text first, so normalisation runs once per distinct text.
    """
    rows = records.where(F.col("description").isNotNull() & F.col("ingested_at").isNotNull())
    per_raw = rows.groupBy("network_id", "description", "ingested_at", "category").agg(F.count(F.lit(1)).alias("n"))
    texts = per_raw.select("description").distinct().withColumn("normalized", normalize_reason(F.col("description")))
    keyed = per_raw.join(texts, "description")
    base = keyed.groupBy("network_id", "normalized").agg(
        F.sum("n").alias("notices"),
        F.count_distinct("ingested_at").alias("snapshots"),
        F.min("ingested_at").alias("first_seen"),
        F.max("ingested_at").alias("last_seen"),
    )
    per_category = (
        keyed.where(F.col("category").isNotNull())
        .groupBy("network_id", "normalized", "category")
        .agg(F.sum("n").alias("cn"))
        .groupBy("network_id", "normalized")
        .agg(F.min(F.struct((-F.col("cn")).alias("k"), F.col("category").alias("c"))).alias("_m"))
        .select("network_id", "normalized", F.col("_m.c").alias("category"))
    )
    return base.join(per_category, ["network_id", "normalized"], "left")


# DuckDB statement of the flattened notices (latest landing per key over the whole table).
DISRUPTION_RECORDS_SQL = (
    "WITH "
    + all_objects_cte()
    + ", d AS (SELECT o.*, t.mode FROM o JOIN (SELECT DISTINCT object_key, landed_at, body, mode, network_id, year, month, day, hour FROM disruption_objects) t"
    + " USING (object_key, landed_at, body, network_id, year, month, day, hour) WHERE o.feed = 'disruptions'),"
    + latest_per_key_cte("d", "latest")
    + ","
    + envelopes_cte("latest", "env", "object_key, network_id, mode")
    + """,
notices AS (
  SELECT object_key, network_id, mode, json_extract_string(envelope, '$.ingested_at') AS ia,
         unnest(json_extract(envelope, '$.records[*]')) AS n
  FROM env
)
SELECT object_key, network_id, mode, timezone('UTC', TRY_CAST(ia AS TIMESTAMPTZ)) AS ingested_at,
       json_extract_string(n, '$.category') AS category, json_extract_string(n, '$.type') AS type,
       json_extract_string(n, '$.description') AS description,
       json_extract_string(n, '$.additionalInfo') AS additional_info,
       json_extract_string(n, '$.closureText') AS closure_text,
       timezone('UTC', TRY_CAST(json_extract_string(n, '$.created') AS TIMESTAMPTZ)) AS created,
       timezone('UTC', TRY_CAST(json_extract_string(n, '$.lastUpdate') AS TIMESTAMPTZ)) AS last_update,
       CASE WHEN strpos(json_extract_string(n, '$.description'), ':') > 0
            THEN regexp_replace(split_part(json_extract_string(n, '$.description'), ':', 1), '^\\s+|\\s+$', '', 'g') END AS line_name
FROM notices
"""
)

DISRUPTION_ACTIVE_INTERVALS_SQL = DISRUPTION_RECORDS_SQL.rstrip().replace(
    "\nSELECT object_key, network_id, mode, timezone('UTC', TRY_CAST(ia AS TIMESTAMPTZ)) AS ingested_at,",
    "\n, records AS (SELECT object_key, network_id, mode, timezone('UTC', TRY_CAST(ia AS TIMESTAMPTZ)) AS ingested_at,",
    1,
) + """
),
r AS (
  SELECT network_id, ingested_at, category,
         trim(regexp_replace(nfc_normalize(description), '\\s+', ' ', 'g')) AS normalized
  FROM records WHERE description IS NOT NULL AND ingested_at IS NOT NULL
),
cats AS (
  SELECT network_id, normalized, category, count(*) AS n FROM r WHERE category IS NOT NULL GROUP BY ALL
),
top AS (
  SELECT network_id, normalized, arg_min(category, (-n, category)) AS category FROM cats GROUP BY network_id, normalized
)
SELECT r.network_id, r.normalized, count(*) AS notices, count(DISTINCT r.ingested_at) AS snapshots,
       min(r.ingested_at) AS first_seen, max(r.ingested_at) AS last_seen, any_value(t.category) AS category
FROM r LEFT JOIN top t ON r.network_id = t.network_id AND r.normalized = t.normalized
GROUP BY r.network_id, r.normalized
"""


def _name_key(name):
    """Comparable form of a line name: trimmed, lower case, a trailing word "line" or "route"
    dropped (notices say "Larch Loop line" or "351 route")."""
    trimmed = F.lower(F.regexp_replace(name, r"^\s+|\s+$", ""))
    return F.regexp_replace(trimmed, r"\s+(line|route)$", "")


def disruption_notice_lines(records: DataFrame, lines: DataFrame) -> DataFrame:
    """Match each notice to the catalog lines of its network by the name before the colon.

    Names compare trimmed and case-insensitively, with a trailing word "line" or "route"
    dropped on both sides. A notice gets one row per matching line, or one row with null ``line_id`` and
    ``matched`` false. The catalog is a small dimension: adaptive execution broadcasts it when
    its measured size allows and shuffles otherwise.
    """
    catalog = lines.select(
        F.col("network_id").alias("_net"), F.col("line_id"), _name_key(F.col("line_name")).alias("_key")
    )
    notices = records.select(
        "object_key", "network_id", "ingested_at", "category", "line_name", _name_key(F.col("line_name")).alias("_key")
    )
    joined = notices.join(
        catalog, (notices["network_id"] == catalog["_net"]) & (notices["_key"] == catalog["_key"]), "left"
    )
    return joined.select(
        "object_key", "network_id", "ingested_at", "category", "line_name", "line_id",
        F.col("line_id").isNotNull().alias("matched"),
    )


DISRUPTION_NOTICE_LINES_SQL = DISRUPTION_RECORDS_SQL.rstrip().replace(
    "\nSELECT object_key, network_id, mode, timezone('UTC', TRY_CAST(ia AS TIMESTAMPTZ)) AS ingested_at,",
    "\n, records AS (SELECT object_key, network_id, mode, timezone('UTC', TRY_CAST(ia AS TIMESTAMPTZ)) AS ingested_at,",
    1,
) + """
),
keyed AS (
  SELECT *, regexp_replace(lower(regexp_replace(line_name, '^\\s+|\\s+$', '', 'g')), '\\s+(line|route)$', '') AS k FROM records
),
catalog AS (
  SELECT network_id, line_id, regexp_replace(lower(regexp_replace(line_name, '^\\s+|\\s+$', '', 'g')), '\\s+(line|route)$', '') AS k
  FROM transit_lines
)
SELECT r.object_key, r.network_id, r.ingested_at, r.category, r.line_name, c.line_id, c.line_id IS NOT NULL AS matched
FROM keyed r LEFT JOIN catalog c ON r.network_id = c.network_id AND r.k = c.k
"""
