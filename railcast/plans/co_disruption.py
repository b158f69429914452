"""Lines that tend to be disrupted together, as connected components per network."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railcast.session import new_run_dir

#: Lines of a network in a block; two blocks meet in a task.
BLOCK = 2048


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def disrupted_hours(status: DataFrame) -> DataFrame:
    """Per network and line, the UTC hours (since 1970) with a disrupted row."""
    hour = F.floor(F.unix_seconds("ingested_at") / 3600).cast("int")
    rows = status.where(F.col("is_disrupted") & F.col("ingested_at").isNotNull())
    return rows.groupBy("network_id", "line_id").agg(F.collect_set(hour).alias("hours"))


def _joined_in_parts(lines: DataFrame, m: int) -> DataFrame:
    """Lines of a part that links connect, with the first line of each such group."""

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("line_id", ignore_index=True)
        sizes = rows["hours"].map(len).to_numpy()
        known, place = np.unique(np.concatenate(rows["hours"].to_list()), return_inverse=True)
        seen = np.zeros((len(rows), len(known)), bool)
        seen[np.repeat(np.arange(len(rows)), sizes), place] = True
        first, rest = np.arange(len(rows)), np.arange(len(rows))
        while len(rest):  # lines that are joined already are not compared again
            start, reached, rest = rest[0], [rest[0]], rest[1:]
            while reached and len(rest):
                linked = seen[np.ix_(rest, np.flatnonzero(seen[reached.pop()]))].sum(axis=1) >= m
                first[rest[linked]] = start
                reached.extend(rest[linked])
                rest = rest[~linked]
        rows["first"] = rows["line_id"].to_numpy()[first]
        return rows.loc[np.bincount(first, minlength=len(rows))[first] > 1, ["network_id", "part", "line_id", "first"]]

    return lines.groupBy("network_id", "part").applyInPandas(join, "network_id bigint, part bigint, line_id string, first string")


def co_disruption_components(status: DataFrame, m: int = 3, block: int = BLOCK) -> DataFrame:
    """Components of lines, where two lines of a network are linked if both are disrupted in at least ``m`` hours.

    One row per line with a link: network_id, line_id, component (its least line_id) and size. Lines of a network are
    dealt to blocks, and each two blocks meet in a task that compares only lines not yet joined. So a task brings one row
    per line, not one per pair, and the rows of all tasks are then joined where they name the same line.
    """
    lines = disrupted_hours(status).where(F.size("hours") >= m)
    lines = _stored(lines.withColumn("network_id", F.col("network_id").cast("bigint")), "disrupted-hours")
    blocks = lines.groupBy(F.col("network_id").alias("of")).agg(F.ceil(F.count("*") / block).alias("n"))
    own, others = F.pmod(F.xxhash64("line_id"), F.col("n")), F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1)
    parts = F.transform(others, lambda other: F.least(own, other) * F.col("n") + F.greatest(own, other))
    dealt = lines.join(blocks, F.col("network_id").eqNullSafe(F.col("of"))).select("network_id", "line_id", "hours", F.explode(parts).alias("part"))
    groups = _stored(_joined_in_parts(dealt, m).withColumn("component", F.col("first")), "co-disrupted")
    while True:
        in_group = F.min("component").over(Window.partitionBy("network_id", "part", "first"))
        of_line = F.min("least").over(Window.partitionBy("network_id", "line_id"))
        spread = _stored(groups.withColumn("least", in_group).withColumn("least", of_line), "co-disrupted")
        groups = spread.withColumn("component", F.col("least")).drop("least")
        if spread.where("least != component").isEmpty():
            break
    members = groups.select("network_id", "line_id", "component").distinct()
    sizes = members.groupBy(F.col("network_id").alias("of"), F.col("component").alias("c")).agg(F.count("*").alias("size"))
    same = F.col("network_id").eqNullSafe(F.col("of")) & (F.col("component") == F.col("c"))
    return members.join(sizes, same).select("network_id", "line_id", "component", "size")
