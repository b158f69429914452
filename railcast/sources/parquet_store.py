"""Writing and reading date-partitioned Parquet tables (the Silver layer and marts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_date_partition(df: DataFrame, table_path: str, date: str, column: str = "partition_date") -> int:
    """Replace partition ``date`` of the table with ``df`` and return the number of rows written.

    Writing straight into the partition folder in overwrite mode replaces only that partition, and
    an empty result still leaves the partition present and empty. The count is observed on the
    write itself, so the rows are computed once.
    """
    observation = Observation(f"rows_{column}")
    observed = df.drop(column).observe(observation, F.count(F.lit(1)).alias("rows"))
    observed.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/{column}={date}")
    return int(observation.get.get("rows", 0))


def write_date_partitions(df: DataFrame, table_path: str, column: str = "partition_date") -> list[str]:
    """Write ``df`` partitioned by ``column``, replacing only the partitions present in ``df``; return their values.

    Rows are rebalanced by ``column`` first, so a small date gets one file and a large one is split.
    """
    observation = Observation(f"values_{column}")
    (
        df.hint("rebalance", F.col(column))
        .observe(observation, F.collect_set(column).alias("values"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(table_path)
    )
    return sorted(observation.get.get("values") or [])


def replace_dates(df: DataFrame, table_path: str, dates, column: str = "partition_date") -> None:
    """Replace the partitions ``dates`` with ``df`` in one job. Those that ``df`` has no rows for become empty."""
    filled = write_date_partitions(df, table_path, column)
    for date in sorted(set(dates).difference(filled)):
        write_date_partition(df.limit(0), table_path, date, column)


def read_partitioned(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned table with its fixed schema, so the partition column stays text."""
    return spark.read.schema(schema).option("basePath", table_path).parquet(table_path)


def partition_counts(spark: SparkSession, table_path: str, schema: T.StructType, column: str = "partition_date") -> DataFrame:
    return read_partitioned(spark, table_path, schema).groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
