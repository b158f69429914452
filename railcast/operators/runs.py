"""Runs ("gaps and islands") over ordered rows of a key, with window functions.

Each key's rows are ordered; a run is a maximal stretch of consecutive rows that share a value.
The rows of one key meet in one task, so keys must be small groups (such as one line's
snapshots over time), never raw high-volume rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_runs(df: DataFrame, keys, order: Column, value: Column, run_col: str = "run_id") -> DataFrame:
    """Add ``run_col``: a per-key counter that increases whenever ``value`` differs from the
    previous row's (null equals null)."""
    w = Window.partitionBy(*keys).orderBy(order)
    prev = F.lag(value).over(w)
    first = F.row_number().over(w) == 1
    changed = F.when(first, F.lit(1)).when(~value.eqNullSafe(prev), F.lit(1)).otherwise(F.lit(0))
    return df.withColumn("_changed", changed).withColumn(
        run_col, F.sum("_changed").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).drop("_changed")


def number_consecutive(df: DataFrame, keys, step_index: Column, run_col: str = "run_id") -> DataFrame:
    """Add ``run_col`` for rows whose integer ``step_index`` follows the previous one by exactly 1.

    Rows with ``step_index - row_number`` equal belong to the same run.
    """
    w = Window.partitionBy(*keys).orderBy(step_index)
    return df.withColumn(run_col, step_index - F.row_number().over(w))
