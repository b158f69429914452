"""As-of lookup: attach to each left row the latest right row at or before its time.

Both sides are unioned per key and ordered by time; the last right row seen is carried forward
with ``last(..., ignorenulls=True)``. No join fans rows out, and each key's rows are one sorted
window, so the cost is one shuffle and one sort of both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_lookup(
    left: DataFrame,
    right: DataFrame,
    by: list[str],
    left_time: str,
    right_time: str,
    right_value: str,
    strict: bool = False,
) -> DataFrame:
    """Add ``right_value`` (a column of ``right``, usually a struct) to every ``left`` row.

    The chosen right row has the greatest ``right_time`` at or before the left row's time
    (strictly before with ``strict``). ``right`` must hold at most one row per key and time.
    Left rows with a null key or time get null.
    """
    left_cols = left.columns
    l = left.select(
        *[F.col(c) for c in left_cols],
        F.col(left_time).alias("_t"),
        F.lit(1 if strict else 2).alias("_side"),
        F.lit(None).cast(right.schema[right_value].dataType).alias("_val"),
    )
    r = right.select(
        *[F.col(k) for k in by],
        *[F.lit(None).cast(left.schema[c].dataType).alias(c) for c in left_cols if c not in by],
        F.col(right_time).alias("_t"),
        F.lit(0 if not strict else 2).alias("_side"),
        F.col(right_value).alias("_val"),
    ).select(*left_cols, "_t", "_side", "_val")
    # At equal times, right rows sort before left rows (inclusive) or after them (strict).
    w = Window.partitionBy(*by).orderBy("_t", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = l.unionByName(r).withColumn(right_value, F.last("_val", ignorenulls=True).over(w))
    keep = F.col("_side") == F.lit(1 if strict else 2)
    return both.where(keep).drop("_t", "_side", "_val")
