"""Connected components of a graph that stays in Spark throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railcast.llm.tables import written


def smallest_reachable(edges: DataFrame, values: DataFrame) -> DataFrame:
    """For each node with an edge, the smallest value in its component and a node that has it: node, value, root.

    ``edges`` (a, b) name nodes, ``values`` (node, value) gives each its value. Labels spread to neighbours, and
    each step also takes over the label of the node that a label came from, so long chains end soon.
    """
    both = written(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "links")
    labels = written(
        both.select(F.col("a").alias("node")).distinct().join(values, "node").select("node", F.struct("value", F.col("node").alias("of")).alias("label")),
        "labels",
    )
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        spread = written(labels.join(near, F.col("node") == F.col("a")).select("node", F.col("label").alias("old"), F.least("label", "near").alias("label")), "labels")
        if spread.where("label != old").isEmpty():
            return spread.select("node", "label.value", F.col("label.of").alias("root"))
        root = spread.select(F.col("node").alias("root"), F.col("label").alias("further"))
        jumped = spread.join(root, F.col("label.of") == F.col("root")).select("node", F.least("label", "further").alias("label"))
        labels = written(jumped, "labels")
