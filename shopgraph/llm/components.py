"""Connected components of a graph held as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgraph.session import Scratch


def components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """``(id, component)``: the smallest id reachable from every id that has an edge.

    ``edges`` has columns ``a`` and ``b``. Each round gives every id the smallest label among its
    neighbours and then follows labels one step further, so the reach of a label about doubles; all state
    is in written tables. A hub with very many edges is reduced before the shuffle by the partial minimum.
    """
    both = scratch.write(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b"))
    labels = scratch.write(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("a")).alias("label")))
    while True:
        seen = labels.select(F.col("id").alias("b"), F.col("label").alias("near"))
        nearest = both.join(seen, "b").groupBy(F.col("a").alias("id")).agg(F.min("near").alias("near"))
        nearer = labels.join(nearest, "id").select(
            "id", F.least("label", "near").alias("step"), F.col("label").alias("old"))
        onward = labels.select(F.col("id").alias("step"), F.col("label").alias("onward"))
        moved = scratch.write(nearer.join(onward, "step").select(
            "id", F.least("step", "onward").alias("label"), "old"))
        labels = moved.select("id", "label")
        if moved.where("label <> old").isEmpty():
            return labels.withColumnRenamed("label", "component")
