"""Clusters: a cluster is all edges of one entity. Sizes, summaries, chart tables and the extract of
the largest cluster."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopgraph.defaults import THRESHOLD_CANDIDATES
from shopgraph.functions import bin_center
from shopgraph.operators.edges import DEFAULT_THRESHOLD, entity_counts
from shopgraph.operators.ranking import number_rows, rank_limited


def cluster_sizes(counts: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Sizes of the clusters that meet the threshold: ``entity, n``."""
    return counts.where(F.col("n") >= F.lit(threshold)).select("entity", "n")


def size_summary(sizes: DataFrame) -> DataFrame:
    """Number of clusters, smallest and largest size (0, null, null when there is none)."""
    return sizes.agg(
        F.count("*").alias("n_clusters"),
        F.min("n").cast("bigint").alias("min_size"),
        F.max("n").cast("bigint").alias("max_size"),
    )


def largest_cluster(counts: DataFrame) -> DataFrame:
    """The entity with the most edges, ties to the greatest entity text; no row without edges."""
    return counts.orderBy(F.desc("n"), F.desc("entity")).limit(1).select("entity", "n")


def size_histogram(sizes: DataFrame, width: float = 5000) -> DataFrame:
    """Clusters per fixed-width size bin, keyed by bin centre; empty bins are absent."""
    return sizes.groupBy(bin_center("n", width).alias("bin_center")).agg(F.count("*").alias("n"))


def bar_series(sizes: DataFrame) -> DataFrame:
    """One bar per cluster, 0-based ``position`` in ascending size order (ties by entity)."""
    positioned = number_rows(sizes, [F.col("n"), F.col("entity")], "position", start=0)
    return positioned.select(F.col("position").cast("int").alias("position"), "entity", "n")


def viz_edges(edges: DataFrame, threshold: int = DEFAULT_THRESHOLD, k: int = 500, counts: DataFrame | None = None) -> DataFrame:
    """First ``k`` edges, by member text, of the largest cluster when that cluster meets the threshold.

    The largest cluster is a one-row table, so the semi join broadcasts a single key.
    """
    counts = counts if counts is not None else entity_counts(edges)
    largest = largest_cluster(counts).where(F.col("n") >= F.lit(threshold)).select("entity")
    members = edges.join(F.broadcast(largest), "entity", "left_semi")
    ranked = rank_limited(members, [F.col("member")], k, name="position")
    return ranked.select("position", "entity", "member")


def hub_spoke_layout(extract: DataFrame) -> DataFrame:
    """Picture table for an extract ``(position, entity, member)``: hub at the origin, spokes on the
    unit circle at angle ``2*pi*(i-1)/k``, coordinates rounded to 6 decimals."""
    per_entity = Window.partitionBy("entity")
    spokes = extract.withColumn("_k", F.count("*").over(per_entity)).select(
        F.col("position").cast("int").alias("position"),
        "entity",
        F.col("member").alias("node"),
        F.lit("spoke").alias("kind"),
        (F.lit(2 * math.pi) * (F.col("position") - 1) / F.col("_k")).alias("_angle"),
    )
    spokes = spokes.select(
        "position", "entity", "node", "kind",
        (F.round(F.cos("_angle"), 6) + F.lit(0.0)).alias("x"),
        (F.round(F.sin("_angle"), 6) + F.lit(0.0)).alias("y"),
    )
    hubs = extract.select("entity").distinct().select(
        F.lit(0).alias("position"), "entity", F.col("entity").alias("node"), F.lit("hub").alias("kind"),
        F.lit(0.0).alias("x"), F.lit(0.0).alias("y"),
    )
    return hubs.unionByName(spokes)


def threshold_sweep(counts: DataFrame, thresholds: tuple[int, ...] = THRESHOLD_CANDIDATES) -> DataFrame:
    """Categories and edges surviving each candidate threshold, from one pass over the counts."""
    aggs = []
    for i, t in enumerate(thresholds):
        passes = F.col("n") >= F.lit(t)
        aggs.append(F.count(F.when(passes, 1)).alias(f"k{i}"))
        aggs.append(F.coalesce(F.sum(F.when(passes, F.col("n"))), F.lit(0)).cast("bigint").alias(f"e{i}"))
    wide = counts.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(t).cast("bigint").alias("threshold"), F.col(f"k{i}").cast("bigint").alias("n_kept"), F.col(f"e{i}").alias("edges_kept"))
            for i, t in enumerate(thresholds)
        ]
    )
    return wide.select(F.inline(rows))
