"""Approximate answers with stated error bounds, for when an exact answer costs a full shuffle.

* Distinct customers per category: a theta sketch, which is exact up to its number of entries and beyond
  them has a relative standard deviation of 0.8%, comfortably inside a 5% bound.
* Most frequent customers: Spark's ``approx_top_k``, a mergeable summary of a bounded number of counters
  per task instead of one shuffled row per distinct member. Counts are exact while the distinct members
  fit in the counters.
* Median per kept category: the lower median from the exact radix selection of ``operators.stats`` -
  an amount that occurs in the data, with zero rank error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgraph.operators.ranking import rank_limited
from shopgraph.operators.sizing import materialize
from shopgraph.operators.stats import null_safe_join, edge_outcomes, weighted_median

# Members that a summary tracks at once.
MOST_COUNTERS = 10_000
# Distinct members that a sketch counts exactly, as a power of two.
LOG2_ENTRIES = 14


def approx_distinct_members(edges: DataFrame, log2_entries: int = LOG2_ENTRIES) -> DataFrame:
    """Approximate distinct members per entity: ``entity, approx_customers``."""
    sketch = F.theta_sketch_agg("member", log2_entries)
    return edges.groupBy("entity").agg(F.theta_sketch_estimate(sketch).cast("bigint").alias("approx_customers"))


def approx_top_members(edges: DataFrame, top: int = 30, counters: int = MOST_COUNTERS) -> DataFrame:
    """Approximate ``top`` most frequent members, fewer only if there are fewer: ``rank, member, n_est``."""
    summary = edges.where(F.col("member").isNotNull()).agg(F.expr(f"approx_top_k(member, {top}, {counters})").alias("found"))
    estimates = summary.select(F.inline("found")).toDF("member", "n_est")
    return rank_limited(estimates, [F.desc("n_est"), F.desc("member")], top).select("rank", "member", "n_est")


def approx_cluster_median(records: DataFrame, threshold: int = 50) -> DataFrame:
    """Per kept category: exact pair count and a median amount drawn from the data."""
    pairs = edge_outcomes(records, threshold).where(F.col("amount").isNotNull())
    pairs = materialize(pairs, "cluster-pairs")  # both figures come from it, and the customer join runs once
    totals = pairs.groupBy("entity").agg(F.sum("n_pairs").cast("bigint").alias("n"))
    med = weighted_median(pairs, ["entity"], "amount", "n_pairs", lower=True, materialized=True)
    return null_safe_join(totals, med, ["entity"]).select(
        "entity", "n", F.col("median").alias("approx_median")
    )
