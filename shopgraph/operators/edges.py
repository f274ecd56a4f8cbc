"""The category-customer edge list and the counts and thresholds built on it.

An edge joins an entity (a product category) to a member (a customer id). Edges are a multiset: a
purchase row repeated in the input gives a repeated edge. Text is compared exactly as stored, so
"Electronics" and "electronics " are different entities and " 1234" differs from "1234".
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgraph.defaults import SUPPORT_THRESHOLD
from shopgraph.functions import non_blank
from shopgraph.operators.sizing import semi_join_checked

DEFAULT_THRESHOLD = SUPPORT_THRESHOLD


def edge_list(df: DataFrame, entity: str = "category", member: str = "customer_id", keep: tuple[str, ...] = (),
              empty_entities: bool = False) -> DataFrame:
    """One ``(entity, member)`` edge per row whose two ends are non-null and non-empty; repeats kept.

    ``keep`` names columns of the row that stay beside the edge; with ``empty_entities`` empty text is an
    entity like any other.
    """
    named = F.col(entity).isNotNull() if empty_entities else non_blank(entity)
    return df.where(named & non_blank(member)).select(
        F.col(entity).alias("entity"), F.col(member).alias("member"), *keep
    )


def entity_counts(edges: DataFrame) -> DataFrame:
    """Edges per entity (map-side combined, so a dominant entity costs one row per partition)."""
    return edges.groupBy("entity").agg(F.count("*").alias("n"))


def member_degrees(edges: DataFrame) -> DataFrame:
    """Edges per member."""
    return edges.groupBy("member").agg(F.count("*").alias("n"))


def entities_kept(counts: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Entities whose edge count reaches the support threshold (the boundary is kept)."""
    return counts.where(F.col("n") >= F.lit(threshold)).select("entity")


def threshold_edges(edges: DataFrame, threshold: int = DEFAULT_THRESHOLD, counts: DataFrame | None = None) -> DataFrame:
    """Edges of entities that meet the threshold; ``threshold=0`` keeps every edge."""
    if threshold <= 0:
        return edges
    kept = entities_kept(counts if counts is not None else entity_counts(edges), threshold)
    return semi_join_checked(edges, kept, ["entity"])


def cluster_edges(edges: DataFrame, entity: str) -> DataFrame:
    """All edges of one entity, matched exactly."""
    return edges.where(F.col("entity") == F.lit(entity))


def distinct_customers_per_entity(edges: DataFrame) -> DataFrame:
    """Per entity: edge count and exact distinct member count.

    Spark plans the distinct count as an aggregate on ``(entity, member)`` first, which spreads the
    work by member before the per-entity totals.
    """
    return edges.groupBy("entity").agg(
        F.count("*").alias("n_edges"), F.countDistinct("member").alias("n_customers")
    )


def cooccurrence(edges: DataFrame) -> DataFrame:
    """For every pair of entities, the number of distinct members linked to both.

    Members are reduced to their entity profile (the sorted set of their entities) and profiles are
    counted, so pairs are generated once per distinct profile rather than once per member; a profile
    holds at most as many entities as the vocabulary has.
    """
    profiles = (
        edges.groupBy("member")
        .agg(F.array_sort(F.collect_set("entity")).alias("profile"))
        .where(F.size("profile") >= 2)
        .groupBy("profile")
        .agg(F.count("*").alias("members"))
    )
    pairs = profiles.select(
        "members",
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(1), F.size("profile") - 1),
                    lambda i: F.transform(
                        F.slice("profile", i + 1, F.size("profile")),
                        lambda b: F.struct(F.element_at("profile", i).alias("a"), b.alias("b")),
                    ),
                )
            )
        ).alias("pair"),
    )
    return pairs.groupBy(F.col("pair.a").alias("entity_a"), F.col("pair.b").alias("entity_b")).agg(
        F.sum("members").cast("bigint").alias("n_customers")
    )
