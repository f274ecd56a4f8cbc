"""Orderings, positions, top-k lists, set differences and reproducible sampling.

Positions over data of any size are computed without a single-partition window: the data is range
partitioned by the sort key, each partition's row count is taken (one small row per partition), and a
running offset over those counts turns the partition-local sequence into a global 1-based position.
Top-k lists use ``orderBy().limit()`` which Spark plans as a distributed ``TakeOrderedAndProject``; only
the k survivors are numbered.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopgraph.operators.sizing import materialize

_PARTITION_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33


def number_rows(df: DataFrame, order_by: list[Column], name: str = "position", start: int = 1) -> DataFrame:
    """Add consecutive positions in ``order_by`` order, computed in parallel.

    Rows that tie on every sort key are interchangeable only if they are identical, so callers pass a
    key that orders all distinguishable rows. The sorted rows are written once with their sequence
    ids, so the per-partition counts and the numbering read the very same ids, however the adaptive
    planner would have read the sort's shuffle for each of them.
    """
    ordered = materialize(df.orderBy(*order_by).withColumn("_seq", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright(F.col("_seq"), _PARTITION_BITS)
    sizes = ordered.groupBy(part.alias("_part")).agg(
        F.count("*").alias("_size"), F.min("_seq").alias("_first")
    )
    # One row per partition: the window below sees as many rows as there are partitions.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    joined = ordered.join(F.broadcast(offsets), part == F.col("_part"))
    position = F.col("_offset") + (F.col("_seq") - F.col("_first")) + F.lit(start)
    return joined.withColumn(name, position.cast("bigint")).drop("_seq", "_part", "_first", "_offset")


def rank_limited(df: DataFrame, order_by: list[Column], k: int, name: str = "rank") -> DataFrame:
    """First ``k`` rows in ``order_by`` order with a 1-based ``name`` column (k is small)."""
    top = df.orderBy(*order_by).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order_by)).cast("int"))


def top_rows(df: DataFrame, value: str, ident: str, k: int = 20) -> DataFrame:
    """The ``k`` rows with the highest ``value`` (nulls last), ties by ``ident`` ascending as text."""
    order = [F.desc_nulls_last(value), F.asc_nulls_last(ident)]
    return rank_limited(df.select(ident, value), order, k).select("rank", ident, value)


def top_rows_per_group(df: DataFrame, group: str, value: str, ident: str, k: int = 20) -> DataFrame:
    """The ``k`` highest rows of every group.

    ``row_number() <= k`` lets Spark insert a partial group limit before the shuffle, so a group holding
    a large share of the rows ships at most ``k`` rows per input partition.
    """
    w = Window.partitionBy(group).orderBy(F.desc_nulls_last(value), F.asc_nulls_last(ident))
    ranked = df.select(group, ident, value).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(group, F.col("rank").cast("int").alias("rank"), ident, value)


def top_members(edges: DataFrame, k: int = 30) -> DataFrame:
    """The ``k`` members with the most edges, ties by descending member text: ``rank, member, n``."""
    return top_degrees(edges.groupBy("member").agg(F.count("*").alias("n")), k)


def top_degrees(degrees: DataFrame, k: int = 30) -> DataFrame:
    """``top_members`` from edges already counted per member (``member, n``)."""
    return rank_limited(degrees, [F.desc("n"), F.desc("member")], k).select("rank", "member", "n")


def symmetric_diff(left: DataFrame, right: DataFrame, key: str, labels: tuple[str, str]) -> DataFrame:
    """Keys found on exactly one side, with ``side`` naming the side that holds them."""
    lhs = left.select(key).distinct().withColumn("_l", F.lit(True))
    rhs = right.select(key).distinct().withColumn("_r", F.lit(True))
    both = lhs.join(rhs, key, "full_outer")
    return both.where(F.col("_l").isNull() | F.col("_r").isNull()).select(
        key, F.when(F.col("_l").isNotNull(), F.lit(labels[0])).otherwise(F.lit(labels[1])).alias("side")
    )


# Rows are dealt to this many buckets to find the drawn ones; also the most counts that reach the driver.
SAMPLE_BUCKETS = 1 << 16


def sample_rows(df: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows drawn uniformly without replacement; same seed, same rows.

    All rows have a place in an order that only the seed and their content decide: by a hash bucket, then by
    content. The seed draws ``n`` of these places. Counting the buckets tells which of them hold drawn places;
    only their rows, a small share of a large table, are grouped and ranked. Identical rows are one group with
    as many places as there are copies, so a heavily repeated row costs one row of work per task.
    """
    cols = df.columns
    nulls = F.array(*(F.col(c).isNull() for c in cols))  # the hash itself skips nulls, wherever they stand
    placed = df.withColumn("_bucket", F.pmod(F.xxhash64(F.lit(seed), nulls, *cols), F.lit(SAMPLE_BUCKETS)).cast("int"))
    sizes = sorted(placed.groupBy("_bucket").count().collect())
    places = iter(sorted(random.Random(seed).sample(range(total := sum(size for _, size in sizes)), min(n, total))))
    drawn, before, place = [], 0, next(places, None)
    for bucket, size in sizes:
        while place is not None and place < before + size:
            drawn.append((bucket, place - before))
            place = next(places, None)
        before += size
    picks = F.broadcast(df.sparkSession.createDataFrame(drawn, "_bucket int, _place long"))  # n rows
    groups = placed.join(picks, "_bucket", "left_semi").groupBy("_bucket", *cols).agg(F.count("*").alias("_copies"))
    upto = F.sum("_copies").over(Window.partitionBy("_bucket").orderBy(*cols).rowsBetween(Window.unboundedPreceding, 0))
    inside = (F.col("_place") < F.col("_upto")) & (F.col("_place") >= F.col("_upto") - F.col("_copies"))
    return groups.withColumn("_upto", upto).join(picks, "_bucket").where(inside).select(*cols)
