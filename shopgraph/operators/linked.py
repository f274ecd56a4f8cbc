"""Two kinds of nodes and the links between them: how dense they are, and what lies close to what.

Both analyses repeat a step over the links until its result is final. Every step writes its small result to the
shared folder, so a lost executor costs one step, and the plan does not grow. The links are written once for each
kind, dealt by its nodes, so that a step shuffles only what it finds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopgraph.session import Scratch

# A walker stops before each step with this probability.
STOP = 0.15
# Scores are final when none can be off by more than this share.
TOLERANCE = 5e-4


def _densest(links: DataFrame, node: str, other: DataFrame) -> DataFrame:
    """For each node the largest k for which k linked nodes have a core of at least k.

    Linked nodes are counted by their core, so a busy node costs one row per distinct core. Their cores are few
    beside the links, so each task looks them up in a hash table and leaves its links unsorted.
    """
    counts = links.join(other.withColumnRenamed("core", "_core").hint("shuffle_hash"), [c for c in links.columns if c != node]).groupBy(node, "_core").agg(F.count("*").alias("_n"))
    at_least = F.sum("_n").over(Window.partitionBy(node).orderBy(F.desc("_core")).rowsBetween(Window.unboundedPreceding, 0))
    return counts.select(node, F.least("_core", at_least).alias("core")).groupBy(node).agg(F.max("core").alias("core"))


def core_numbers(links: DataFrame) -> DataFrame:
    """The core of every node of distinct ``links`` between two kinds, named by its columns: ``kind, node, core``.

    A node's core is the largest k for which some set of nodes contains it and links every member to at least k
    others of the set. It is found from above: the number of links bounds it, and so does the largest k for which
    k linked nodes have a bound of at least k. When no bound falls any further, all of them are exact.
    """
    a, b = links.columns
    scratch = Scratch(links.sparkSession, "cores")
    by_a = scratch.write_dealt(links, a)
    by_b = scratch.write_dealt(by_a, b)
    right = scratch.write(by_b.groupBy(b).agg(F.count("*").alias("core")))
    total = None
    while True:
        left = scratch.write(_densest(by_b, a, right))
        right = scratch.write(_densest(by_a, b, left))
        both = left.select(F.lit(a).alias("kind"), F.col(a).alias("node"), "core").unionByName(
            right.select(F.lit(b).alias("kind"), F.col(b).alias("node"), "core"))
        before, total = total, both.agg(F.sum("core")).first()[0]
        if total == before:
            return scratch.finish(both)


def closeness(links: DataFrame, start: int | None = None, stop: float = STOP, tolerance: float = TOLERANCE) -> DataFrame:
    """Where a walker over distinct ``links`` (columns: place, between) stops: ``place, score``.

    It begins at ``start``, by default the place with the most links (ties: the smallest), and before each step
    stops with probability ``stop``. A step leads over one link to a random linked node of the other kind and over
    one of its links back to a place. Scores sum to one; only places that can be reached have a row.

    After enough steps the walker is at every place in proportion to its links. What is left of the sum is
    estimated from the last step. The largest and the smallest ratio of presence to links only ever approach each
    other, which bounds the estimate's error.
    """
    place, between = links.columns
    scratch = Scratch(links.sparkSession, "closeness")
    by_place = scratch.write_dealt(links, place)
    by_between = scratch.write_dealt(by_place, between)
    degrees = scratch.write(by_place.groupBy(place).agg(F.count("*").alias("degree")))
    over = scratch.write(by_between.groupBy(between).agg(F.count("*").alias("_width")))
    if start is None:
        first = degrees.orderBy(F.desc("degree"), place).first()
        start = first[0] if first else None
    kind = links.schema[place].dataType.simpleString()
    walk = degrees.where(F.col(place) == F.lit(start).cast(kind)).select(place, "degree", F.lit(1.0).alias("now"), F.lit(stop).alias("score"))
    walk, left, reached = scratch.write(walk), 1 - stop, -1
    while True:
        ratio, tail = F.col("now") / F.col("degree"), F.col("now") * left
        n, low, high, share = walk.agg(F.count("*"), F.min(ratio), F.max(ratio), F.max(tail / (F.col("score") + tail))).first()
        if n == 0 or (n == reached and share * (high / low - 1) <= tolerance):
            return scratch.finish(walk.select(place, (F.col("score") + tail).alias("score")))
        reached = n
        middle = by_place.join(walk, place).groupBy(between).agg(F.sum(F.col("now") / F.col("degree")).alias("_now")).join(over, between)
        after = by_between.join(middle, between).groupBy(place).agg(F.sum(F.col("_now") / F.col("_width")).alias("now"))
        walk = scratch.write(after.join(degrees, place).join(walk.select(place, "score"), place, "left").select(
            place, "degree", "now", (F.coalesce("score", F.lit(0.0)) + F.col("now") * left * stop).alias("score")))
        left *= 1 - stop
