"""Components of similar items from shared buckets.

In each bucket one hub is compared with the other members, so that a round compares at most as many pairs
as there are entries. The hub is the member that meets most others, the middle of a group of variants. This
joins most groups cheaply, but a star misses a link between two members that both differ from the hub.
After ``STAR_ROUNDS`` rounds, each with new hubs, the buckets whose members are still in several components
are therefore compared in full: their members are dealt over blocks, and every pair of blocks is one piece
of work, so that no task holds a whole large bucket and no pair becomes a row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgraph.llm.components import components
from shopgraph.operators.sizing import semi_join_checked
from shopgraph.session import Scratch

STAR_ROUNDS = 3
# Members of a large bucket, and bytes of their values, that a block has on average at most.
BLOCK_ITEMS, BLOCK_BYTES = 512, 16 << 20
# Ids, of eight bytes each, that are broadcast at most.
SENT_IDS = 2_000_000


def shared_entries(entries: DataFrame, scratch: Scratch) -> DataFrame:
    """The rows of ``entries`` (``bucket``, ``id``) whose bucket has several ids, with the id's ``weight``.

    The weight counts whom an item meets in its buckets: the middle of a group of variants has the most.
    """
    shared = entries.groupBy("bucket").agg(F.count("*").alias("size"), F.min("id").alias("low"), F.max("id").alias("high"))
    met = scratch.write(entries.join(shared.where("low <> high").select("bucket", "size"), "bucket").distinct())
    return scratch.write(met.join(met.groupBy("id").agg(F.sum("size").alias("weight")), "id").select("bucket", "id", "weight"))


def rows_of(rows: DataFrame, entries: DataFrame) -> DataFrame:
    """The rows whose ``id`` has an entry. Up to ``SENT_IDS`` ids are sent to the tasks, so that texts need no shuffle."""
    return semi_join_checked(rows, entries.select("id"), ["id"], SENT_IDS)


def links_left(entries: DataFrame, values: DataFrame, similar: Callable[[bytes, bytes], bool],
               candidates: Callable[[list[bytes]], Callable[[int], np.ndarray]]) -> DataFrame:
    """Links ``(a, b)`` that join all similar items of a bucket which are in different components so far."""

    def compare(table: pa.Table) -> pa.Table:
        ids, part, component = (table.column(c).to_numpy().copy() for c in ("id", "part", "component"))
        values, found = table.column("value").to_pylist(), []
        across = table.column("low")[0] != table.column("high")[0]
        maybe = candidates(values)
        for i in range(len(ids) - 1):
            others = component[i + 1:] != component[i]
            if across:  # pairs within a block are compared where the block meets itself
                others &= part[i + 1:] != part[i]
            if not others.any():
                continue
            for j in np.flatnonzero(others & maybe(i)[i + 1:]) + i + 1:
                if component[i] != component[j] and similar(values[i], values[j]):
                    found.append((min(ids[i], ids[j]), max(ids[i], ids[j])))
                    component[component == component[j]] = component[i]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    sizes = entries.join(values.select("id", F.octet_length("value").alias("bytes")), "id").groupBy("bucket").agg(
        F.count("*").alias("n"), F.sum("bytes").alias("bytes"), F.bit_xor(F.xxhash64("id")).alias("digest1"),
        F.bit_xor(F.xxhash64("id", F.lit(1))).alias("digest2"))
    # Of buckets with the same members one is enough.
    sizes = sizes.groupBy("n", "bytes", "digest1", "digest2").agg(F.min("bucket").alias("bucket")).select(
        "bucket", F.ceil(F.greatest(F.col("n") / BLOCK_ITEMS, F.col("bytes") / BLOCK_BYTES, F.lit(1.0))).alias("parts"))
    dealt = entries.join(sizes, "bucket").withColumn("part", F.pmod(F.xxhash64("id"), "parts")).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    return dealt.select("bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                        "part", "id", "component").join(values, "id").groupBy("bucket", "low", "high").applyInArrow(
                            compare, "a long, b long")


def similar_components(entries: DataFrame, values: DataFrame, similar: Callable[[bytes, bytes], bool],
                       candidates: Callable[[list[bytes]], Callable[[int], np.ndarray]], scratch: Scratch) -> DataFrame:
    """``(id, component)`` of all items that are similar to another one; the component is its smallest id.

    ``entries`` comes from ``shared_entries``; ``values`` has the ``value`` (binary) of each of its ids, and
    ``similar`` compares two of them. ``candidates`` prepares a list of values for a quick test: it returns a
    function that marks, for the value at a place, all values that may be similar to it. Items that share a
    bucket and are similar are always in one component; items without a common bucket are not compared.
    """

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = [similar(a.as_buffer(), b.as_buffer()) for a, b in zip(batch.column(2), batch.column(3), strict=True)]
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(linked, pa.bool_()))

    value_of = lambda side: values.select(F.col("id").alias(side), F.col("value").alias(f"{side}_value"))
    # Every entry carries the component that its item is in so far, at first its own id.
    entries = entries.withColumn("component", F.col("id"))
    links = labels = entries.sparkSession.createDataFrame([], "a long, b long")
    labels = labels.toDF("id", "component")
    for _ in range(STAR_ROUNDS):
        if entries.isEmpty():
            return labels
        hubs = scratch.write(entries.groupBy("bucket").agg(F.max_by(
            F.struct("id", "component"), F.struct("weight", -F.col("id"))).alias("hub")).select("bucket", "hub.*"))
        pairs = entries.alias("s").join(hubs.alias("h"), "bucket").where("s.component <> h.component").select(
            F.least("s.id", "h.id").alias("a"), F.greatest("s.id", "h.id").alias("b")).distinct()
        found = scratch.write(pairs.join(value_of("b"), "b").join(value_of("a"), "a").select(
            "a", "b", "a_value", "b_value").mapInArrow(confirm, "a long, b long"))
        if not found.isEmpty():
            links = links.union(found)
            labels = components(links, scratch)
        # A hub has now met its whole bucket; a bucket within one component holds no news.
        left = entries.drop("component").join(hubs.select("bucket", "id"), ["bucket", "id"], "left_anti").join(
            labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
        mixed = left.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where(
            "low <> high").select("bucket")
        entries = scratch.write(left.join(mixed, "bucket", "left_semi"))
    found = scratch.write(links_left(entries, values, similar, candidates))
    return labels if found.isEmpty() else components(links.union(found), scratch)
