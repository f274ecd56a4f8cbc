"""Join helpers that decide on broadcasting from a measured size, never from a guess."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgraph.session import work_dir

# A key set up to this many rows is shipped to every task; above it the join shuffles by key.
BROADCAST_ROW_LIMIT = 200_000


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Compute a derived table once, write it as Parquet in the shared checkpoint folder, read it back.

    The written table survives executor loss and cuts the lineage, so it is not recomputed by each
    consumer; Parquet keeps it columnar and compressed.
    """
    spark = df.sparkSession
    path = work_dir(spark, f"materialized-{name}")
    df.write.parquet(path)
    return spark.read.parquet(path)


def semi_join_checked(big: DataFrame, keys: DataFrame, on: list[str], row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``big LEFT SEMI JOIN keys``: broadcast when the measured key set is small, shuffle otherwise."""
    keys = materialize(keys.select(*on).distinct())
    if keys.count() <= row_limit:
        return big.join(F.broadcast(keys), on, "left_semi")
    return big.join(keys, on, "left_semi")


# A key whose side of a join holds at least this many rows is joined separately (see skew_split_join).
HOT_KEY_ROWS = 1_000_000


def skew_split_join(big: DataFrame, small: DataFrame, on: str, hot_rows: int = HOT_KEY_ROWS,
                    row_limit: int = BROADCAST_ROW_LIMIT, big_rows_at_most: int | None = None) -> DataFrame:
    """Inner equi-join of ``big`` and ``small`` on ``on`` that does not funnel a hot key into one task.

    Keys holding ``hot_rows`` or more rows of ``big`` are found first (one small aggregate). Their
    rows of ``small`` - few per key - are broadcast and joined to ``big`` without any shuffle of
    ``big``; the remaining keys take an ordinary shuffled join. When the hot part of ``small`` is too
    large to ship, the hot keys are instead salted: ``big`` rows are spread over ``salts`` buckets and
    the matching ``small`` rows are copied into each bucket. A caller that knows ``big`` holds fewer
    than ``hot_rows`` rows in all (``big_rows_at_most``) skips the search: no key can be hot.
    """
    if big_rows_at_most is not None and big_rows_at_most < hot_rows:
        return big.join(small, on)
    per_key = big.groupBy(on).agg(F.count("*").alias("_rows"))
    hot = materialize(per_key.where(F.col("_rows") >= F.lit(hot_rows)).select(on), "hot-keys")
    if hot.count() == 0:
        return big.join(small, on)
    cold_big = big.join(F.broadcast(hot), on, "left_anti")
    cold_small = small.join(F.broadcast(hot), on, "left_anti")
    hot_small = materialize(small.join(F.broadcast(hot), on, "left_semi"), "hot-rows")
    hot_big = big.join(F.broadcast(hot), on, "left_semi")
    if hot_small.count() <= row_limit:
        hot_part = hot_big.join(F.broadcast(hot_small), on)
    else:
        salts = 64
        salted_big = hot_big.withColumn("_salt", F.pmod(F.xxhash64(*big.columns), F.lit(salts)))
        salted_small = hot_small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        hot_part = salted_big.join(salted_small, [on, "_salt"]).drop("_salt")
    return cold_big.join(cold_small, on).unionByName(hot_part)
