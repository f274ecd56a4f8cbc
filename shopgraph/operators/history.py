"""Values known at a point in time, and customers who come back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopgraph.functions import non_blank

# A customer's rows are taken in slices of this many seconds, so that a busy account is shared by many tasks.
SLICE_SECONDS = 3600


def last_known(df: DataFrame, value: str, known: Column, by: str, order: list[str], name: str,
               slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Add column ``name``: the latest known ``value`` of the same ``by`` up to and including the row.

    ``order`` starts with a timestamp. Within a time slice a window finds the value. What earlier slices knew
    comes from one small row per slice, carried forward and joined back on the keys that the window has
    already partitioned by. A row whose ``by`` is null or empty has only its own value.
    """
    start = F.floor(F.unix_micros(order[0]) / (slice_seconds * 1_000_000))
    rows = df.withColumns({"_slice": start, "_stated": F.when(known, F.col(value))})
    keys = [by, "_slice"]
    here = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    latest = F.max_by("_stated", F.when(F.col("_stated").isNotNull(), F.struct(*order))).alias("_latest")
    slices = rows.where(non_blank(by)).groupBy(*keys).agg(latest)
    before = Window.partitionBy(by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select(*keys, F.last("_latest", ignorenulls=True).over(before).alias("_before"))
    found = rows.withColumn("_here", F.last("_stated", ignorenulls=True).over(here)).join(carried, keys, "left")
    chosen = F.when(non_blank(by), F.coalesce("_here", "_before")).otherwise(F.col("_stated"))
    return found.select(*df.columns, chosen.alias(name))


def returning_members(df: DataFrame, member: str, period: str) -> DataFrame:
    """Members seen in both of two periods: ``period, later_period, n_members, n_new``.

    ``n_new`` are those whose first period is ``period``. Members with the same periods are counted together
    first, so pairs are formed once per distinct set of periods and not once per member.
    """
    sets = df.groupBy(member).agg(F.array_sort(F.collect_set(period)).alias("periods")).groupBy("periods").agg(F.count("*").alias("members"))
    firsts = sets.select("periods", "members", F.posexplode("periods").alias("at", "period"))
    pairs = firsts.select("period", "at", "members", F.explode(F.slice("periods", F.col("at") + 1, F.size("periods"))).alias("later_period"))
    return pairs.groupBy("period", "later_period").agg(
        F.sum("members").alias("n_members"), F.coalesce(F.sum(F.when(F.col("at") == 0, F.col("members"))), F.lit(0)).alias("n_new"))
