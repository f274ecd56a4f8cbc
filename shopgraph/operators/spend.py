"""Totals, quantiles and comparisons of spend."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopgraph.functions import non_blank

# Size of a day's quantile summary: ranks are off by about 0.2 % of the rows, however many days are merged.
SUMMARY_ENTRIES = 2000
# Values within one such stretch are ranked by one task.
BLOCK_WIDTH = 100
# Counts per value and group that are compared at a time.
TABLE_CELLS = 1_000_000


def spend_cube(df: DataFrame, columns: list[str], customer: str = "customer_id", amount: str = "amount") -> DataFrame:
    """Rows, distinct customers and spend for all combinations of values of every subset of ``columns``.

    ``all_<column>s`` flags tell a total over a column from its null value. Rows and spend of all subsets are summed
    from those of the full combinations, which are few. For the customers, each customer's combinations are gathered
    in one row; the distinct ones of every subset are then counted at once, and never dealt out again.
    """
    flags = ["all_" + (f"{c[:-1]}ies" if c.endswith("y") else f"{c}s") for c in columns]
    subsets = [chosen for k in range(len(columns) + 1) for chosen in combinations(columns, k)]
    types = {c: df.schema[c].dataType for c in columns}

    def totalled(value, chosen):
        kept = [(value(c) if c in chosen else F.lit(None).cast(types[c])).alias(c) for c in columns]
        return F.struct(*kept, *(F.lit(c not in chosen).alias(flag) for c, flag in zip(columns, flags, strict=True)))

    sums = df.groupBy(*columns).agg(F.count("*").alias("n"), F.sum(amount).alias("spend")).select(
        F.explode(F.array(*(totalled(F.col, chosen) for chosen in subsets))).alias("key"), "n", F.lit(0).cast("long").alias("n_customers"), "spend")
    bought = df.where(non_blank(customer)).groupBy(customer).agg(F.collect_set(F.struct(*columns)).alias("bought"))
    of_subset = lambda chosen: F.transform("bought", lambda row: totalled(row.getField, chosen))
    each = [F.array_distinct(of_subset(chosen)) for chosen in subsets[:-1]] + [of_subset(subsets[-1])]
    customers = bought.select(F.explode(F.concat(*each)).alias("key")).groupBy("key").agg(F.count("*").alias("n_customers")).select(
        "key", F.lit(0).cast("long").alias("n"), "n_customers", F.lit(None).cast(sums.schema["spend"].dataType).alias("spend"))
    return sums.unionByName(customers).groupBy("key").agg(
        F.sum("n").alias("n"), F.sum("n_customers").alias("n_customers"), F.sum("spend").cast("decimal(28,2)").alias("spend")).select(
        "key.*", "n", "n_customers", "spend")


def daily_summaries(df: DataFrame, day: str, amount: str) -> DataFrame:
    """One mergeable quantile summary per day: ``day, n, summary``. Null amounts are left out."""
    stated = df.where(F.col(amount).isNotNull() & F.col(day).isNotNull())
    return stated.groupBy(F.col(day).alias("day")).agg(
        F.count("*").alias("n"), F.kll_sketch_agg_double(F.col(amount).cast("double"), SUMMARY_ENTRIES).alias("summary"))


def range_quantiles(summaries: DataFrame, ranges: DataFrame, shares: dict[str, float]) -> DataFrame:
    """Quantiles of each range ``first_day, last_day`` from the days' summaries alone, one column per share.

    Ranges without any row are left out.
    """
    days = ranges.select("first_day", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    merged = days.join(summaries, "day").groupBy("first_day", "last_day").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("summary", SUMMARY_ENTRIES).alias("summary"))
    return merged.select("first_day", "last_day", "n", *(
        F.kll_sketch_get_quantile_double("summary", F.lit(share)).alias(name) for name, share in shares.items()))


def count_below(df: DataFrame, by: list[str], value: str, count: str, name: str) -> DataFrame:
    """Add to distinct values their rank: the sum of ``count`` over smaller values of the same group.

    Each task ranks one stretch of values; the stretches' totals, few per group, give what lies before it.
    """
    df = df.withColumn("_block", F.floor(F.col(value) / BLOCK_WIDTH))
    keys = [*by, "_block"]
    before = Window.partitionBy(*by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = df.groupBy(*keys).agg(F.sum(count).alias("_total")).select(*keys, F.sum("_total").over(before).alias("_before"))
    inside = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = df.withColumn("_inside", F.sum(count).over(inside)).alias("a").join(
        blocks.alias("b"), [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys])
    total = F.coalesce("_inside", F.lit(0)) + F.coalesce("_before", F.lit(0))
    return ranked.select(*(F.col(f"a.{c}") for c in df.columns if c != "_block"), total.alias(name))


def _wins_in_block(table: pa.Table, by: str, group: str, value: str) -> pa.Table:
    """Twice the wins of each group over each later one among the values of one block, equal values one half."""
    names = pc.unique(table[group]).sort()
    code = pc.index_in(table[group], names).to_numpy()
    place = pc.rank(table[value], "ascending", tiebreaker="dense").to_numpy().astype(np.int64) - 1
    n, k = table["n"].to_numpy(), len(names)
    wins, below, step = np.zeros((k, k), np.int64), np.zeros(k, np.int64), max(1, TABLE_CELLS // k)
    for first in range(0, int(place.max()) + 1, step):
        part = (first <= place) & (place < first + step)
        counts = np.zeros((int(place[part].max()) - first + 1, k), np.int64)
        counts[place[part] - first, code[part]] = n[part]
        sums = np.cumsum(counts, axis=0)
        wins += counts.T @ (2 * (below + sums - counts) + counts)
        below += sums[-1]
    a, b = np.triu_indices(k, 1)
    same = pa.repeat(table[by][0], len(a))
    return pa.table([same, names.take(pa.array(a)), names.take(pa.array(b)), pa.array(wins[a, b])], [by, "a", "b", "wins"])


def compare_groups(df: DataFrame, by: str, group: str, value: str) -> DataFrame:
    """For each pair of groups, how often a row of the first has the larger value: ``by, a, b, n_a, n_b, p_a_more``.

    All pairs of rows count, equal values one half. Rows are counted per distinct value. Values of one stretch are
    compared by one task; of different stretches only the totals are, so neither rows nor values are ever paired.
    """
    stated = df.dropna(subset=[by, group, value])
    counts = stated.groupBy(by, group, value).agg(F.count("*").alias("n")).withColumn("_block", F.floor(F.col(value) / BLOCK_WIDTH))
    types = {c: df.schema[c].dataType.simpleString() for c in (by, group)}
    inside = counts.groupBy(by, "_block").applyInArrow(
        lambda table: _wins_in_block(table, by, group, value), f"`{by}` {types[by]}, a {types[group]}, b {types[group]}, wins long")

    totals = counts.groupBy(by, group, "_block").agg(F.sum("n").alias("n"))
    groups = totals.groupBy(by).agg(F.array_sort(F.collect_set(group)).alias("groups"))
    # Every stretch of a group takes part in each comparison with another group of the same ``by``.
    sides = totals.join(groups, by).select(by, group, "_block", "n", F.explode(F.array_remove("groups", F.col(group))).alias("other"))
    side = lambda is_side: F.coalesce(F.sum(F.when(is_side, F.col("n"))), F.lit(0))
    pairs = sides.groupBy(by, F.least(group, "other").alias("a"), F.greatest(group, "other").alias("b"), "_block").agg(
        side(F.col(group) < F.col("other")).alias("in_a"), side(F.col(group) > F.col("other")).alias("in_b"))
    before = Window.partitionBy(by, "a", "b").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    exact = lambda c: F.col(c).cast("decimal(18,0)")
    across = pairs.withColumn("below", F.coalesce(F.sum("in_b").over(before), F.lit(0))).select(
        by, "a", "b", "in_a", "in_b", (2 * exact("in_a") * exact("below")).cast("decimal(38,0)").alias("wins"))
    both = across.unionByName(inside.select(by, "a", "b", F.lit(0).alias("in_a"), F.lit(0).alias("in_b"), F.col("wins").cast("decimal(38,0)")))
    return both.groupBy(by, "a", "b").agg(
        F.sum("in_a").alias("n_a"), F.sum("in_b").alias("n_b"), F.sum("wins").cast("double").alias("wins")).select(
        by, "a", "b", "n_a", "n_b", (F.col("wins") / 2 / F.col("n_a") / F.col("n_b")).alias("p_a_more"))


def correlations(df: DataFrame, by: str, x: str, y: str) -> DataFrame:
    """Linear and rank correlation of two number columns per group: ``by, n, pearson, spearman``.

    Equal values share the mean of their ranks. Null where a column has one distinct value only.
    """
    counts = df.groupBy(by, x, y).agg(F.count("*").alias("n"))
    for column in (x, y):
        single = counts.groupBy(by, column).agg(F.sum("n").alias("_n"))
        rank = (F.col("_below") + (F.col("_n") + 1) / 2).alias("_rank")
        ranks = count_below(single, [by], column, "_n", "_below").select(F.col(by).alias("_by"), F.col(column).alias("_value"), rank)
        counts = counts.join(ranks, counts[by].eqNullSafe(F.col("_by")) & (counts[column] == F.col("_value"))).drop("_by", "_value").withColumnRenamed(
            "_rank", f"_rank_{column}")
    columns = [x, y, f"_rank_{x}", f"_rank_{y}"]
    means = counts.groupBy(by).agg(*((F.sum(F.col(c).cast("double") * F.col("n")) / F.sum("n")).alias(f"_mean_{c}") for c in columns)).withColumnRenamed(by, "_by")
    centred = counts.join(means, counts[by].eqNullSafe(F.col("_by")))
    off = lambda c: F.col(c).cast("double") - F.col(f"_mean_{c}")

    def correlation(a: str, b: str):
        moment = lambda p, q: F.sum(off(p) * off(q) * F.col("n"))
        varied = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        return F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), moment(a, b) / F.sqrt(moment(a, a)) / F.sqrt(moment(b, b)))))

    return centred.groupBy(by).agg(F.sum("n").alias("n"), correlation(x, y).alias("pearson"), correlation(*columns[2:]).alias("spearman"))
