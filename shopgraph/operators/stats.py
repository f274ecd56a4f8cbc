"""Spend statistics: count, mean, exact median, minimum and maximum per group, and the
customer-joined pair tables they are computed from.

Exact weighted median without holding a group in one task
---------------------------------------------------------
Values are amounts in cents, shifted by the smallest value to be non-negative integers. The median
ranks of each group are found by radix selection over 20-bit digits, high digit first: one round per
20 bits of the value range, so one round covers spreads up to 10,485.75 currency units and two
rounds up to eleven billion. Each round sums weights per ``(group, target, digit)`` - at most
1,048,576 rows per group and target - finds the digit whose cumulative weight covers the target
rank, and narrows the candidates to that digit. After the last round the full value is known. Every
round is an ordinary aggregate, a window over the bounded digit table and an equi-join, so the work
is spread over the cluster however large or skewed a group is.

Customer-joined pairs
---------------------
The cluster outcome of a category is computed over every (edge, purchase row) pair sharing a
customer id: m edges and k rows of one customer give m*k pairs. The pairs are never materialised:
rows are counted once per ``(member, category, amount)`` (written as a table), edges are summed per
``(entity, member)`` and rows per ``(member, amount)``, the two tables are joined on member, and
``m*k`` becomes a weight. A customer holding a large share of the rows contributes one row per
distinct amount; a customer with very many distinct amounts is joined on its own against its few
broadcast ``(entity, m)`` rows (``sizing.skew_split_join``), so no task gathers its amounts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopgraph.functions import AMOUNT_TYPE, non_blank, parse_amount
from shopgraph.operators.edges import DEFAULT_THRESHOLD, entity_counts, entities_kept
from shopgraph.operators.sizing import HOT_KEY_ROWS, materialize, skew_split_join

_DIGIT_BITS = 20


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], extra: list[tuple[Column, str]] = ()) -> DataFrame:
    """Equi-join on ``keys`` treating nulls as equal; ``extra`` pairs (left column, right column name)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    cond += [lcol == renamed[f"_r_{rname}"] for lcol, rname in extra]
    joined = left.join(renamed, reduce(lambda a, b: a & b, cond))
    for c in right.columns:
        if c in keys:
            joined = joined.drop(f"_r_{c}")
        else:
            joined = joined.withColumnRenamed(f"_r_{c}", c)
    return joined


def _radix_shifts(spread: int) -> list[int]:
    """Digit shifts, high first, covering values ``0..spread`` with ``_DIGIT_BITS``-bit digits."""
    bits = max(int(spread).bit_length(), 1)
    rounds = -(-bits // _DIGIT_BITS)
    return [_DIGIT_BITS * r for r in range(rounds - 1, -1, -1)]


def weighted_median(df: DataFrame, keys: list[str], value: str, weight: str, lower: bool = False,
                    materialized: bool = False) -> DataFrame:
    """Exact median of ``value`` per group, each row counting ``weight`` times.

    Returns ``keys + [median]`` (double): the middle value, or the mean of the two middle values
    when the total weight is even; with ``lower`` the lower middle value, which always occurs in the
    data. ``value`` must be non-null DECIMAL(18,2); ``weight`` positive. Pass a compact, already
    aggregated table: it is materialised once (unless ``materialized`` says it already is) and its
    value range - one scalar - fixes how many radix rounds are needed.
    """
    cents = (F.col(value) * F.lit(100)).cast("long")
    compact = df.select(*keys, cents.alias("_cents"), F.col(weight).cast("long").alias("_w"))
    if not materialized:
        compact = materialize(compact, "median-input")
    low, high = compact.agg(F.min("_cents"), F.max("_cents")).first()
    if low is None:
        return compact.select(*keys, F.lit(None).cast("double").alias("median")).limit(0)
    base = compact.select(*keys, (F.col("_cents") - F.lit(low)).alias("_u"), "_w")
    shifts = _radix_shifts(high - low)

    # Round one: weight per top digit; the group total comes from the same window, so no separate
    # aggregate is needed. Target ranks (1-based) are the lower and the upper middle.
    top = shifts[0]
    hist = base.groupBy(*keys, F.shiftright("_u", top).alias("_d")).agg(F.sum("_w").alias("_cnt"))
    group = Window.partitionBy(*keys)
    running = group.orderBy("_d").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("_total", F.sum("_cnt").over(group)).withColumn("_cum", F.sum("_cnt").over(running))
    targets = [F.struct(F.lit(1).alias("_t"), F.shiftright(F.col("_total") + 1, 1).alias("_r"))]
    if not lower:
        targets.append(F.struct(F.lit(2).alias("_t"), (F.shiftright(F.col("_total"), 1) + 1).alias("_r")))
    hist = hist.select(*keys, "_d", "_cnt", "_cum", F.explode(F.array(*targets)).alias("_target"))
    selected = _pick(hist.select(*keys, "_d", "_cnt", "_cum", "_target._t", F.col("_target._r").alias("_r")), keys)

    for shift in shifts[1:]:
        high_bits = F.shiftright("_u", shift + _DIGIT_BITS)
        candidates = null_safe_join(base.withColumn("_high", high_bits), selected, keys, [(F.col("_high"), "_prefix")])
        digit = F.shiftright("_u", shift).bitwiseAND(F.lit((1 << _DIGIT_BITS) - 1))
        sums = candidates.groupBy(*keys, "_t", "_r", "_prefix", digit.alias("_d")).agg(F.sum("_w").alias("_cnt"))
        running = Window.partitionBy(*keys, "_t").orderBy("_d").rowsBetween(Window.unboundedPreceding, 0)
        scanned = sums.withColumn("_cum", F.sum("_cnt").over(running))
        selected = _pick(scanned, keys, prefix=True)
    found = (F.col("_prefix") + F.lit(low)).cast("decimal(20,0)") / F.lit(100)
    values = selected.select(*keys, found.alias("_v"))
    return values.groupBy(*keys).agg(F.avg(F.col("_v").cast("double")).alias("median"))


def _pick(scanned: DataFrame, keys: list[str], prefix: bool = False) -> DataFrame:
    """The digit whose cumulative weight covers each target rank, and the rank left inside it."""
    hit = (F.col("_cum") - F.col("_cnt") < F.col("_r")) & (F.col("_r") <= F.col("_cum"))
    chosen = F.shiftleft("_prefix", _DIGIT_BITS).bitwiseOR(F.col("_d")) if prefix else F.col("_d")
    return scanned.where(hit).select(
        *keys, "_t", (F.col("_r") - (F.col("_cum") - F.col("_cnt"))).alias("_r"), chosen.alias("_prefix")
    )


def group_stats(df: DataFrame, keys: list[str], value: str, weight: str | None = None) -> DataFrame:
    """Count, mean, exact median, min and max of a DECIMAL(18,2) value per group (nulls ignored).

    With ``weight`` each row stands for that many observations. Groups without a non-null value are
    absent. Output: ``keys + [n, mean, median, min, max]``, the last four as double.
    """
    rows = df.where(F.col(value).isNotNull())
    if weight is None:
        rows = rows.groupBy(*keys, value).agg(F.count("*").alias("_weight"))
        weight = "_weight"
    compact = materialize(rows.select(*keys, value, F.col(weight).cast("long").alias("_weight")), "group-stats")
    summary = compact.groupBy(*keys).agg(
        F.sum("_weight").alias("n"),
        F.sum(F.col(value) * F.col("_weight")).alias("_sum"),
        F.min(value).alias("_min"),
        F.max(value).alias("_max"),
    )
    medians = weighted_median(compact, keys, value, "_weight", materialized=True)
    joined = null_safe_join(summary, medians, keys)
    return joined.select(
        *keys,
        F.col("n").cast("bigint").alias("n"),
        (F.col("_sum").cast("double") / F.col("n")).alias("mean"),
        F.col("median").cast("double").alias("median"),
        F.col("_min").cast("double").alias("min"),
        F.col("_max").cast("double").alias("max"),
    )


def purchase_counts(rows: DataFrame, member: str = "customer_id", amount: Column | None = None) -> DataFrame:
    """Rows per ``(member, category, amount)``: one scan and one map-side combined aggregate from which
    both the edge counts and the amount multisets are derived. Batch callers write it once
    (``materialize``) so the raw rows are scanned once however many tables are derived."""
    amount = parse_amount("amount") if amount is None else amount
    return rows.groupBy(F.col(member).alias("member"), "category", amount.cast(AMOUNT_TYPE).alias("amount")).agg(
        F.count("*").alias("c")
    )


def member_amounts(counts: DataFrame) -> DataFrame:
    """Rows per ``(member, amount)``: every customer's amount multiset, null amounts included."""
    return counts.where(non_blank("member")).groupBy("member", "amount").agg(F.sum("c").alias("k"))


def edge_member_counts(counts: DataFrame, empty_entities: bool = False) -> DataFrame:
    """Edges per ``(entity, member)`` from purchase counts (both ends non-empty, or only the member)."""
    named = F.col("category").isNotNull() if empty_entities else non_blank("category")
    return counts.where(named & non_blank("member")).groupBy(F.col("category").alias("entity"), "member").agg(F.sum("c").alias("m"))


def pair_amounts(edge_counts: DataFrame, amounts: DataFrame, hot_rows: int = HOT_KEY_ROWS,
                 amounts_at_most: int | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """``(entity, amount, n_pairs)``: how many (edge, row) pairs of one customer carry each amount.

    ``by`` names columns of ``amounts`` that split the pairs further.

    A customer with ``hot_rows`` or more distinct amounts (a shared walk-in account, say) is joined
    on its own, with its few ``(entity, m)`` rows broadcast, so its amounts are never gathered in
    one task.
    """
    joined = skew_split_join(amounts, edge_counts, "member", hot_rows, big_rows_at_most=amounts_at_most)
    return joined.groupBy("entity", *by, "amount").agg(F.sum(F.col("m") * F.col("k")).cast("bigint").alias("n_pairs"))


def kept_pair_amounts(edge_counts: DataFrame, amounts: DataFrame, threshold: int | Column = DEFAULT_THRESHOLD,
                      amounts_at_most: int | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Pair multiset of the entities meeting the threshold.

    The threshold is applied to the aggregated pair table rather than to the raw edges: both inputs are
    already reduced, the kept set is computed from the same ``(entity, member)`` counts, and the
    semi join runs on a table the size of (entities x distinct amounts), whatever strategy it gets.
    """
    pairs = pair_amounts(edge_counts, amounts, amounts_at_most=amounts_at_most, by=by)
    if isinstance(threshold, int) and threshold <= 0:
        return pairs
    kept = entities_kept(edge_counts.groupBy("entity").agg(F.sum("m").alias("n")), threshold)
    return pairs.join(kept, "entity", "left_semi")


def edge_outcomes(records: DataFrame, threshold: int | Column = DEFAULT_THRESHOLD, amount: Column | None = None,
                  empty_entities: bool = False) -> DataFrame:
    """Multiset of (kept category, amount) over customer-joined pairs as ``entity, amount, n_pairs``.

    ``amount`` defaults to the parsed ``amount`` text column.
    """
    counts = materialize(purchase_counts(records, amount=amount), "purchase-counts")
    # The written table's row count comes from Parquet footers; it bounds the amounts per customer.
    return outcome_pairs(counts, threshold, counts.count(), empty_entities)


def outcome_pairs(counts: DataFrame, threshold: int | Column = DEFAULT_THRESHOLD, counts_at_most: int | None = None,
                  empty_entities: bool = False) -> DataFrame:
    """Kept pair multiset from ``(member, category, amount, c)`` purchase counts."""
    return kept_pair_amounts(edge_member_counts(counts, empty_entities), member_amounts(counts), threshold, amounts_at_most=counts_at_most)


def cluster_outcomes(records: DataFrame, threshold: int | Column = DEFAULT_THRESHOLD, amount: Column | None = None,
                     empty_entities: bool = False) -> DataFrame:
    """Per kept category: n, mean, exact median, min and max amount over customer-joined pairs."""
    pairs = edge_outcomes(records, threshold, amount, empty_entities).where(F.col("amount").isNotNull())
    return group_stats(pairs, ["entity"], "amount", "n_pairs")


def cluster_outcomes_by(records: DataFrame, column: str, threshold: int | Column = DEFAULT_THRESHOLD) -> DataFrame:
    """Cluster outcomes split by a column of the row that gives the amount (null is a group of its own).

    The threshold applies to a category's edges over all values of the column.
    """
    keys = [F.col("customer_id").alias("member"), F.col("category"), F.col(column), parse_amount("amount").alias("amount")]
    counts = materialize(records.groupBy(*keys).agg(F.count("*").alias("c")), "purchase-counts")
    readable = counts.where(non_blank("member") & F.col("amount").isNotNull())
    amounts = readable.groupBy("member", column, "amount").agg(F.sum("c").alias("k"))
    pairs = kept_pair_amounts(edge_member_counts(counts), amounts, threshold, amounts_at_most=counts.count(), by=(column,))
    return group_stats(pairs, ["entity", column], "amount", "n_pairs")


def outcomes_from_counts(counts: DataFrame, threshold: int | Column = DEFAULT_THRESHOLD) -> DataFrame:
    """Cluster outcomes from ``(member, category, amount, c)`` purchase counts.

    Used by the incremental job, whose running state is exactly this table.
    """
    pairs = outcome_pairs(counts, threshold).where(F.col("amount").isNotNull())
    return group_stats(pairs, ["entity"], "amount", "n_pairs")


def mean_size_threshold(edges: DataFrame) -> Column:
    """``ceil(edges / distinct entities)`` as a scalar column: the mean cluster size, rounded up."""
    counts = entity_counts(edges)
    return counts.select(F.ceil(F.sum("n") / F.count("*")).cast("long")).scalar()
