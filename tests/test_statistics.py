"""Exact medians and customer-joined pair statistics against brute force."""

import statistics
from decimal import Decimal

import numpy as np
import pytest

from shopgraph.operators import stats
from shopgraph.sources.tables import PURCHASE_RECORDS_SCHEMA


def _median_rows(spark, values):
    rows = [(g, Decimal(v) if v is not None else None, w) for g, v, w in values]
    return spark.createDataFrame(rows, "g string, v decimal(18,2), w bigint")


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_weighted_median_matches_expansion(spark, seed):
    rng = np.random.default_rng(seed)
    values = []
    for g in ["a", "b", None, "wide"]:
        for _ in range(int(rng.integers(1, 40))):
            scale = 1e9 if g == "wide" else 500
            v = f"{rng.uniform(-scale, scale):.2f}"
            values.append((g, v, int(rng.integers(1, 5))))
    df = _median_rows(spark, values)
    got = {r.g: r.median for r in stats.weighted_median(df, ["g"], "v", "w").collect()}
    for g in {v[0] for v in values}:
        expanded = [float(v) for gg, v, w in values if gg == g for _ in range(w)]
        assert got[g] == pytest.approx(statistics.median(expanded), abs=1e-6)


def test_lower_median_is_a_value(spark):
    df = _median_rows(spark, [("a", "1.00", 1), ("a", "2.00", 1), ("a", "7.50", 1), ("a", "9.00", 1)])
    assert stats.weighted_median(df, ["g"], "v", "w", lower=True).collect()[0].median == 2.0
    assert stats.weighted_median(df, ["g"], "v", "w").collect()[0].median == 4.75


def test_group_stats_even_and_negative(spark):
    df = _median_rows(spark, [("x", "-5.00", 1), ("x", "0.01", 1), ("x", "0.02", 1), ("x", None, 1), ("y", None, 1)])
    rows = stats.group_stats(df.drop("w"), ["g"], "v").collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.g, r.n, r.median, r.min, r.max) == ("x", 3, 0.01, -5.0, 0.02)
    assert r.mean == pytest.approx((-5.0 + 0.03) / 3)


def _records(spark, rows):
    full = []
    for i, (cid, amount, category) in enumerate(rows):
        full.append((cid, None, None, None, None, None, None, None, amount, category, None, None, "f.csv", i + 2, None))
    return spark.createDataFrame(full, PURCHASE_RECORDS_SCHEMA)


def test_cluster_outcomes_multiply_repeated_customers(spark):
    # Made-up rows: customer 1 has two categories, an unreadable amount and a repeated row.
    rows = [
        ("1", "10", "Home Goods"), ("1", "30", "Home Office"), ("2", "20", "Home Goods"),
        ("3", "NA", "Books"), ("4", "40", "Books"), ("1", "10", "Home Goods"), ("", "5", "Books"),
    ]
    df = _records(spark, rows)
    got = {r.entity: r for r in stats.cluster_outcomes(df, threshold=1).collect()}
    # Brute force: every edge with every row of the same customer.
    edges = [(c, cid) for cid, _, c in rows if c and cid]
    pairs = {}
    for entity, member in edges:
        for cid, amount, _ in rows:
            if cid == member and amount.replace(".", "").lstrip("-").isdigit():
                pairs.setdefault(entity, []).append(float(amount))
    assert set(got) == set(pairs)
    for entity, amounts in pairs.items():
        assert got[entity].n == len(amounts)
        assert got[entity].mean == pytest.approx(sum(amounts) / len(amounts))
        assert got[entity].median == pytest.approx(statistics.median(amounts))
        assert (got[entity].min, got[entity].max) == (min(amounts), max(amounts))


def test_threshold_boundary_is_kept(spark):
    rows = [("1", "1", "A")] * 3 + [("2", "2", "B")] * 2
    got = {r.entity for r in stats.cluster_outcomes(_records(spark, rows), threshold=3).collect()}
    assert got == {"A"}


def test_hot_customer_split_gives_the_same_pairs(spark, data_root):
    from shopgraph.sources.tables import purchase_records

    records = purchase_records(spark, f"{data_root}/sf0.001")
    counts = stats.purchase_counts(records)
    em, ma = stats.edge_member_counts(counts), stats.member_amounts(counts)
    plain = sorted([tuple(r) for r in stats.pair_amounts(em, ma, hot_rows=10**12).collect()], key=repr)
    split = sorted([tuple(r) for r in stats.pair_amounts(em, ma, hot_rows=20).collect()], key=repr)
    assert plain == split


def test_skew_split_join_salted_path(spark):
    from shopgraph.operators.sizing import skew_split_join

    big = spark.createDataFrame([("hot", i) for i in range(300)] + [("cold", 1), ("cold", 2), ("x", 3)], "k string, v int")
    small = spark.createDataFrame([("hot", "a"), ("hot", "b"), ("cold", "c")], "k string, w string")
    expected = sorted(tuple(r) for r in big.join(small, "k").collect())
    for row_limit in (0, 100):
        got = sorted(tuple(r) for r in skew_split_join(big, small, "k", hot_rows=100, row_limit=row_limit).collect())
        assert got == expected
