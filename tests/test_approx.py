"""Approximate answers stay within their stated bounds."""

import pytest
from pyspark.sql import functions as F

from shopgraph.operators import approx, edges
from shopgraph.sources.tables import purchase_records


@pytest.fixture(scope="module")
def all_edges(spark, data_root):
    return edges.edge_list(purchase_records(spark, f"{data_root}/sf0.01")).cache()


def test_top_members_within_bounds(spark, all_edges):
    total = all_edges.count()
    exact = {r.member: r.n for r in edges.member_degrees(all_edges).collect()}
    top = approx.approx_top_members(all_edges.repartition(6), 30).collect()
    c30 = sorted(exact.values(), reverse=True)[29]
    assert len(top) == 30
    for r in top:
        assert abs(r.n_est - exact[r.member]) <= 0.001 * total
        assert exact[r.member] >= c30 - 0.002 * total
    listed = {r.member for r in top}
    assert all(m in listed for m, n in exact.items() if n > c30 + 0.002 * total)


def test_top_members_of_evenly_spread_edges(spark):
    even = spark.range(5000).selectExpr("'Books' AS entity", "cast(id AS string) AS member")
    assert approx.approx_top_members(even, 30).count() == 30
    assert approx.approx_top_members(even.limit(3), 30).count() == 3


def test_distinct_customers_within_five_percent(spark, all_edges):
    exact = {r.entity: r.n_customers for r in edges.distinct_customers_per_entity(all_edges).collect()}
    got = {r.entity: r.approx_customers for r in approx.approx_distinct_members(all_edges).collect()}
    assert set(got) == set(exact)
    for entity, n in exact.items():
        assert abs(got[entity] - n) <= 0.05 * n


def test_small_categories_are_counted_exactly(spark):
    small = spark.range(3000).selectExpr("id AS c", "explode(sequence(0, id % 19)) AS m", "explode(array(1, 2)) AS copy")
    edges_of = small.selectExpr("concat('c', c) AS entity", "concat(c, '-', m) AS member")
    assert {r.approx_customers - int(r.entity[1:]) % 19 for r in approx.approx_distinct_members(edges_of).collect()} == {1}


def test_approx_median_rank_error(spark, data_root):
    records = purchase_records(spark, f"{data_root}/sf0.001")
    got = approx.approx_cluster_median(records, threshold=50).collect()
    from shopgraph.operators.stats import edge_outcomes

    pairs = edge_outcomes(records, 50).where(F.col("amount").isNotNull()).collect()
    for r in got:
        rows = [(float(p.amount), p.n_pairs) for p in pairs if p.entity == r.entity]
        n = sum(w for _, w in rows)
        assert n == r.n
        below = sum(w for v, w in rows if v < r.approx_median)
        above = sum(w for v, w in rows if v > r.approx_median)
        assert below <= 0.51 * n and above <= 0.51 * n
        assert any(v == r.approx_median for v, _ in rows)
