"""Positions, top-k lists, differences and the reproducible sample."""

import collections

from pyspark.sql import functions as F

from shopgraph.operators import ranking
from shopgraph.sources.tables import purchase_records


def test_number_rows_matches_sorted_order(spark):
    rows = [(i % 7, f"k{i:03d}") for i in range(200)]
    df = spark.createDataFrame(rows, "a int, b string").repartition(5)
    got = ranking.number_rows(df, [F.desc("a"), F.col("b")], "position").collect()
    expected = sorted(rows, key=lambda r: (-r[0], r[1]))
    by_position = sorted(got, key=lambda r: r.position)
    assert [r.position for r in by_position] == list(range(1, 201))
    assert [(r.a, r.b) for r in by_position] == expected


def test_top_members_ties_by_descending_text(spark):
    edges = spark.createDataFrame([("e", m) for m in ["10", "2", "2", "9", "10"]], "entity string, member string")
    got = [(r.rank, r.member, r.n) for r in ranking.top_members(edges, 3).collect()]
    assert got == [(1, "2", 2), (2, "10", 2), (3, "9", 1)]


def test_symmetric_diff_labels_sides(spark):
    left = spark.createDataFrame([("5",), ("7",)], "member string")
    right = spark.createDataFrame([("6",), ("7",)], "member string")
    got = {(r.member, r.side) for r in ranking.symmetric_diff(left, right, "member", ("clusters", "overall")).collect()}
    assert got == {("5", "clusters"), ("6", "overall")}


def test_sample_is_exact_reproducible_and_partition_independent(spark, data_root):
    records = purchase_records(spark, f"{data_root}/odd")
    first = ranking.sample_rows(records, 300, seed=7).collect()
    again = ranking.sample_rows(records.repartition(11), 300, seed=7).collect()
    other = ranking.sample_rows(records, 300, seed=8).collect()
    assert len(first) == 300
    assert collections.Counter(first) == collections.Counter(again)
    assert collections.Counter(first) != collections.Counter(other)
    population = collections.Counter(records.collect())
    for row, times in collections.Counter(first).items():
        assert population[row] >= times


def test_sample_of_heavily_repeated_rows(spark):
    # One row repeated 500 times and 20 distinct rows: the sample may repeat it up to its count.
    rows = [("hot", 0)] * 500 + [(f"r{i}", i) for i in range(20)]
    df = spark.createDataFrame(rows, "k string, v int")
    got = ranking.sample_rows(df, 100, seed=1).collect()
    assert len(got) == 100
    assert all(r.k == "hot" or r.v < 20 for r in got)
    assert len(ranking.sample_rows(df, 1000, seed=1).collect()) == 520
    # The hot row holds 500 of 520 rows, so most of a uniform sample is the hot row.
    assert sum(r.k == "hot" for r in got) > 80


def test_sample_keeps_rows_apart_that_differ_in_where_a_null_stands(spark):
    from shopgraph.operators.ranking import sample_rows

    rows = [(None, "a"), ("a", None), (None, None), ("a", "a")]
    drawn = sample_rows(spark.createDataFrame(rows, "x string, y string"), 4).collect()
    assert sorted(map(str, map(tuple, drawn))) == sorted(map(str, rows))


def test_every_row_is_equally_likely(spark):
    rows = spark.range(40).selectExpr("least(id, 30) AS id")  # the last ten rows are equal
    drawn = collections.Counter(r.id for seed in range(30) for r in ranking.sample_rows(rows, 8, seed).collect())
    assert sum(drawn.values()) == 240
    assert all(drawn[i] <= 18 for i in range(30)) and 35 <= drawn[30] <= 85
