"""Reading export files from storage, and the golden profile/cluster results on a small export."""

import os

import pytest
from pyspark.sql import functions as F

from shopgraph.operators import clusters, edges, profiling, ranking, stats
from shopgraph.sources import files

GOLDEN_COLUMNS = ["customer_id", "c2", "gender", "income", "c5", "region", "c7", "c8", "amount", "category"]
# A made-up export for the test: ties, a threshold boundary at 3 and an even-sized median.
GOLDEN = """"customer_id","c2","gender","income","c5","region","c7","c8","amount","category"
1,0,"Female",40000,"x","North","x","x",100,"Electronics"
2,0,"Male",50000,"x","South","x","x",250,"Electronics"
3,0,"Female",40000,"x","North","x","x",100,"Books"
4,0,"Male",30000,"x","East","x","x",50,"Books"
5,0,"Female",70000,"x","West","x","x",400,"Electronics"
6,0,"Male",20000,"x","North","x","x",20,"Food"
7,0,"Female",60000,"x","South","x","x",250,"Clothing"
8,0,"Male",45000,"x","East","x","x",150,"Clothing"
9,0,"Female",55000,"x","North","x","x",210,"Books"
10,0,"Male",65000,"x","West","x","x",400,"Electronics"
11,0,"Female",35000,"x","South","x","x",80,"Clothing"
12,0,"Male",25000,"x","East","x","x",60,"Toys"
"""


@pytest.fixture()
def golden(spark, scratch_dir):
    path = os.path.join(scratch_dir, "golden.csv")
    with open(path, "w") as fh:
        fh.write(GOLDEN)
    typed, bad = files.read_csv_exports(spark, path, GOLDEN_COLUMNS)
    assert bad.count() == 0
    return typed.cache(), path


def test_line_numbers_per_file(spark, scratch_dir):
    for name, n in (("a.csv", 5), ("b.csv", 3)):
        with open(os.path.join(scratch_dir, name), "w") as fh:
            fh.write("".join(f"{name}-{i}\r\n" for i in range(1, n + 1)))
    got = sorted((os.path.basename(r.source_file), r.line_no, r.line) for r in files.read_text_lines(spark, scratch_dir).collect())
    expected = sorted((name, i, f"{name}-{i}\r") for name, n in (("a.csv", 5), ("b.csv", 3)) for i in range(1, n + 1))
    assert got == expected
    card = {os.path.basename(r.source_file): r for r in files.file_card(spark, scratch_dir).collect()}
    assert card["a.csv"].n_bytes == os.path.getsize(os.path.join(scratch_dir, "a.csv"))
    assert (card["a.csv"].n_lines, card["a.csv"].n_rows, card["a.csv"].header) == (5, 4, "a.csv-1\r")


def test_golden_profile(spark, golden):
    typed, path = golden
    def freq(c):
        return [(r.value, r.n) for r in profiling.ordered_frequency(typed, c).collect()]

    assert freq("gender") == [("Male", 6), ("Female", 6)]
    assert freq("category") == [("Electronics", 4), ("Clothing", 3), ("Books", 3), ("Toys", 1), ("Food", 1)]
    assert freq("region") == [("North", 4), ("South", 3), ("East", 3), ("West", 2)]
    spend = typed.select("customer_id", F.col("amount_value").alias("amount"))
    top = [(r.customer_id, float(r.amount)) for r in ranking.top_rows(spend, "amount", "customer_id", 4).orderBy("rank").collect()]
    assert top == [("10", 400.0), ("5", 400.0), ("2", 250.0), ("7", 250.0)]
    assert profiling.distinct_count(typed.select("gender", "income", "amount_value")).first().n == 11
    lines = files.read_text_lines(spark, path)
    assert profiling.count_matching_lines(lines, "female").first().n == 6
    assert profiling.exclude_lines(lines, "Electronics").count() == 8


def test_golden_clusters(spark, golden):
    typed, _ = golden
    all_edges = edges.edge_list(typed)
    counts = edges.entity_counts(all_edges)
    kept = sorted(r.entity for r in edges.entities_kept(counts, 3).collect())
    assert kept == ["Books", "Clothing", "Electronics"]
    assert edges.threshold_edges(all_edges, 3).count() == 10
    sizes = [(r.entity, r.n) for r in clusters.cluster_sizes(counts, 0).orderBy("n", "entity").collect()]
    assert sizes == [("Food", 1), ("Toys", 1), ("Books", 3), ("Clothing", 3), ("Electronics", 4)]
    summary = clusters.size_summary(clusters.cluster_sizes(counts, 0)).first()
    assert (summary.n_clusters, summary.min_size, summary.max_size) == (5, 1, 4)
    hist = sorted((r.bin_center, r.n) for r in clusters.size_histogram(clusters.cluster_sizes(counts, 0), 2).collect())
    assert hist == [(1.0, 2), (3.0, 2), (5.0, 1)]
    overall = [r.member for r in ranking.top_members(all_edges, 4).orderBy("rank").collect()]
    in_clusters = ranking.top_members(edges.threshold_edges(all_edges, 3), 4)
    assert overall == ["9", "8", "7", "6"]
    assert [r.member for r in in_clusters.orderBy("rank").collect()] == ["9", "8", "7", "5"]
    diff = {(r.member, r.side) for r in ranking.symmetric_diff(in_clusters, ranking.top_members(all_edges, 4), "member", ("clusters", "overall")).collect()}
    assert diff == {("5", "clusters"), ("6", "overall")}
    viz = [r.member for r in clusters.viz_edges(all_edges, 3, 500).orderBy("position").collect()]
    assert viz == ["1", "10", "2", "5"]
    outcomes = {r.entity: (r.n, r.mean, r.median, r.min, r.max) for r in stats.cluster_outcomes(typed, 3).collect()}
    assert outcomes == {
        "Books": (3, 120.0, 100.0, 50.0, 210.0),
        "Clothing": (3, 160.0, 150.0, 80.0, 250.0),
        "Electronics": (4, 287.5, 325.0, 100.0, 400.0),
    }


def test_jobs_over_csv_files(spark, data_root, scratch_dir):
    from shopgraph.plans import jobs

    # Rebuild export files from the raw-line table: one text file per export, lines in order.
    lines = spark.read.parquet(f"{data_root}/sf0.001/purchase_lines.parquet")
    folder = os.path.join(scratch_dir, "exports")
    os.makedirs(folder)
    for i, name in enumerate(sorted(r.source_file for r in lines.select("source_file").distinct().collect())[:3]):
        rows = lines.where(F.col("source_file") == name).orderBy("line_no").collect()
        with open(os.path.join(folder, f"export_{i}.csv"), "w", newline="") as fh:
            fh.write("".join(r.line + "\n" for r in rows))
    got = {r.output: r.n_rows for r in jobs.cluster_job_files(spark, folder, os.path.join(scratch_dir, "out"), 5).collect()}
    assert got["edges"] > 0 and got["hub_spoke_layout"] == got["viz_edges"] + 1
    profile = {r.output: r.n_rows for r in jobs.profile_job_files(spark, folder, os.path.join(scratch_dir, "p")).collect()}
    assert profile["female_count"] == 1
