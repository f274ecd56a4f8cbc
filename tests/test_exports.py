"""Jobs over export files of different widths, the summary log and the combined purchase table."""

import os
from collections import defaultdict
from datetime import datetime
from decimal import Decimal

from shopgraph.plans import exports, jobs
from shopgraph.sources.tables import FIELD_COLUMNS

HEADER = "id,age,gender,income,note,region,tier,often,amount,category"
# Made-up exports for the test: ten and thirteen fields, a short line, an unclosed quote, a repeated amount.
FILES = {
    "partner/a/export_20260131_1.csv": [HEADER, '1,,"F",,,,,,10,"Toys"', '2,,"M",,,,,,20.5,"Toys"', "1,2,3", '3,,"F,,,,,,1,"Toys"'],
    "partner/b/export_20260201_2.csv": [f"{HEADER},x,y,z", '1,,"F",,,,,,-5,"Books",a,b,c', '4,,"M",,,,,,NA,"Toys",a,b,c', ""],
}


def write_lines_table(spark, folder, files=FILES):
    rows = [(name, i, line, datetime(2026, 2, 3)) for name, lines in files.items() for i, line in enumerate(lines, 1)]
    table = spark.createDataFrame(rows, "source_file string, line_no bigint, line string, received_at timestamp")
    table.write.parquet(f"{folder}/purchase_lines.parquet")


def test_cluster_job_takes_files_of_different_widths(spark, scratch_dir):
    write_lines_table(spark, scratch_dir)
    got = {tuple(r) for r in jobs.cluster_job_any_layout(spark, scratch_dir, f"{scratch_dir}/out", threshold=1).collect()}
    # Customer 1 bought in both categories, so each edge pairs with both amounts.
    assert got == {("Toys", 3, 25.5 / 3, 10.0, -5.0, 20.5), ("Books", 2, 2.5, 2.5, -5.0, 10.0)}
    bad = spark.read.parquet(f"{scratch_dir}/out/parsed").where("failed = 1").collect()
    assert {(r.line_no, r.reason) for r in bad} == {(4, "field_count"), (5, "unclosed_quote")}


def test_summary_log_is_written_with_time_and_dataset(spark, scratch_dir):
    write_lines_table(spark, scratch_dir)
    got = [r.line for r in jobs.profile_summary_log(spark, scratch_dir, f"{scratch_dir}/out").orderBy("position").collect()]
    assert got == ["Records: 4", "", "Key Results:", "  Gender:       2 M", "  Product:       3 Toys", "  Top Spender: 2,20.50"]
    log = spark.read.text(f"{scratch_dir}/out/summary.log").collect()
    assert log[0].value.startswith("Time: 2") and log[1].value.startswith("Dataset: ") and len(log) == 8


def test_summary_log_without_readable_lines(spark, scratch_dir):
    write_lines_table(spark, scratch_dir, {"partner/a/export_20260131_1.csv": [HEADER, "1,2"]})
    got = [r.line for r in jobs.profile_summary_log(spark, scratch_dir).orderBy("position").collect()]
    assert got == ["Records: 0", "", "Key Results:", "  Gender: ", "  Product: ", "  Top Spender: "]


def test_monthly_spend_counts_each_purchase_once(spark, data_root):
    base = f"{data_root}/odd"
    first = {}
    for r in spark.read.parquet(f"{base}/purchase_records.parquet").collect():
        key = (r.source_file, r.line_no)
        if key not in first or r.received_at < first[key].received_at:
            first[key] = r
    partner = jobs.csv_ingest(spark, base).collect()
    expected = defaultdict(lambda: [0, set(), None])
    for r in [*first.values(), *partner]:
        day = r.source_file.rsplit("/export_", 1)[1][:6]
        group = expected[(f"{day[:4]}-{day[4:]}-01", r.category)]
        group[0] += 1
        group[1] |= {r.customer_id} - {None, ""}
        whole, _, cents = (r.amount or "").removeprefix("-").partition(".")
        if whole.isascii() and whole.isdigit() and (r.amount.count(".") == 0 or (cents.isdigit() and len(cents) <= 2)):
            group[2] = (group[2] or 0) + Decimal(r.amount)
    got = {(str(r.month), r.category): (r.n_purchases, r.n_customers, r.spend) for r in exports.monthly_spend_job(spark, base).collect()}
    assert got == {k: (n, len(c), s) for k, (n, c, s) in expected.items()}


def test_one_dominant_edge_is_spread_over_sorted_files(spark, scratch_dir):
    rows = spark.range(20_000).selectExpr("'Toys' AS category", "'0' AS customer_id", "'f' AS source_file", "id AS line_no")
    rows.write.parquet(f"{scratch_dir}/purchase_records.parquet")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert jobs.edges_tsv_export(spark, scratch_dir, f"{scratch_dir}/out").count() == 20_000
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(f.startswith("part-") for f in os.listdir(f"{scratch_dir}/out/edges")) > 4


def test_summary_keeps_a_null_top_spender(spark, scratch_dir):
    columns = [f"CAST(null AS string) AS {c}" for c in FIELD_COLUMNS if c not in ("customer_id", "amount")]
    rows = spark.createDataFrame([(None, "9.50"), ("7", "3")], "customer_id string, amount string").selectExpr("*", *columns)
    rows.write.parquet(f"{scratch_dir}/purchase_records.parquet")
    row = jobs.summary_report(spark, scratch_dir, f"{scratch_dir}/out").first()
    assert (row.n_records, row.top_spender_id, str(row.top_spender_amount)) == (2, None, "9.50")
    # With equal amounts a known customer comes first.
    rows.unionByName(rows.where("customer_id = '7'").selectExpr("'8' AS customer_id", "'9.50' AS amount", *rows.columns[2:])).write.parquet(
        f"{scratch_dir}/more/purchase_records.parquet")
    assert jobs.summary_report(spark, f"{scratch_dir}/more", f"{scratch_dir}/out").first().top_spender_id == "8"
