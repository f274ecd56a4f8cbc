"""Analyses over the export files themselves: lateness per sender, repeated edge files, monthly spend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopgraph.functions import non_blank, parse_amount
from shopgraph.operators.cleaning import dedupe_records
from shopgraph.operators.sizing import materialize
from shopgraph.operators.spelling import replace_spellings, unified_spellings
from shopgraph.plans.jobs import ingest_exports, require_input
from shopgraph.session import work_dir
from shopgraph.sources.tables import FIELD_COLUMNS, edge_lines, purchase_lines, purchase_records, table_path

# Export files are named SENDER/export_yyyymmdd_number.csv.
EXPORT_NAME = r"(?s)^(.*)/export_([0-9]{4})([0-9]{2})([0-9]{2})_[^/]*\z"
DAY_MICROS = 86_400_000_000


def export_date(source_file: str = "source_file") -> Column:
    """The date in an export's file name; null when the name has no valid one."""
    name = F.col(source_file)
    return F.when(name.rlike(EXPORT_NAME), F.regexp_replace(name, EXPORT_NAME, "$2-$3-$4").try_cast("date"))


def late_file_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Senders with late files: all their files, and those received over a day after the export date began.

    A file counts once, as received when its first row was; later deliveries do not make it late.
    """
    rows = purchase_records(spark, base_dir).select("source_file", "received_at").unionByName(
        purchase_lines(spark, base_dir).select("source_file", "received_at"))
    files = rows.groupBy("source_file").agg(F.min("received_at").alias("received_at"))
    dated = files.withColumn("exported", export_date()).where(F.col("exported").isNotNull())
    age = F.unix_micros("received_at") - F.unix_date("exported").cast("bigint") * DAY_MICROS
    per_sender = dated.groupBy(F.regexp_extract("source_file", EXPORT_NAME, 1).alias("sender")).agg(
        F.count("*").alias("n_files"), F.count_if(age > DAY_MICROS).alias("n_late"))
    return per_sender.where(F.col("n_late") > 0)


def repeated_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edge files that hold the same numbered lines as a file with a smaller name, their original.

    Files are compared by their line count and a 128-bit fingerprint that does not depend on the order
    in which lines are read, so only one row per file and partition is shuffled.
    """
    def fingerprint(seed: int) -> Column:
        return F.bit_xor(F.xxhash64(F.lit(seed), "line_no", "line"))

    files = edge_lines(spark, base_dir).groupBy("source_file").agg(
        F.count("*").alias("n_lines"), fingerprint(1).alias("_a"), fingerprint(2).alias("_b"))
    content = ["n_lines", "_a", "_b"]
    originals = files.groupBy(*content).agg(F.min("source_file").alias("original"))
    repeats = files.join(originals, content).where(F.col("source_file") != F.col("original"))
    return repeats.select("source_file", "original", "n_lines")


def monthly_spend_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one clean purchase table from store and partner exports; purchases, customers and spend per month.

    Repeated store deliveries count once; malformed partner lines are quarantined. The month is that of
    the export date in the file name, whenever the file arrived.
    """
    require_input(spark, table_path(base_dir, "purchase_records"))
    require_input(spark, table_path(base_dir, "purchase_lines"))
    out_dir = out_dir or work_dir(spark, "monthly-spend")
    partner, _ = ingest_exports(spark, purchase_lines(spark, base_dir), f"{out_dir}/partner")
    store = dedupe_records(purchase_records(spark, base_dir)).withColumn("amount_value", parse_amount("amount"))
    columns = ["source_file", "line_no", *FIELD_COLUMNS, "amount_value"]
    month = F.trunc(export_date(), "month").alias("month")
    path = f"{out_dir}/purchases"
    store.select(*columns).unionByName(partner.select(*columns)).select("*", month).write.mode("overwrite").parquet(path)

    # One row per customer first: a month and category may hold a large share of the rows.
    customers = spark.read.parquet(path).groupBy("month", "category", "customer_id").agg(
        F.count("*").alias("n"), F.sum("amount_value").alias("spend"))
    return customers.groupBy("month", "category").agg(
        F.sum("n").alias("n_purchases"),
        F.count_if(non_blank("customer_id")).alias("n_customers"),
        F.sum("spend").cast("decimal(28,2)").alias("spend"),
    )


def spelling_cleanup_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the purchase table with one spelling per gender, region and category; lists what became what."""
    columns = ["gender", "region", "category"]
    records = purchase_records(spark, base_dir)
    spellings = unified_spellings(records, columns)
    cleaned = replace_spellings(records, spellings, columns).select(*records.columns)
    cleaned.write.mode("overwrite").parquet(f"{out_dir or work_dir(spark, 'spelling-cleanup')}/purchases")
    return spellings


def run_comparison_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster sizes of each saved run beside those of the run before it; repeated runs are left out.

    A cluster that one of the two runs lacks has size 0 there.
    """
    lines = edge_lines(spark, base_dir).select("source_file", F.regexp_extract("line", "^([^\t]+)\t", 1).alias("entity"))
    sizes = materialize(lines.groupBy("source_file", "entity").agg(F.count("*").alias("n")), "run-sizes")
    # One row per run: few enough to be put in order by a single task.
    runs = sizes.select("source_file").distinct().join(repeated_runs(spark, base_dir), "source_file", "left_anti")
    order = Window.orderBy("source_file")
    steps = runs.select("source_file", F.lag("source_file").over(order).alias("previous_file")).where(F.col("previous_file").isNotNull())
    clusters = sizes.where(F.col("entity") != "")
    now = steps.join(clusters, "source_file").select("source_file", "previous_file", "entity", "n", F.lit(0).cast("bigint").alias("previous_n"))
    then = steps.join(clusters.withColumnRenamed("source_file", "previous_file"), "previous_file").select(
        "source_file", "previous_file", "entity", F.lit(0).cast("bigint").alias("n"), F.col("n").alias("previous_n"))
    return now.unionByName(then).groupBy("source_file", "previous_file", "entity").agg(F.sum("n").alias("n"), F.sum("previous_n").alias("previous_n"))


# Reference SQL (DuckDB dialect) for the analyses above, over views named after the tables.
LATE_FILE_REPORT_SQL = (
    "WITH f AS (SELECT source_file, min(received_at) AS received FROM (SELECT source_file, received_at FROM purchase_records "
    "UNION ALL SELECT source_file, received_at FROM purchase_lines) GROUP BY source_file), "
    "d AS (SELECT split_part(source_file, '/export_', 1) AS sender, received, "
    "try_strptime(substr(split_part(source_file, '/export_', 2), 1, 8), '%Y%m%d') AS exported FROM f) "
    "SELECT sender, count(*) AS n_files, count(*) FILTER (WHERE received::TIMESTAMP > exported + INTERVAL 24 HOUR) AS n_late "
    "FROM d WHERE exported IS NOT NULL GROUP BY sender HAVING n_late > 0"
)
REPEATED_RUNS_SQL = (
    "WITH f AS (SELECT source_file, count(*) AS n_lines, list((line_no, line) ORDER BY line_no, line) AS content "
    "FROM edge_lines GROUP BY source_file) SELECT f.source_file, o.original, n_lines FROM f "
    "JOIN (SELECT content, min(source_file) AS original FROM f GROUP BY content) o ON o.content = f.content "
    "WHERE f.source_file <> o.original"
)
RUN_COMPARISON_JOB_SQL = (
    f"WITH runs AS (SELECT source_file, lag(source_file) OVER (ORDER BY source_file) AS previous_file FROM (SELECT DISTINCT source_file "
    f"FROM edge_lines WHERE source_file NOT IN (SELECT source_file FROM ({REPEATED_RUNS_SQL})))), "
    "c AS (SELECT source_file, split_part(line, chr(9), 1) AS entity, count(*) AS n FROM edge_lines "
    "WHERE contains(line, chr(9)) AND line[1] <> chr(9) GROUP BY ALL), "
    "k AS (SELECT r.source_file, previous_file, entity FROM runs r JOIN c ON c.source_file = r.source_file WHERE previous_file IS NOT NULL "
    "UNION SELECT r.source_file, previous_file, entity FROM runs r JOIN c ON c.source_file = r.previous_file) "
    "SELECT k.*, coalesce(a.n, 0) AS n, coalesce(b.n, 0) AS previous_n FROM k LEFT JOIN c a ON a.source_file = k.source_file AND a.entity = k.entity "
    "LEFT JOIN c b ON b.source_file = k.previous_file AND b.entity = k.entity"
)
