"""End-to-end jobs that write their outputs: the CSV ingest, the profile job, the cluster job, the
cluster-size report and the text exports.

Each job takes an output folder. Outputs are folders of part files named after the output; a rerun
replaces those outputs with the same content. Parsed input is written once as Parquet inside the
output folder and every output is derived from that table, so the raw lines are parsed once and a
lost executor only recomputes from the written table.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgraph.defaults import (
    EXCLUDE_TEXT,
    EXTRACT_SIZE,
    MATCH_TEXT,
    OUTCOMES_HEADER,
    REPORT_LINE_FORMAT,
    SAMPLE_SEED,
    SAMPLE_SIZE,
    TOP_MEMBERS,
    TOP_SPENDERS,
)
from shopgraph.operators import clusters, edges, profiling, ranking, stats
from shopgraph.operators.edges import DEFAULT_THRESHOLD
from shopgraph.operators.sizing import materialize
from shopgraph.plans import profile
from shopgraph.session import work_dir
from shopgraph.sources import export_lines, sinks
from shopgraph.sources.edge_files import saved_edges
from shopgraph.sources.files import read_text_lines
from shopgraph.sources.tables import FIELD_COLUMNS, edge_lines, purchase_lines, purchase_records, table_path
from shopgraph.functions import as_column, parse_amount

OUTCOMES_SCHEMA = "entity string, n bigint, mean double, median double, min double, max double"


def edge_order() -> list[Column]:
    """The order of sorted edge files: entity, then member.

    Equal edges give equal lines, so a row hash may part them: it spreads an edge that holds a large share
    of the rows over several files.
    """
    return [F.col("entity"), F.col("member"), F.xxhash64("source_file", "line_no")]


def require_input(spark: SparkSession, path: str) -> None:
    """Refuse a missing or zero-byte input before any work starts."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"input not found: {path}")
    if fs.getContentSummary(hadoop_path).getLength() == 0:
        raise ValueError(f"input is empty: {path}")


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path)


def _line_count(spark: SparkSession, name: str, path: str, header: bool = False) -> DataFrame:
    lines = _read_lines(spark, path)
    if header:
        lines = lines.select(F.col("_metadata.file_name").alias("_file")).groupBy("_file").agg((F.count("*") - 1).alias("_n"))
        counted = lines.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"))
    else:
        counted = lines.agg(F.count("*").alias("n_rows"))
    return counted.select(F.lit(name).alias("output"), "n_rows")


def _row_count(name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count("*").alias("n_rows")).select(F.lit(name).alias("output"), "n_rows")


def _write_text(df: DataFrame, line: Column, path: str, order_by: list[Column] | None = None) -> None:
    out = df.orderBy(*order_by) if order_by else df
    out.select(line.alias("value")).write.mode("overwrite").option("lineSep", "\n").text(path)


def ingest_exports(spark: SparkSession, lines: DataFrame, path: str, columns: list[str] = FIELD_COLUMNS,
                   or_more: bool = False) -> tuple[DataFrame, DataFrame]:
    """Parse raw export lines in one pass; returns the typed table and the quarantined lines as written.

    Both lie under ``path``, in the partitions ``failed=0`` and ``failed=1``. ``columns`` names the fields
    of the layout; with ``or_more`` lines may hold further fields, which are ignored.
    """
    tokenized = export_lines.tokenize(lines, len(columns), or_more)
    failed = F.col("reason").isNotNull()
    rows = tokenized.select("source_file", "line_no", *export_lines.named_fields(columns),
                            F.when(failed, F.col("line")).alias("line"), "reason", failed.cast("int").alias("failed"))
    rows.write.mode("overwrite").partitionBy("failed").parquet(path)
    written = spark.read.schema(rows.schema).parquet(path)
    typed = written.where(F.col("failed") == 0).drop("line", "reason", "failed")
    return typed, written.where(F.col("failed") == 1).select("source_file", "line_no", "line", "reason")


def run_concurrently(writes: list[Callable[[], None]], threads: int = 4) -> None:
    """Submit independent output writes as concurrent Spark jobs.

    Each write is its own Spark job; running several at once keeps the cluster busy while one job
    waits on a small final stage. Any failure is raised after all writes finish.
    """
    with ThreadPoolExecutor(max_workers=threads) as pool:
        for future in [pool.submit(write) for write in writes]:
            future.result()


def csv_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse the partner export lines into the typed purchase table; malformed lines are quarantined."""
    require_input(spark, table_path(base_dir, "purchase_lines"))
    return ingest_exports(spark, purchase_lines(spark, base_dir), work_dir(spark, "csv-ingest"))[0]


def run_cluster_job(spark: SparkSession, typed: DataFrame, out_dir: str, threshold: int = DEFAULT_THRESHOLD) -> dict[str, str]:
    """Write every table of the cluster analysis of a typed purchase table; returns output paths.

    Purchases are counted once per (customer, category, amount). The category counts, both top lists and the
    outcomes come from those counts; only the edge files read the typed rows again.
    """
    purchases = materialize(stats.purchase_counts(typed, amount=F.col("amount_value")), "purchase-counts")
    links = stats.edge_member_counts(purchases)
    counts = materialize(links.groupBy("entity").agg(F.sum("m").alias("n")), "entity-counts")

    def top(counted: DataFrame) -> DataFrame:
        degrees = counted.groupBy("member").agg(F.sum("m").alias("n"))
        return materialize(ranking.top_degrees(degrees, TOP_MEMBERS), "top-members")

    all_edges = edges.edge_list(typed, keep=("source_file", "line_no"))
    kept_edges = edges.threshold_edges(all_edges, threshold, counts)
    sizes = clusters.cluster_sizes(counts, threshold)
    overall, in_clusters = top(links), top(edges.threshold_edges(links, threshold, counts))
    extract = materialize(clusters.viz_edges(all_edges, threshold, EXTRACT_SIZE, counts), "extract")
    paths = {name: f"{out_dir}/{name}" for name in (
        "edges", "entity_counts", "entities_kept", "edges_thresholded", "cluster_sizes", "bar_series",
        "top30_overall", "top30_clusters", "diff_top30", "viz_edges", "hub_spoke_layout", "cluster_outcomes",
    )}
    tsv = sinks.tsv_line
    diff = ranking.symmetric_diff(in_clusters, overall, "member", ("clusters", "overall"))
    layout = clusters.hub_spoke_layout(extract)
    layout_line = tsv(F.col("position").cast("string"), "entity", "node", "kind", F.col("x").cast("string"), F.col("y").cast("string"))
    outcomes = stats.outcomes_from_counts(purchases, threshold).withColumnsRenamed(
        dict(zip(["entity", "n", "mean", "median", "min", "max"], OUTCOMES_HEADER))
    )
    run_concurrently([
        partial(sinks.write_tsv, outcomes, paths["cluster_outcomes"], header=True, order_by=[F.col("Category")]),
        partial(_write_text, all_edges, tsv("entity", "member"), paths["edges"], edge_order()),
        partial(_write_text, counts, tsv("entity", F.col("n").cast("string")), paths["entity_counts"], [F.col("entity")]),
        partial(_write_text, edges.entities_kept(counts, threshold), tsv("entity"), paths["entities_kept"], [F.col("entity")]),
        partial(_write_text, kept_edges, tsv("entity", "member"), paths["edges_thresholded"], edge_order()),
        partial(_write_text, sizes, tsv("entity", F.col("n").cast("string")), paths["cluster_sizes"], [F.col("n"), F.col("entity")]),
        partial(_write_text, clusters.bar_series(sizes), tsv(F.col("position").cast("string"), "entity", F.col("n").cast("string")),
                paths["bar_series"], [F.col("position")]),
        partial(_write_text, overall, tsv("member", F.col("n").cast("string")), paths["top30_overall"], [F.col("rank")]),
        partial(_write_text, in_clusters, tsv("member", F.col("n").cast("string")), paths["top30_clusters"], [F.col("rank")]),
        partial(_write_text, diff, tsv("member", "side"), paths["diff_top30"], [F.col("member")]),
        partial(_write_text, extract, tsv("entity", "member"), paths["viz_edges"], [F.col("position")]),
        partial(_write_text, layout, layout_line, paths["hub_spoke_layout"], [F.col("position")]),
    ])
    return paths


def cluster_job_from_lines(spark: SparkSession, lines: DataFrame, out_dir: str, threshold: int = DEFAULT_THRESHOLD,
                           columns: list[str] = FIELD_COLUMNS, or_more: bool = False) -> DataFrame:
    """Parse export lines once, write every table of the cluster analysis, report rows per output."""
    typed, quarantined = ingest_exports(spark, lines, f"{out_dir}/parsed", columns, or_more)
    paths = run_cluster_job(spark, typed, out_dir, threshold)
    counts = [_line_count(spark, name, path, header=(name == "cluster_outcomes")) for name, path in paths.items()]
    return reduce(DataFrame.unionByName, [*counts, _row_count("quarantine", quarantined)])


def cluster_job(spark: SparkSession, base_dir: str, out_dir: str | None = None, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Cluster analysis of the partner exports table: parse, write every table, report rows per output."""
    require_input(spark, table_path(base_dir, "purchase_lines"))
    out_dir = out_dir or work_dir(spark, "cluster-job")
    return cluster_job_from_lines(spark, purchase_lines(spark, base_dir), out_dir, threshold)


def cluster_job_files(spark: SparkSession, csv_path: str, out_dir: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Cluster analysis of CSV export files (a file or a folder of files) with ten or more fields."""
    require_input(spark, csv_path)
    lines = read_text_lines(spark, csv_path)
    return cluster_job_from_lines(spark, lines, out_dir, threshold, export_lines.SHARED_COLUMNS, or_more=True)


def cluster_job_any_layout(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                           threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Cluster analysis of partner exports of any width from ten fields on; returns the written outcomes."""
    require_input(spark, table_path(base_dir, "purchase_lines"))
    out_dir = out_dir or work_dir(spark, "cluster-job-any-layout")
    lines = purchase_lines(spark, base_dir)
    typed, _ = ingest_exports(spark, lines, f"{out_dir}/parsed", export_lines.SHARED_COLUMNS, or_more=True)
    paths = run_cluster_job(spark, typed, out_dir, threshold)
    reader = spark.read.schema(OUTCOMES_SCHEMA).option("sep", "\t").option("lineSep", "\n").option("escape", '"')
    return reader.option("header", True).csv(paths["cluster_outcomes"])


def run_profile_job(spark: SparkSession, typed: DataFrame, lines: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the profile of a typed purchase table and its raw lines; returns output paths."""
    names = ("sample", "freq_gender", "freq_region", "freq_category", "top_spenders", "skinny_table",
             "female_count", "non_electronics", "summary")
    paths = {name: f"{out_dir}/{name}" for name in names}
    records = typed.drop("amount_value")
    report = F.format_string(REPORT_LINE_FORMAT, F.col("n"), F.coalesce(F.col("value"), F.lit("")))
    spend = typed.select("customer_id", F.col("amount_value").alias("amount"))
    top = materialize(ranking.top_rows(spend, "amount", "customer_id", TOP_SPENDERS), "top-spenders")
    columns = ("gender", "region", "category")
    freqs = frequency_tables(records, columns)
    writes = [
        partial(sinks.write_csv, ranking.sample_rows(records, SAMPLE_SIZE, SAMPLE_SEED), paths["sample"], header=True),
        partial(_write_text, top, csv_line(F.col("customer_id"), F.col("amount")), paths["top_spenders"], [F.col("rank")]),
        partial(sinks.write_csv, profiling.skinny_table(records), paths["skinny_table"], header=False),
        partial(_write_text, profiling.count_matching_lines(lines, MATCH_TEXT), F.col("n").cast("string"), paths["female_count"]),
        partial(_write_text, profiling.exclude_lines(lines, EXCLUDE_TEXT), F.col("line"), paths["non_electronics"]),
        partial(sinks.write_csv, profiling.summary_report(spark, freqs["gender"], freqs["category"], top), paths["summary"], header=True),
    ]
    for column in columns:
        writes.append(partial(_write_text, freqs[column], report, paths[f"freq_{column}"], profiling.frequency_order()))
    run_concurrently(writes)
    return paths


def frequency_tables(records: DataFrame, columns: tuple[str, ...]) -> dict[str, DataFrame]:
    """The frequency table of each column, counted in one scan and written once."""
    counted = materialize(profiling.value_frequencies(records, list(columns)), "frequencies")
    return {c: counted.where(F.col("column") == c).select("value", "n") for c in columns}


def profile_job_from_lines(spark: SparkSession, lines: DataFrame, out_dir: str,
                           columns: list[str] = FIELD_COLUMNS, or_more: bool = False) -> DataFrame:
    """Parse export lines once, write every profile output, report rows per output."""
    typed, quarantined = ingest_exports(spark, lines, f"{out_dir}/parsed", columns, or_more)
    paths = run_profile_job(spark, typed, lines, out_dir)
    with_header = {"sample", "summary"}
    counts = [_line_count(spark, name, path, header=name in with_header) for name, path in paths.items()]
    return reduce(DataFrame.unionByName, [*counts, _row_count("quarantine", quarantined)])


def profile_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile of the partner exports table: parse once, write every output, report rows per output."""
    require_input(spark, table_path(base_dir, "purchase_lines"))
    out_dir = out_dir or work_dir(spark, "profile-job")
    return profile_job_from_lines(spark, purchase_lines(spark, base_dir), out_dir)


def profile_job_files(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """Profile of CSV export files (a file or a folder of files) with ten or more fields."""
    require_input(spark, csv_path)
    lines = read_text_lines(spark, csv_path)
    return profile_job_from_lines(spark, lines, out_dir, export_lines.SHARED_COLUMNS, or_more=True)


def write_summary_log(records: DataFrame, amount: Column, dataset: str, path: str, customer: Column | str = "customer_id") -> tuple[DataFrame, int]:
    """Write the summary of purchase rows as a short text log that opens with its time and dataset.

    ``customer`` is the id that the top spender is ranked and named by. Returns the one-row summary and the number of opening lines.
    """
    spark = records.sparkSession
    freqs = frequency_tables(records, ("gender", "category"))
    spend = records.select(as_column(customer).alias("customer_id"), amount.alias("amount"))
    top = ranking.top_rows(spend, "amount", "customer_id", 1)
    summary = materialize(profiling.summary_report(spark, freqs["gender"], freqs["category"], top), "summary")
    opening = [F.concat(F.lit("Time: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss")), F.lit(f"Dataset: {dataset}")]
    _write_text(profiling.summary_lines(summary, opening).coalesce(1), F.col("line"), path)
    return summary, len(opening)


def profile_summary_log(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the summary log of partner exports of any width from ten fields on; returns its lines after the opening."""
    source = table_path(base_dir, "purchase_lines")
    require_input(spark, source)
    out_dir = out_dir or work_dir(spark, "profile-summary")
    lines = purchase_lines(spark, base_dir)
    typed, _ = ingest_exports(spark, lines, f"{out_dir}/parsed", export_lines.SHARED_COLUMNS, or_more=True)
    _, opening = write_summary_log(typed, F.col("amount_value"), source, f"{out_dir}/summary.log", F.coalesce("customer_id", F.lit("")))
    written = sinks.read_numbered_lines(spark, f"{out_dir}/summary.log").where(F.col("position") > opening)
    return written.select((F.col("position") - opening).cast("int").alias("position"), "line")


def cluster_size_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cluster sizes from saved edge files: write them by size and a one-line size report."""
    out_dir = out_dir or work_dir(spark, "cluster-size-report")
    sizes = saved_edges(edge_lines(spark, base_dir)).groupBy("entity").agg(F.count("*").alias("n"))
    sizes_path, report_path = f"{out_dir}/cluster_sizes", f"{out_dir}/cluster_size_report"
    sinks.write_tsv(sizes, sizes_path, order_by=[F.col("n"), F.col("entity")])
    summary = clusters.size_summary(spark.read.schema("entity string, n bigint").option("sep", "\t").option("escape", '"').csv(sizes_path))
    line = F.format_string("clusters=%d smallest=%s largest=%s", F.col("n_clusters"), F.coalesce(F.col("min_size").cast("string"), F.lit("")),
                           F.coalesce(F.col("max_size").cast("string"), F.lit("")))
    _write_text(summary, line, report_path)
    written = spark.read.schema("entity string, n bigint").option("sep", "\t").option("escape", '"').csv(sizes_path)
    return written.orderBy("n", "entity")


def csv_line(ident: Column, amount: Column) -> Column:
    """``id,amount`` with the id quoted (inner quotes doubled) when it holds a comma, a quote or an
    outer blank, and the amount with exactly two decimals (empty when unknown)."""
    needs_quotes = ident.rlike(r'[,"]|^\s|\s$')
    quoted = F.when(needs_quotes, F.concat(F.lit('"'), F.replace(ident, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(ident)
    return F.concat(F.coalesce(quoted, F.lit("")), F.lit(","), F.coalesce(amount.cast("decimal(18,2)").cast("string"), F.lit("")))


def edges_tsv_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the edge list as sorted headerless TSV and read it back with line positions."""
    path = f"{out_dir or work_dir(spark, 'edges-tsv')}/edges"
    all_edges = edges.edge_list(purchase_records(spark, base_dir), keep=("source_file", "line_no"))
    _write_text(all_edges, sinks.tsv_line("entity", "member"), path, edge_order())
    return sinks.read_numbered_lines(spark, path)


def top_spenders_csv_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the top-20 spender rows as headerless CSV lines and read them back with their rank."""
    path = f"{out_dir or work_dir(spark, 'top-spenders-csv')}/top_spenders"
    spend = purchase_records(spark, base_dir).select("customer_id", parse_amount("amount").alias("amount"))
    top = ranking.top_rows(spend, "amount", "customer_id", TOP_SPENDERS)
    _write_text(top, csv_line(F.col("customer_id"), F.col("amount")), path, [F.col("rank")])
    back = sinks.read_numbered_lines(spark, path)
    return back.select(F.col("position").cast("int").alias("rank"), "line")


def summary_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the summary of the store exports as text lines; returns it as one row."""
    path = f"{out_dir or work_dir(spark, 'summary-report')}/summary.log"
    records = purchase_records(spark, base_dir)
    return write_summary_log(records, parse_amount("amount"), table_path(base_dir, "purchase_records"), path)[0]


def frequency_report_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the gender frequency table as padded ``count value`` lines and read them back."""
    path = f"{out_dir or work_dir(spark, 'frequency-report')}/freq_gender"
    freq = profiling.frequency(purchase_records(spark, base_dir), "gender")
    report = F.format_string(REPORT_LINE_FORMAT, F.col("n"), F.coalesce(F.col("value"), F.lit("")))
    _write_text(freq, report, path, profiling.frequency_order())
    back = sinks.read_numbered_lines(spark, path)
    return back.select(F.col("position").cast("int").alias("position"), "line")


# Reference SQL (DuckDB dialect) for what the exports read back, over views named after the tables.
EDGES_TSV_EXPORT_SQL = (
    "SELECT row_number() OVER (ORDER BY category, customer_id) AS position, category || chr(9) || customer_id AS line "
    "FROM purchase_records WHERE category <> '' AND customer_id <> ''"
)
TOP_SPENDERS_CSV_EXPORT_SQL = (
    "WITH s AS (SELECT customer_id, CASE WHEN regexp_full_match(amount, '-?[0-9]+(\\.[0-9]{1,2})?') "
    "THEN TRY_CAST(amount AS DECIMAL(18,2)) END AS amount FROM purchase_records), "
    "t AS (SELECT CAST(row_number() OVER (ORDER BY amount DESC NULLS LAST, customer_id ASC NULLS LAST) AS INTEGER) AS rank, "
    "customer_id, amount FROM s ORDER BY amount DESC NULLS LAST, customer_id ASC NULLS LAST LIMIT 20) "
    "SELECT rank, CASE WHEN regexp_matches(customer_id, '[,\"]|^\\s|\\s$') THEN '\"' || replace(customer_id, '\"', '\"\"') || '\"' "
    "ELSE coalesce(customer_id, '') END || ',' || coalesce(CAST(amount AS VARCHAR), '') AS line FROM t"
)
FREQUENCY_REPORT_LINES_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY n DESC, value DESC NULLS LAST) AS INTEGER) AS position, "
    "lpad(CAST(n AS VARCHAR), CAST(greatest(7, length(CAST(n AS VARCHAR))) AS INTEGER), ' ') || ' ' || coalesce(value, '') AS line "
    "FROM (SELECT gender AS value, count(*) AS n FROM purchase_records GROUP BY gender)"
)
SUMMARY_REPORT_SQL = (
    f"WITH g AS ({profile.FREQ_GENDER_SQL} LIMIT 1), c AS ({profile.FREQ_CATEGORY_SQL} LIMIT 1), s AS ({profile.TOP_SPENDERS_SQL}) "
    "SELECT (SELECT count(*) FROM purchase_records) AS n_records, (SELECT value FROM g) AS top_gender, "
    "(SELECT n FROM g) AS top_gender_n, (SELECT value FROM c) AS top_category, (SELECT n FROM c) AS top_category_n, "
    "(SELECT customer_id FROM s WHERE rank = 1) AS top_spender_id, (SELECT amount FROM s WHERE rank = 1) AS top_spender_amount"
)
