"""Profile analyses over the store exports (``purchase_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgraph.defaults import BIN_WIDTH, PREVIEW_ROWS, SAMPLE_SEED, SAMPLE_SIZE, TOP_SPENDERS
from shopgraph.functions import bin_center as bin_center_of
from shopgraph.functions import non_blank, parse_amount
from shopgraph.operators import cleaning, profiling, ranking, stats
from shopgraph.operators.sizing import materialize
from shopgraph.session import work_dir
from shopgraph.sources.tables import FIELD_COLUMNS, purchase_records


def row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of purchase rows, repeats included."""
    return profiling.row_count(purchase_records(spark, base_dir))


def freq_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per gender value, most frequent first."""
    return profiling.ordered_frequency(purchase_records(spark, base_dir), "gender")


def freq_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per category value, most frequent first."""
    return profiling.ordered_frequency(purchase_records(spark, base_dir), "category")


def freq_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per region value, most frequent first."""
    return profiling.ordered_frequency(purchase_records(spark, base_dir), "region")


def value_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency table of all twelve export fields."""
    return profiling.value_frequencies(purchase_records(spark, base_dir), FIELD_COLUMNS)


def gender_category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per (gender, category)."""
    return profiling.crosstab_counts(purchase_records(spark, base_dir), "gender", "category")


def project_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields 3, 4 and 9: gender, income, amount."""
    return profiling.project_positions(purchase_records(spark, base_dir), [3, 4, 9])


def skinny_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (gender, income, parsed amount)."""
    return profiling.skinny_table(purchase_records(spark, base_dir))


def distinct_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of distinct (gender, income, parsed amount)."""
    return profiling.distinct_count(profiling.skinny_table(purchase_records(spark, base_dir)))


def sort_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """All rows positioned in spend order."""
    return profiling.sort_rows(purchase_records(spark, base_dir))


def preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """First ten rows of the spend order."""
    return profiling.preview(purchase_records(spark, base_dir), PREVIEW_ROWS)


def top_spenders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twenty highest-amount rows, ties by customer text."""
    rows = purchase_records(spark, base_dir).select("customer_id", parse_amount("amount").alias("amount"))
    return ranking.top_rows(rows, "amount", "customer_id", TOP_SPENDERS)


def top_spenders_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twenty highest-amount rows within each non-null category."""
    rows = purchase_records(spark, base_dir).where(F.col("category").isNotNull())
    rows = rows.select("category", "customer_id", parse_amount("amount").alias("amount"))
    return ranking.top_rows_per_group(rows, "category", "amount", "customer_id", TOP_SPENDERS)


def sample_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """A reproducible uniform sample of 1,000 rows."""
    return ranking.sample_rows(purchase_records(spark, base_dir), SAMPLE_SIZE, SAMPLE_SEED)


def gender_category_association(spark: SparkSession, base_dir: str) -> DataFrame:
    """How strongly the category bought depends on gender, over the rows that state both."""
    stated = purchase_records(spark, base_dir).where(non_blank("gender") & non_blank("category"))
    return profiling.association(materialize(profiling.crosstab_counts(stated, "gender", "category")), "gender", "category")


def customer_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """One record per customer with the latest known gender, income and region."""
    return cleaning.customer_master(purchase_records(spark, base_dir))


def bin_center(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row's amount and the centre of its 5,000-wide bin."""
    rows = purchase_records(spark, base_dir)
    amount = parse_amount("amount")
    return rows.select("source_file", "line_no", "received_at", amount.alias("amount"), bin_center_of(amount, BIN_WIDTH).alias("bin_center"))


def category_outcomes_by_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend statistics per (category, gender) over rows, no customer join."""
    rows = purchase_records(spark, base_dir).select("category", "gender", parse_amount("amount").alias("amount"))
    return stats.group_stats(rows, ["category", "gender"], "amount")


def dedupe_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per export line, from its earliest delivery."""
    return cleaning.dedupe_records(purchase_records(spark, base_dir))


def quarantine_records(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the validation failures, one row per failing row and reason, and return them as written."""
    path = f"{out_dir or work_dir(spark, 'quarantine-records')}/quarantine"
    cleaning.quarantine_records(purchase_records(spark, base_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def cluster_outcomes_deduped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster outcomes after removing repeated deliveries and double writes."""
    purchases = cleaning.dedupe_records(purchase_records(spark, base_dir), ["customer_id", "amount", "category"])
    return stats.cluster_outcomes(purchases)


# Reference SQL (DuckDB dialect) for the analyses above, over views named after the tables.
AMOUNT_SQL = "CASE WHEN regexp_full_match(amount, '-?[0-9]+(\\.[0-9]{1,2})?') THEN TRY_CAST(amount AS DECIMAL(18,2)) END"
SPEND_ORDER_SQL = (
    "amount DESC NULLS LAST, customer_id ASC NULLS LAST, source_file ASC NULLS LAST, "
    "line_no ASC NULLS LAST, received_at ASC NULLS LAST"
)
SPEND_ROWS_SQL = f"SELECT customer_id, {AMOUNT_SQL} AS amount, source_file, line_no, received_at FROM purchase_records"

ROW_COUNT_SQL = "SELECT count(*) AS n FROM purchase_records"
_FREQ = "SELECT {c} AS value, count(*) AS n FROM purchase_records GROUP BY {c} ORDER BY n DESC, value DESC NULLS LAST"
FREQ_GENDER_SQL = _FREQ.format(c="gender")
FREQ_CATEGORY_SQL = _FREQ.format(c="category")
FREQ_REGION_SQL = _FREQ.format(c="region")
VALUE_FREQUENCIES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {c} AS value, count(*) AS n FROM purchase_records GROUP BY {c}" for c in FIELD_COLUMNS
)
GENDER_CATEGORY_COUNTS_SQL = "SELECT gender, category, count(*) AS n FROM purchase_records GROUP BY gender, category"
PROJECT_COLUMNS_SQL = "SELECT gender, income, amount FROM purchase_records"
SKINNY_TABLE_SQL = f"SELECT DISTINCT gender, income, {AMOUNT_SQL} AS amount FROM purchase_records"
DISTINCT_COUNT_SQL = f"SELECT count(*) AS n FROM ({SKINNY_TABLE_SQL})"
SORT_ROWS_SQL = (
    f"SELECT row_number() OVER (ORDER BY {SPEND_ORDER_SQL}) AS position, customer_id, amount, source_file, "
    f"line_no, received_at FROM ({SPEND_ROWS_SQL})"
)
PREVIEW_SQL = f"SELECT * FROM ({SORT_ROWS_SQL}) WHERE position <= 10"
TOP_SPENDERS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY amount DESC NULLS LAST, customer_id ASC NULLS LAST) AS INTEGER) AS rank, "
    f"customer_id, amount FROM ({SPEND_ROWS_SQL}) ORDER BY amount DESC NULLS LAST, customer_id ASC NULLS LAST LIMIT 20"
)
TOP_SPENDERS_PER_CATEGORY_SQL = (
    "SELECT category, rank, customer_id, amount FROM (SELECT category, customer_id, amount, "
    "CAST(row_number() OVER (PARTITION BY category ORDER BY amount DESC NULLS LAST, customer_id ASC NULLS LAST) AS INTEGER) AS rank "
    f"FROM (SELECT category, customer_id, {AMOUNT_SQL} AS amount FROM purchase_records WHERE category IS NOT NULL)) "
    "WHERE rank <= 20"
)
_LATEST = "arg_max({c}, (received_at, source_file, line_no)) FILTER (WHERE {c} <> '' {also}) AS {c}"
_STATED = "AND income <> 'NA'"
CUSTOMER_MASTER_SQL = (
    f"SELECT customer_id, {_LATEST.format(c='gender', also='')}, {_LATEST.format(c='income', also=_STATED)}, "
    f"{_LATEST.format(c='region', also='')} FROM purchase_records WHERE customer_id <> '' GROUP BY customer_id"
)
GENDER_CATEGORY_ASSOCIATION_SQL = (
    "WITH t AS (SELECT gender, category FROM purchase_records WHERE gender <> '' AND category <> ''), "
    "g AS (SELECT gender, count(*) AS r FROM t GROUP BY gender), c AS (SELECT category, count(*) AS k FROM t GROUP BY category), "
    "o AS (SELECT gender, category, count(*) AS o FROM t GROUP BY ALL), s AS (SELECT count(*) AS n FROM t), "
    "grid AS (SELECT coalesce(o.o, 0) AS o, g.r * c.k / s.n AS e FROM g CROSS JOIN c CROSS JOIN s "
    "LEFT JOIN o ON o.gender = g.gender AND o.category = c.category), "
    "d AS (SELECT (SELECT count(*) FROM g) AS r, (SELECT count(*) FROM c) AS c, (SELECT sum((o - e) ^ 2 / e) FROM grid) AS chi2) "
    "SELECT n, CASE WHEN n > 0 THEN (r - 1) * (c - 1) END AS dof, chi2, "
    "CASE WHEN least(r, c) > 1 THEN sqrt(chi2 / (n * (least(r, c) - 1))) END AS cramers_v FROM s, d"
)
BIN_CENTER_SQL = (
    f"SELECT source_file, line_no, received_at, {AMOUNT_SQL} AS amount, "
    f"CAST(floor({AMOUNT_SQL} / 5000) * 5000 + 2500.0 AS DOUBLE) AS bin_center FROM purchase_records"
)
CATEGORY_OUTCOMES_BY_GENDER_SQL = (
    "SELECT category, gender, count(*) AS n, avg(amount::DOUBLE) AS mean, median(amount::DOUBLE) AS median, "
    f"min(amount)::DOUBLE AS min, max(amount)::DOUBLE AS max FROM (SELECT category, gender, {AMOUNT_SQL} AS amount "
    "FROM purchase_records) WHERE amount IS NOT NULL GROUP BY category, gender"
)
_FIELDS = ", ".join(FIELD_COLUMNS)
DEDUPE_RECORDS_SQL = (
    f"SELECT {_FIELDS}, source_file, line_no, received_at FROM (SELECT *, row_number() OVER "
    "(PARTITION BY source_file, line_no ORDER BY received_at) AS k FROM purchase_records) WHERE k = 1"
)
QUARANTINE_RECORDS_SQL = (
    "SELECT source_file, line_no, received_at, 'bad_amount' AS reason FROM purchase_records "
    "WHERE amount IS NOT NULL AND NOT regexp_full_match(amount, '-?[0-9]+(\\.[0-9]{1,2})?') "
    "UNION ALL SELECT source_file, line_no, received_at, 'missing_amount' FROM purchase_records WHERE amount IS NULL "
    "UNION ALL SELECT source_file, line_no, received_at, 'missing_category' FROM purchase_records "
    "WHERE category IS NULL OR category = '' "
    "UNION ALL SELECT source_file, line_no, received_at, 'bad_customer_id' FROM purchase_records "
    "WHERE customer_id IS NULL OR NOT regexp_full_match(customer_id, '[0-9]+')"
)
CLUSTER_OUTCOMES_DEDUPED_SQL = (
    f"WITH d AS ({DEDUPE_RECORDS_SQL}), "
    "edges AS (SELECT category AS entity, customer_id AS member FROM d WHERE category <> '' AND customer_id <> ''), "
    "kept AS (SELECT entity FROM edges GROUP BY entity HAVING count(*) >= 50), "
    f"pairs AS (SELECT e.entity, {AMOUNT_SQL.replace('amount', 'r.amount')} AS amount FROM edges e "
    "JOIN d r ON r.customer_id = e.member WHERE e.entity IN (SELECT entity FROM kept)) "
    "SELECT entity, count(*) AS n, avg(amount::DOUBLE) AS mean, median(amount::DOUBLE) AS median, "
    "min(amount)::DOUBLE AS min, max(amount)::DOUBLE AS max FROM pairs WHERE amount IS NOT NULL GROUP BY entity"
)
