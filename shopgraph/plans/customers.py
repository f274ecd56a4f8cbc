"""What customers earn and spend, when they come back, and when demand changes (``purchase_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgraph.functions import non_blank, parse_amount
from shopgraph.operators.change_points import level_changes
from shopgraph.operators.history import last_known, returning_members
from shopgraph.operators.spend import compare_groups, correlations, daily_summaries, range_quantiles, spend_cube as cube_of
from shopgraph.plans.exports import export_date
from shopgraph.session import work_dir
from shopgraph.sources.tables import purchase_records

ARRIVAL = ["received_at", "source_file", "line_no"]
QUANTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}


def income_at_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each purchase row with the customer's last income known when the row was received.

    Lets purchases without a stated income be analysed by income without looking into the future.
    """
    rows = purchase_records(spark, base_dir).select("source_file", "line_no", "received_at", "customer_id", "amount", "income")
    known = non_blank("income") & (F.col("income") != "NA")
    return last_known(rows, "income", known, "customer_id", ARRIVAL, "income_then").drop("income")


def returning_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers of each month who also buy in a later one, and how many of them were new in the first.

    The month is that of the export date, whenever the file arrived. Both months may be the same.
    """
    rows = purchase_records(spark, base_dir).where(non_blank("customer_id")).select("customer_id", F.trunc(export_date(), "month").alias("month"))
    pairs = returning_members(rows.where(F.col("month").isNotNull()), "customer_id", "month")
    return pairs.select(F.col("period").alias("month"), F.col("later_period").alias("later_month"), F.col("n_members").alias("n_customers"), "n_new")


def spend_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases, customers and spend for every combination of region, gender and category, with all subtotals."""
    rows = purchase_records(spark, base_dir).select("region", "gender", "category", "customer_id", parse_amount("amount").alias("amount"))
    totals = cube_of(rows, ["region", "gender", "category"])
    return totals.select("region", "gender", "category", "all_regions", "all_genders", "all_categories", "n", "n_customers", "spend")


def spend_quantiles_by_period(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Spend quantiles of every range of whole months, from written summaries of each day.

    The summaries stay in ``out_dir``: ``range_quantiles`` answers any other range of days from them as well.
    """
    path = f"{out_dir or work_dir(spark, 'spend-summaries')}/daily_spend"
    rows = purchase_records(spark, base_dir).select(export_date().alias("day"), parse_amount("amount").alias("amount"))
    daily_summaries(rows, "day", "amount").write.mode("overwrite").parquet(path)
    summaries = spark.read.parquet(path)
    months = summaries.select(F.trunc("day", "month").alias("month")).distinct()
    # One row per month: pairing them all is a small table whatever the number of purchases.
    listed = months.agg(F.array_sort(F.collect_list("month")).alias("months")).select("months", F.explode("months").alias("first_day"))
    ranges = listed.select("first_day", F.explode(F.filter("months", lambda m: m >= F.col("first_day"))).alias("last_month"))
    found = range_quantiles(summaries, ranges.select("first_day", F.last_day("last_month").alias("last_day")), QUANTILES)
    return found.select(F.col("first_day").alias("first_month"), F.trunc("last_day", "month").alias("last_month"), "n", *QUANTILES)


def gender_spend_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which gender spends more per purchase in each category, by the order of the amounts alone.

    0.5 means no difference. A few very large amounts can't tip the scales, as they would with means.
    """
    rows = purchase_records(spark, base_dir).where(non_blank("category") & non_blank("gender")).select(
        "category", "gender", parse_amount("amount").alias("amount"))
    found = compare_groups(rows.where(F.col("amount").isNotNull()), "category", "gender", "amount")
    return found.withColumnsRenamed({"a": "gender_a", "b": "gender_b"})


def income_spend_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """How closely the amount spent follows income, per gender: linear and by ranks."""
    rows = purchase_records(spark, base_dir).select("gender", parse_amount("income").alias("income"), parse_amount("amount").alias("amount"))
    return correlations(rows.where(F.col("income").isNotNull() & F.col("amount").isNotNull()), "gender", "income", "amount")


def category_change_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of days on which a category sells at one level; each run after the first starts with a change.

    Repeated deliveries of an export line count once, on the day in the file's name.
    """
    rows = purchase_records(spark, base_dir).groupBy("source_file", "line_no").agg(F.min(F.struct("received_at", "category")).alias("first"))
    lines = rows.select(export_date().alias("day"), F.col("first.category").alias("category"))
    daily = lines.where(F.col("day").isNotNull() & non_blank("category")).groupBy("category", "day").agg(F.count("*").alias("n"))
    return level_changes(daily, "category", "day", "n")


# Reference SQL (DuckDB dialect) for the analyses above, over views named after the tables.
_AMOUNT = "CASE WHEN regexp_full_match({c}, '-?[0-9]+(\\.[0-9]{{1,2}})?') THEN TRY_CAST({c} AS DECIMAL(18,2)) END"
_DAY = "CAST(try_strptime(substr(split_part(source_file, '/export_', 2), 1, 8), '%Y%m%d') AS DATE)"
INCOME_AT_PURCHASE_SQL = (
    "WITH r AS (SELECT *, CASE WHEN income <> '' AND income <> 'NA' THEN income END AS stated FROM purchase_records) "
    "SELECT source_file, line_no, received_at, customer_id, amount, CASE WHEN customer_id <> '' THEN last_value(stated IGNORE NULLS) OVER "
    "(PARTITION BY customer_id ORDER BY received_at, source_file, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) "
    "ELSE stated END AS income_then FROM r"
)
RETURNING_CUSTOMERS_SQL = (
    f"WITH m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', {_DAY}) AS DATE) AS month FROM purchase_records "
    f"WHERE customer_id <> '' AND {_DAY} IS NOT NULL), f AS (SELECT customer_id, min(month) AS first FROM m GROUP BY customer_id) "
    "SELECT a.month, b.month AS later_month, count(*) AS n_customers, count(*) FILTER (WHERE f.first = a.month) AS n_new "
    "FROM m a JOIN m b ON a.customer_id = b.customer_id AND a.month <= b.month JOIN f ON f.customer_id = a.customer_id GROUP BY a.month, b.month"
)
SPEND_CUBE_SQL = (
    "SELECT region, gender, category, grouping(region) = 1 AS all_regions, grouping(gender) = 1 AS all_genders, "
    "grouping(category) = 1 AS all_categories, count(*) AS n, count(DISTINCT CASE WHEN customer_id <> '' THEN customer_id END) AS n_customers, "
    f"sum({_AMOUNT.format(c='amount')}) AS spend FROM purchase_records GROUP BY CUBE (region, gender, category)"
)
GENDER_SPEND_COMPARISON_SQL = (
    f"WITH r AS (SELECT * FROM (SELECT category, gender, {_AMOUNT.format(c='amount')} AS amount FROM purchase_records "
    "WHERE category <> '' AND gender <> '') WHERE amount IS NOT NULL), c AS (SELECT category, gender, amount, count(*) AS n FROM r GROUP BY ALL), "
    "t AS (SELECT category, gender, sum(n) AS n FROM c GROUP BY ALL) "
    "SELECT a.category, a.gender AS gender_a, b.gender AS gender_b, any_value(ta.n) AS n_a, any_value(tb.n) AS n_b, "
    "sum(a.n * b.n * CASE WHEN a.amount > b.amount THEN 1.0 WHEN a.amount = b.amount THEN 0.5 ELSE 0.0 END) / any_value(ta.n) / any_value(tb.n) AS p_a_more "
    "FROM c a JOIN c b ON a.category = b.category AND a.gender < b.gender JOIN t ta ON ta.category = a.category AND ta.gender = a.gender "
    "JOIN t tb ON tb.category = b.category AND tb.gender = b.gender GROUP BY a.category, a.gender, b.gender"
)
INCOME_SPEND_CORRELATION_SQL = (
    f"WITH r AS (SELECT * FROM (SELECT gender, {_AMOUNT.format(c='income')} AS x, {_AMOUNT.format(c='amount')} AS y FROM purchase_records) "
    "WHERE x IS NOT NULL AND y IS NOT NULL), k AS (SELECT *, rank() OVER (PARTITION BY gender ORDER BY x) + (count(*) OVER (PARTITION BY gender, x) - 1) / 2.0 AS rx, "
    "rank() OVER (PARTITION BY gender ORDER BY y) + (count(*) OVER (PARTITION BY gender, y) - 1) / 2.0 AS ry FROM r) "
    "SELECT gender, count(*) AS n, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x::DOUBLE, y::DOUBLE) END AS pearson, "
    "CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(rx::DOUBLE, ry::DOUBLE) END AS spearman FROM k GROUP BY gender"
)
