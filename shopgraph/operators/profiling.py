"""Profiling a purchase table: frequency tables, distinct combinations, text filters and the summary.

Values are grouped exactly as stored: null is one value, empty text another, and no trimming, case
folding or Unicode normalisation merges variants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopgraph.defaults import REPORT_LINE_FORMAT
from shopgraph.functions import contains_ci, parse_amount
from shopgraph.operators.ranking import number_rows


def frequency_order() -> list:
    """Most frequent first; ties by descending value in binary order, null last."""
    return [F.desc("n"), F.desc_nulls_last("value")]


def frequency(df: DataFrame, column: str) -> DataFrame:
    """Rows per distinct value of one column: ``value, n`` (map-side combined)."""
    return df.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))


def ordered_frequency(df: DataFrame, column: str) -> DataFrame:
    """``frequency`` delivered in report order."""
    return frequency(df, column).orderBy(*frequency_order())


def value_frequencies(df: DataFrame, columns: list[str]) -> DataFrame:
    """Frequency tables of several columns in one long table ``column, value, n``, from one scan."""
    long = df.select(*[F.col(c).cast("string") for c in columns]).unpivot(
        [], columns, "column", "value"
    )
    return long.groupBy("column", "value").agg(F.count("*").alias("n"))


def crosstab_counts(df: DataFrame, rows: str, cols: str) -> DataFrame:
    """Rows per distinct ``(rows, cols)`` pair, nulls kept as values."""
    return df.groupBy(rows, cols).agg(F.count("*").alias("n"))


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``n``, the number of rows."""
    return df.agg(F.count("*").alias("n"))


def project_positions(df: DataFrame, positions: list[int]) -> DataFrame:
    """Columns chosen by 1-based position, in the order requested."""
    return df.select(*[df.columns[p - 1] for p in positions])


def skinny_table(df: DataFrame) -> DataFrame:
    """Distinct ``(gender, income, amount)`` with the amount parsed, so "120" equals "120.00"."""
    return df.select("gender", "income", parse_amount("amount").alias("amount")).distinct()


def distinct_count(df: DataFrame) -> DataFrame:
    """Number of distinct rows (nulls equal each other), as ``n``."""
    return df.distinct().agg(F.count("*").alias("n"))


def spend_order() -> list:
    """Amount descending with nulls last, then the row's identity ascending in binary order."""
    return [
        F.desc_nulls_last("amount"),
        F.asc_nulls_last("customer_id"),
        F.asc_nulls_last("source_file"),
        F.asc_nulls_last("line_no"),
        F.asc_nulls_last("received_at"),
    ]


def spend_rows(df: DataFrame) -> DataFrame:
    return df.select(
        "customer_id", parse_amount("amount").alias("amount"), "source_file", "line_no", "received_at"
    )


def sort_rows(df: DataFrame) -> DataFrame:
    """Every row with its 1-based position in spend order (positions computed in parallel)."""
    numbered = number_rows(spend_rows(df), spend_order(), "position")
    return numbered.select("position", "customer_id", "amount", "source_file", "line_no", "received_at")


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of the spend order."""
    top = spend_rows(df).orderBy(*spend_order()).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*spend_order())).cast("bigint")).select(
        "position", "customer_id", "amount", "source_file", "line_no", "received_at"
    )


def count_matching_lines(lines: DataFrame, text: str) -> DataFrame:
    """Data lines (not line 1) containing ``text`` in any ASCII letter case: one row ``n``."""
    data = lines.where(F.col("line_no") != 1)
    return data.agg(F.count(F.when(contains_ci("line", text), 1)).alias("n"))


def exclude_lines(lines: DataFrame, text: str) -> DataFrame:
    """Non-empty data lines (not line 1) that do not contain ``text``, case-sensitive."""
    data = lines.where((F.col("line_no") != 1) & (F.col("line") != ""))
    return data.where(~F.col("line").contains(text)).select("source_file", "line_no", "line")


def summary_report(spark: SparkSession, gender: DataFrame, category: DataFrame, top_spender: DataFrame) -> DataFrame:
    """One row: record count, top gender and category with counts, and the top spender.

    It is derived from the two frequency tables and the ranked spenders. Each figure is a scalar subquery
    over its own small table, so an empty input still gives one row (count 0, the rest null).
    """
    def first(freq: DataFrame) -> Column:
        return freq.orderBy(*frequency_order()).limit(1).select(F.struct("value", "n")).scalar()

    top_gender, top_category = first(gender), first(category)
    spender = top_spender.orderBy("rank").limit(1).select(F.struct("customer_id", "amount")).scalar()
    n_records = gender.select(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint")).scalar()
    return spark.range(1).select(
        n_records.alias("n_records"),
        top_gender.getField("value").alias("top_gender"),
        top_gender.getField("n").alias("top_gender_n"),
        top_category.getField("value").alias("top_category"),
        top_category.getField("n").alias("top_category_n"),
        spender.getField("customer_id").alias("top_spender_id"),
        spender.getField("amount").alias("top_spender_amount"),
    )


def summary_lines(summary: DataFrame, opening: list[Column] = ()) -> DataFrame:
    """The summary as report text: one row ``line`` per line, in order, after the ``opening`` lines.

    Nulls print as nothing; without records nothing follows the labels of the key results.
    """
    def text(column: str) -> Column:
        return F.coalesce(F.col(column).cast("string"), F.lit(""))

    def result(label: str, value: Column) -> Column:
        return F.concat(F.lit(f"  {label}: "), F.when(F.col("n_records") > 0, value).otherwise(""))

    def counted(name: str) -> Column:
        return F.format_string(REPORT_LINE_FORMAT, F.col(f"{name}_n"), text(name))

    lines = [
        F.concat(F.lit("Records: "), text("n_records")), F.lit(""), F.lit("Key Results:"),
        result("Gender", counted("top_gender")),
        result("Product", counted("top_category")),
        result("Top Spender", F.concat(text("top_spender_id"), F.lit(","), text("top_spender_amount"))),
    ]
    return summary.select(F.explode(F.array(*opening, *lines)).alias("line"))


def association(cells: DataFrame, rows: str, cols: str) -> DataFrame:
    """Pearson's chi-squared statistic and Cramer's V of a written table of counts ``rows, cols, n``.

    Only cells with rows are stored. An empty cell adds its expected count, and those sum to what the
    stored cells leave of the total, so the full grid is never built.
    """
    total = cells.select(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint")).scalar()
    row_n, col_n = F.sum("n").over(Window.partitionBy(rows)), F.sum("n").over(Window.partitionBy(cols))
    product = (row_n.cast("decimal(19,0)") * col_n.cast("decimal(19,0)")).alias("_product")
    placed = cells.select(rows, cols, "n", product, total.alias("_total"))
    expected = F.col("_product").cast("double") / F.col("_total")
    sums = placed.agg(
        F.coalesce(F.max("_total"), F.lit(0)).alias("n"),
        F.count_distinct(rows).alias("_r"), F.count_distinct(cols).alias("_c"),
        F.sum((F.col("n") - expected) * (F.col("n") - expected) / expected).alias("_stored"),
        F.sum("_product").alias("_covered"),
    )
    squared = F.col("n").cast("decimal(19,0)") * F.col("n").cast("decimal(19,0)")
    chi2 = F.when(F.col("n") > 0, F.col("_stored") + (squared - F.col("_covered")).cast("double") / F.col("n"))
    smaller = F.least("_r", "_c") - 1
    return sums.select(
        "n",
        F.when(F.col("n") > 0, (F.col("_r") - 1) * (F.col("_c") - 1)).alias("dof"),
        chi2.alias("chi2"),
        F.when(smaller > 0, F.sqrt(chi2 / (F.col("n") * smaller))).alias("cramers_v"),
    )
