"""Repeated deliveries, double writes and row validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgraph.functions import AMOUNT_PATTERN, is_digits, non_blank
from shopgraph.sources.tables import FIELD_COLUMNS


def dedupe_records(df: DataFrame, columns: list[str] = FIELD_COLUMNS) -> DataFrame:
    """One row per export line ``(source_file, line_no)``, taken from its earliest delivery.

    Only the fields in ``columns`` are read and dealt out, so name those that are needed.

    Lines are dealt out before their copies are compared. Few lines have copies, so reducing them ahead of the
    shuffle would sort, and spill, every row a second time for little.
    """
    earliest = F.min(F.struct("received_at", *columns)).alias("_first")
    reduced = df.repartition("source_file", "line_no").groupBy("source_file", "line_no").agg(earliest)
    return reduced.select(
        *[F.col(f"_first.{c}").alias(c) for c in columns],
        "source_file",
        "line_no",
        F.col("_first.received_at").alias("received_at"),
    )


# Validation reasons, in the order they are checked.
REASONS = ("bad_amount", "missing_amount", "missing_category", "bad_customer_id")


def quarantine_records(df: DataFrame) -> DataFrame:
    """One row per failing row and reason: ``source_file, line_no, received_at, reason``.

    bad_amount: amount present but not ``[-]digits[.d|.dd]``; missing_amount: amount null;
    missing_category: category null or empty; bad_customer_id: not one or more ASCII digits.
    """
    checks = F.array(
        F.when(F.col("amount").isNotNull() & ~F.col("amount").rlike(AMOUNT_PATTERN), F.lit(REASONS[0])),
        F.when(F.col("amount").isNull(), F.lit(REASONS[1])),
        F.when(~non_blank("category"), F.lit(REASONS[2])),
        F.when(~is_digits("customer_id"), F.lit(REASONS[3])),
    )
    failed = F.filter(checks, lambda r: r.isNotNull())
    return df.select("source_file", "line_no", "received_at", F.explode(failed).alias("reason"))


def customer_master(df: DataFrame) -> DataFrame:
    """One row per customer with the latest known gender, income and region, each found on its own.

    A value is known when it is neither null nor empty, and for the income not ``NA`` either. The latest
    row is the last received, then the last by file name and line number. ``max_by`` merges, so the rows
    of a busy customer are reduced before the shuffle.
    """
    known = {
        "gender": non_blank("gender"),
        "income": non_blank("income") & (F.col("income") != "NA"),
        "region": non_blank("region"),
    }
    age = F.struct("received_at", "source_file", "line_no")
    latest = [F.max_by(c, F.when(is_known, age)).alias(c) for c, is_known in known.items()]
    return df.where(non_blank("customer_id")).groupBy("customer_id").agg(*latest)
