"""Customers and parts linked by orders (``orders``, ``lineitem``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgraph.operators.linked import closeness, core_numbers
from shopgraph.sources.tables import read_table


def bought_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct ``(customer, part)`` links: the customer has an order with a line of the part."""
    orders = read_table(spark, base_dir, "orders").select(F.col("o_orderkey").alias("order"), F.col("o_custkey").cast("bigint").alias("customer"))
    lines = read_table(spark, base_dir, "lineitem").select(F.col("l_orderkey").alias("order"), F.col("l_partkey").cast("bigint").alias("part"))
    return orders.join(lines, "order").select("customer", "part").dropna().distinct()


def buyer_core(spark: SparkSession, base_dir: str) -> DataFrame:
    """How densely each customer and part is linked once the loosely linked ones are taken away."""
    return core_numbers(bought_parts(spark, base_dir))


def related_parts(spark: SparkSession, base_dir: str, start: int | None = None) -> DataFrame:
    """Parts by how closely shared customers link them to one part, by default the most widely bought."""
    found = closeness(bought_parts(spark, base_dir).select("part", "customer"), start)
    return found.withColumnRenamed("part", "part_key").orderBy(F.desc("score"), "part_key")
