"""Readers for the landing tables.

Every reader takes the folder that holds the tables as an argument; nothing here names a fixed place.
Columns are never inferred: the purchase fields stay text exactly as exported, and typed views are
derived with explicit expressions (see ``shopgraph.functions``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The twelve positional fields of a purchase export, in field order (field k is column k).
FIELD_COLUMNS = [
    "customer_id", "c2", "gender", "income", "c5", "region",
    "c7", "c8", "amount", "category", "c11", "c12",
]
LINEAGE_COLUMNS = ["source_file", "line_no", "received_at"]

PURCHASE_RECORDS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in FIELD_COLUMNS]
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
PURCHASE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
EDGE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the folder; pruning and filters reach the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def purchase_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store exports split into fields, one row per delivered line (repeats included)."""
    return read_table(spark, base_dir, "purchase_records")


def purchase_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw lines of partner CSV exports, header lines included."""
    return read_table(spark, base_dir, "purchase_lines")


def edge_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw lines of saved ``entity<TAB>member`` edge files."""
    return read_table(spark, base_dir, "edge_lines")
