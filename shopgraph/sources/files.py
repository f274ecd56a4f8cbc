"""Reading export and edge files straight from storage.

Files are read as text with Spark's line reader (split at ``\\n`` only, so a carriage return stays
part of its line) and every line gets its 1-based number inside its file. Numbers are computed in
parallel: each input split counts its lines (one small row per split), the counts of the earlier
splits of the same file give the split's offset, and a line's number is its offset plus its place in
the split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopgraph.sources import edge_files, export_lines
from shopgraph.sources.tables import FIELD_COLUMNS


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """``source_file, line_no, line`` for every line of every file under ``path``."""
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("source_file", "_block").agg(F.count("*").alias("_n"), F.min("_seq").alias("_first"))
    earlier = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("source_file", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    numbered = raw.join(offsets, ["source_file", "_block"])
    line_no = (F.col("_offset") + F.col("_seq") - F.col("_first") + F.lit(1)).cast("bigint")
    return numbered.select("source_file", line_no.alias("line_no"), "line")


def file_card(spark: SparkSession, path: str) -> DataFrame:
    """Per file: size in bytes as stored, line count, data rows and header line."""
    lines = read_text_lines(spark, path)
    sizes = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_size").alias("n_bytes")
    ).distinct()
    card = export_lines.data_card(lines).drop("n_bytes")
    return card.join(sizes, "source_file").select("source_file", "n_bytes", "n_lines", "n_rows", "header")


def read_csv_exports(spark: SparkSession, path: str, columns: list[str] = FIELD_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Parse comma-separated export files (header on line 1) into typed rows and quarantined lines."""
    return export_lines.parse_exports(read_text_lines(spark, path), columns)


def read_edge_files(spark: SparkSession, path: str) -> DataFrame:
    """Saved ``entity<TAB>member`` files as ``source_file, line_no, entity, member``."""
    return edge_files.scan_edge_lines(read_text_lines(spark, path))
