"""Saved ``entity<TAB>member`` edge files written by earlier cluster runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scan_edge_lines(edge_lines: DataFrame) -> DataFrame:
    """Split each line at its first tab into entity and member, nothing trimmed or unquoted.

    A line without a tab gives the whole line as entity and a null member; empty text stays empty.
    """
    tab = F.locate("\t", F.col("line"))
    return edge_lines.select(
        "source_file",
        "line_no",
        F.when(tab > 0, F.substring(F.col("line"), F.lit(1), tab - 1)).otherwise(F.col("line")).alias("entity"),
        F.when(tab > 0, F.expr("substring(line, locate('\t', line) + 1)")).alias("member"),
    )


def saved_edges(edge_lines: DataFrame) -> DataFrame:
    """Usable edges of saved files: lines with a tab and a non-empty entity, repeats kept."""
    return (
        scan_edge_lines(edge_lines)
        .where(F.col("member").isNotNull() & (F.col("entity") != ""))
        .select("entity", "member")
    )
