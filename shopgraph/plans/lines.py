"""Analyses of raw partner export lines (``purchase_lines``) and saved edge files (``edge_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgraph.defaults import EXCLUDE_TEXT, MATCH_TEXT
from shopgraph.functions import convert_delimiter as convert_delimiter_of
from shopgraph.functions import reorder_fields as reorder_fields_of
from shopgraph.functions import strip_quotes as strip_quotes_of
from shopgraph.operators import profiling
from shopgraph.sources import edge_files, export_lines
from shopgraph.sources.tables import edge_lines, purchase_lines


def line_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw export lines as stored."""
    return export_lines.line_scan(purchase_lines(spark, base_dir))


def data_card(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, lines, data rows and header per export file."""
    return export_lines.data_card(purchase_lines(spark, base_dir))


def match_count_ci(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data lines mentioning 'female' in any letter case."""
    return profiling.count_matching_lines(purchase_lines(spark, base_dir), MATCH_TEXT)


def exclude_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-empty data lines that do not mention Electronics."""
    return profiling.exclude_lines(purchase_lines(spark, base_dir), EXCLUDE_TEXT)


def convert_delimiter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export lines with every comma turned into a tab."""
    lines = purchase_lines(spark, base_dir)
    return lines.select("source_file", "line_no", convert_delimiter_of("line").alias("value"))


def edge_file_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saved edge lines split into entity and member."""
    return edge_files.scan_edge_lines(edge_lines(spark, base_dir))


def strip_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saved edge lines without double quotes."""
    lines = edge_lines(spark, base_dir)
    return lines.select("source_file", "line_no", strip_quotes_of("line").alias("value"))


def reorder_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saved edge lines with their first two blank-separated fields swapped."""
    lines = edge_lines(spark, base_dir)
    return lines.select("source_file", "line_no", reorder_fields_of("line").alias("value"))


def csv_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed purchase rows parsed from the export lines (not written)."""
    typed, _ = export_lines.parse_exports(purchase_lines(spark, base_dir))
    return typed.drop("received_at")


def saved_cluster_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster sizes from saved edge files, smallest first."""
    edges = edge_files.saved_edges(edge_lines(spark, base_dir))
    return edges.groupBy("entity").agg(F.count("*").alias("n")).orderBy("n", "entity")


# Reference SQL (DuckDB dialect) for the analyses above, over views named after the tables.
LINE_SCAN_SQL = "SELECT source_file, line_no, line AS value FROM purchase_lines"
DATA_CARD_SQL = (
    "SELECT source_file, CAST(sum(octet_length(encode(line)) + 1) AS BIGINT) AS n_bytes, count(*) AS n_lines, "
    "count(*) FILTER (WHERE line_no <> 1 AND regexp_replace(line, '\\r$', '') <> '') AS n_rows, "
    "max(CASE WHEN line_no = 1 THEN line END) AS header FROM purchase_lines GROUP BY source_file"
)
MATCH_COUNT_CI_SQL = "SELECT count(*) AS n FROM purchase_lines WHERE line_no <> 1 AND regexp_matches(line, '[Ff][Ee][Mm][Aa][Ll][Ee]')"
EXCLUDE_ROWS_SQL = (
    "SELECT source_file, line_no, line FROM purchase_lines WHERE line_no <> 1 AND line <> '' "
    "AND NOT contains(line, 'Electronics')"
)
CONVERT_DELIMITER_SQL = "SELECT source_file, line_no, replace(line, ',', chr(9)) AS value FROM purchase_lines"
EDGE_FILE_SCAN_SQL = (
    "SELECT source_file, line_no, CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) "
    "ELSE line END AS entity, CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) END AS member "
    "FROM edge_lines"
)
STRIP_QUOTES_SQL = "SELECT source_file, line_no, replace(line, '\"', '') AS value FROM edge_lines"
REORDER_FIELDS_SQL = (
    "SELECT source_file, line_no, coalesce(f[2], '') || chr(9) || coalesce(f[1], '') AS value FROM "
    "(SELECT source_file, line_no, regexp_extract_all(line, '[^ \\t]+') AS f FROM edge_lines)"
)
SAVED_CLUSTER_SIZES_SQL = (
    "SELECT entity, count(*) AS n FROM (SELECT substr(line, 1, strpos(line, chr(9)) - 1) AS entity FROM edge_lines "
    "WHERE strpos(line, chr(9)) > 0) WHERE entity <> '' GROUP BY entity ORDER BY n, entity"
)

# Parsed export lines: the same grammar written for DuckDB's regular-expression engine.
_TEXT = "regexp_replace(regexp_replace(line, '^﻿', ''), '\\r$', '')"
_FIELD = '"(?:[^"]|"")*"|[^,"]*'
CSV_PARSE_SQL = f"""
WITH cleaned AS (
  SELECT source_file, line_no, {_TEXT} AS text FROM purchase_lines WHERE line_no <> 1),
tokens AS (
  SELECT source_file, line_no,
         list_transform(regexp_extract_all(',' || text, ',({_FIELD})', 1),
                        lambda t: CASE WHEN t = '' THEN NULL
                                  WHEN left(t, 1) = '"' THEN replace(t[2:-2], '""', '"')
                                  ELSE t END) AS f
  FROM cleaned
  WHERE text <> '' AND regexp_full_match(text, '(?:{_FIELD})(?:,(?:{_FIELD}))*'))
SELECT source_file, line_no, f[1] AS customer_id, f[2] AS c2, f[3] AS gender, f[4] AS income, f[5] AS c5,
       f[6] AS region, f[7] AS c7, f[8] AS c8, f[9] AS amount, f[10] AS category, f[11] AS c11, f[12] AS c12,
       CASE WHEN regexp_full_match(f[9], '-?[0-9]+(\\.[0-9]{{1,2}})?') THEN TRY_CAST(f[9] AS DECIMAL(18,2)) END AS amount_value
FROM tokens WHERE len(f) = 12
"""
