"""From raw documents to token files: quality rules, near duplicates, benchmark leaks, mixing, tokens.

Every stage takes the documents that the one before it kept and the folder of the other tables. Its result
is written and read again before the next stage, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgraph.llm.decontamination import drop_leaks
from shopgraph.llm.mixing import mix_documents
from shopgraph.llm.near_dedup import near_duplicates
from shopgraph.llm.quality import keep_good
from shopgraph.llm.queries import labelled_domains, tokenizer_path
from shopgraph.llm.token_files import read_token_index, write_token_files
from shopgraph.session import work_dir
from shopgraph.sources.tables import read_table

# Shares of the languages among the tokens. The quality rules have already taken out poor text; toxic text goes here.
WEIGHTS = {"en": 0.5, "fr": 0.2, "de": 0.2, "es": 0.1, "toxic": 0.0}


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat themselves, are too short or are mostly symbols."""
    return keep_good(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies."""
    copies = near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the languages of clean text to their target weights, and drop toxic text."""
    languages = docs.select(F.col("doc_id").alias("id"), "lang").distinct()
    domain = F.when(F.col("domain") == "toxic", "toxic").when(F.col("domain").isNotNull(), F.col("lang"))
    labelled = labelled_domains(spark, sf_dir).join(languages, "id").select("id", domain.alias("domain"))
    return mix_documents(docs, labelled, WEIGHTS)


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files; the result says where each document lies in them."""
    path = work_dir(spark, "token-files")
    write_token_files(docs, path, tokenizer_path())
    return read_token_index(spark, path)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_dedup),
    ("benchmark decontamination", decontamination),
    ("mixing", mixing),
    ("token files", token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = work_dir(spark, "stage")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
