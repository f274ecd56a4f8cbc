"""The operators applied to a folder of tables, each over its whole table with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgraph.llm.collocations import find_collocations
from shopgraph.llm.decontamination import find_leaks
from shopgraph.llm.licenses import scan_licenses
from shopgraph.llm.line_dedup import repeated_lines
from shopgraph.llm.mixing import document_rates
from shopgraph.llm.near_dedup import near_duplicates
from shopgraph.llm.personal_data import KINDS, find_personal_data
from shopgraph.llm.quality import judge_quality
from shopgraph.llm.token_files import read_token_index, write_token_files
from shopgraph.llm.url_filter import UrlRule, judge_urls
from shopgraph.session import work_dir
from shopgraph.sources.tables import read_table

# License phrases that are always reported, as lower-case words.
LICENSE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
# Kinds of personal data that have their own counts and checksum.
COUNTED_KINDS = ("email", "ip", "card", "phone")
URL_RULES = (
    UrlRule("allow", "org", "/"), UrlRule("block", "example.org", "/es/"), UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"), UrlRule("block", "com", "/de/"),
)
# Shares of the mixed corpus by what the labelled table says of a document.
DOMAIN_WEIGHTS = {"good": 0.92, "poor": 0.08, "toxic": 0.0}
TOKENIZER = "word_bpe_49k.json"


def license_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licenses stated in each document: places of the fixed phrases, all labels, and the best score."""
    found = scan_licenses(read_table(spark, base_dir, "documents"), phrases=LICENSE_PHRASES)
    labels = lambda *columns: F.array_join(F.array_sort(F.array_distinct(F.concat(*(F.col(f"{c}.label") for c in columns)))), ",")
    best = F.greatest(F.array_max("phrases.score"), F.array_max("licenses.score"))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min("phrases.start").cast("long").alias("first_word"),
        F.array_max("phrases.start").cast("long").alias("last_word"), labels("phrases").alias("base_labels"),
        labels("phrases", "licenses").alias("labels"), F.coalesce(best, F.lit(0.0)).alias("score"))


def repeated_line_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of each document that repeat an earlier line of the corpus, up to two edits."""
    return repeated_lines(read_table(spark, base_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles, and which one stays."""
    return near_duplicates(read_table(spark, base_dir, "documents"), shingle_words=3, similarity_percent=85)


def tokenizer_path(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the corpus as token files and report, from the files, where each document lies."""
    path = work_dir(spark, "token-files")
    write_token_files(read_table(spark, base_dir, "documents"), path, tokenizer_path())
    return read_token_index(spark, path)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items that documents contain, exactly or with a few words changed."""
    return find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repetition and symbol figures of each document, and whether it is good enough to keep."""
    return judge_quality(read_table(spark, base_dir, "documents"))


def personal_data_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document holds personal data; the common kinds also as counts and one checksum."""
    found = find_personal_data(read_table(spark, base_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda *kinds: F.filter("found", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in COUNTED_KINDS),
                        F.sha2(listed(of(*COUNTED_KINDS)), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
                        (F.size("found") > 0).alias("has_personal_data"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by fixed rules first and mined token combinations second."""
    return judge_urls(read_table(spark, base_dir, "pages"), read_table(spark, base_dir, "labels"), URL_RULES)


def labelled_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(id, domain)`` of labelled documents: toxic, poor or good."""
    domain: Column = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    return read_table(spark, base_dir, "labels").select(F.col("doc_id").alias("id"), domain.alias("domain"))


def mixing_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each document should appear so that domains reach their target weights."""
    return document_rates(read_table(spark, base_dir, "documents"), labelled_domains(spark, base_dir), DOMAIN_WEIGHTS)


def collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep together most."""
    return find_collocations(read_table(spark, base_dir, "documents"))
