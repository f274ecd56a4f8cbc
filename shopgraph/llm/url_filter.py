"""URL filter: fixed host and path rules first, then combinations of URL tokens mined from labelled pages.

FP-growth finds token combinations that are frequent among labelled pages, and association rules tell how
often such a page is bad. Combinations with enough support and confidence become blocking rules. They are
matched through an index from token to rule: a rule applies when all of its tokens are hit.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopgraph.llm.urls import url_host, url_path
from shopgraph.session import Scratch

BAD = "label=bad"


class UrlRule(NamedTuple):
    """``host`` stands for itself and all its subdomains; the URL's path must start with ``path``."""

    verdict: str
    host: str
    path: str


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens of a URL: each label of the host and its words, the host's end, words of the path."""
    labels = F.split(host, r"\.")
    words = lambda text, mark: F.transform(F.regexp_extract_all(F.lower(text), F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0)),
                                           lambda w: F.concat(F.lit(mark), w))
    return F.array_distinct(F.concat(F.transform(labels, lambda x: F.concat(F.lit("label:"), x)), words(host, "host:"),
                                     F.array(F.concat(F.lit("end:"), F.element_at(labels, -1))), words(path, "path:")))


def mine_rules(labelled: DataFrame, min_support: float = 0.002, min_confidence: float = 0.8, min_rows: int = 20,
               max_tokens: int = 4) -> DataFrame:
    """Blocking rules (``rule``: tokens, ``confidence``) from rows of ``tokens`` and boolean ``bad``.

    A rule's tokens occur together in at least ``min_support`` of the rows and in ``min_rows`` rows that are
    bad, and at least ``min_confidence`` of the rows that have them are bad. No labelled rows, no rules.
    """
    baskets = labelled.where("bad is not null").select(
        F.when(F.col("bad"), F.array_append("tokens", F.lit(BAD))).otherwise(F.col("tokens")).alias("items"))
    n = baskets.count()
    if not n:
        return labelled.sparkSession.createDataFrame([], "rule array<string>, confidence double")
    model = FPGrowth(itemsCol="items", minSupport=max(min_support, min_rows / n), minConfidence=min_confidence).fit(baskets)
    return model.associationRules.where(
        (F.col("consequent")[0] == BAD) & (F.size("antecedent") <= max_tokens)).select(F.col("antecedent").alias("rule"), "confidence")


def matched_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The rows of ``urls`` (``host``, ``path``, ``tokens``) that some rule blocks, each host and path once."""
    index = rules.select(F.xxhash64(F.array_sort("rule")).alias("number"), F.size("rule").alias("needed"), F.explode("rule").alias("token"))
    hits = urls.select("host", "path", F.explode("tokens").alias("token")).join(index, "token")
    full = hits.groupBy("host", "path", "number", "needed").agg(F.count("*").alias("got")).where("got = needed")
    return full.select("host", "path").distinct()


def _fitting_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule, host and path together, that fits; of equally long ones a blocking one."""
    table = F.array(*(F.struct(F.lit(len(r.host + r.path)).alias("length"), F.lit(r.verdict).alias("verdict"),
                               F.lit(r.host).alias("host"), F.lit(r.path).alias("path")) for r in rules))
    fits = F.filter(table, lambda r: ((host == r["host"]) | F.endswith(host, F.concat(F.lit("."), r["host"]))) & F.startswith(path, r["path"]))
    return F.array_max(fits)


def judge_urls(pages: DataFrame, labels: DataFrame, rules: Sequence[UrlRule] = (), url: str = "url", id_col: str = "page_id",
               label_id: str = "doc_id", quality: str = "quality", toxic: str = "toxic", **mining: float) -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule`` (the fitting fixed rule, else null), ``verdict``.

    Pages that no fixed rule fits are blocked if a mined rule matches, else allowed. ``labels`` refers to
    pages by id; a page is bad if its quality is 0 or it is toxic, and unlabelled if both are null. A null
    URL, or one without ``://``, has an empty host and path. Repeated rows and null ids stay; either table
    may be empty.
    """
    scratch = Scratch(pages.sparkSession, "urls")
    rows = scratch.write(pages.select(pages[id_col].alias("id"), url_host(pages[url]).alias("host"), url_path(pages[url]).alias("path")))
    marked = labels.select(labels[label_id].alias("id"), F.coalesce(
        (F.col(quality) == 0) | (F.col(toxic) == 1), F.col(quality) == 0, F.col(toxic) == 1).alias("bad"))
    tokens = url_tokens(F.col("host"), F.col("path")).alias("tokens")
    mined = mine_rules(rows.join(marked, "id").select(tokens, "bad"), **mining)
    urls = rows.select("host", "path").distinct().select("host", "path", tokens)
    blocked = scratch.write(matched_urls(urls, mined)).withColumn("mined", F.lit(True))
    fixed = _fitting_rule(F.col("host"), F.col("path"), rules) if rules else F.lit(None).cast(
        "struct<length:int,verdict:string,host:string,path:string>")
    judged = rows.join(blocked, ["host", "path"], "left").withColumn("fixed", fixed)
    return scratch.finish(judged.select(
        F.col("id").alias(id_col), "host", "path", F.concat("fixed.host", "fixed.path").alias("rule"),
        F.coalesce("fixed.verdict", F.when(F.col("mined"), "block"), F.lit("allow")).alias("verdict")))
