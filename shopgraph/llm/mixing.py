"""Mixing documents so that the token totals of soft domains match target weights.

A classifier trained on a labelled table gives every document a probability for each domain. Each document
then gets a rate, how often it should appear. The rates solve a least-squares problem, expected tokens per
domain against their targets, by projected gradient steps: a step needs one sum over all documents per
domain, moves every rate against the error of its domains, and lifts negative rates to zero. A scarce domain
reaches its target by rates above one, which repeat its documents.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopgraph.session import Scratch

# Labelled documents that the classifier is fitted on, at most about this many.
TRAINING_ROWS = 20_000
# Words that the classifier knows: the most frequent ones of its training texts, each in this share of them.
KNOWN_WORDS, WORD_SHARE = 1 << 14, 0.002
# Steps after which the rates are written, so that their expression stays short.
WRITTEN_STEPS = 8


def _words(rows: DataFrame) -> DataFrame:
    """Adds ``words``, and the shares of symbols and capitals among the characters."""
    text = F.coalesce(F.col("text"), F.lit(""))
    share = lambda others: F.length(F.regexp_replace(text, others, "")) / F.greatest(F.length(text), F.lit(1))
    return rows.withColumns({"words": F.array_remove(F.split(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), ""),
                             "symbols": share(r"[^#*$%&|<>!]+"), "capitals": share("[^A-Z]+")})


def _vocabulary(training: DataFrame) -> list[str]:
    """The words that enough training texts hold, most frequent first; at most ``KNOWN_WORDS``."""
    least = WORD_SHARE * training.count()
    held = training.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return [r.word for r in held.where(F.col("n") >= least).orderBy(F.desc("n"), "word").limit(KNOWN_WORDS).collect()]


def _posteriors(rows: DataFrame, labelled: DataFrame, domains: list[str], training_rows: int, scratch: Scratch) -> DataFrame:
    """``rows`` with ``n_tokens`` and one probability column ``p0``, ``p1``, ... per domain."""
    number = F.coalesce(*(F.when(F.col("domain") == d, F.lit(float(k))) for k, d in enumerate(domains)))
    known = labelled.where(F.col("domain").isin(domains) & F.col("id").isNotNull())
    n = known.count()
    part = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < 1_000_000 * training_rows // max(n, training_rows, 1)
    sample = F.broadcast(known.where(part).select("id", number.alias("label")).limit(2 * training_rows))  # bounded by its size
    training = scratch.write(_words(rows.join(sample, "id")).select("label", "words", "symbols", "capitals"))
    n_tokens = F.size("words").cast("long").alias("n_tokens")
    found = sorted(r.label for r in training.select("label").distinct().collect())
    if len(found) < 2:  # nothing to tell apart: everything is of the one domain seen, or of the first
        only = int(found[0]) if found else 0
        return _words(rows).select(*rows.columns, n_tokens, *(F.lit(float(k == only)).alias(f"p{k}") for k in range(len(domains))))
    # A vocabulary must not be empty, and no text holds the empty word.
    vocabulary = _vocabulary(training) or [""]
    model = Pipeline(stages=[
        CountVectorizerModel.from_vocabulary(vocabulary, inputCol="words", outputCol="counts", binary=True),
        VectorAssembler(inputCols=["counts", "symbols", "capitals"], outputCol="features"),
        LogisticRegression(family="multinomial", maxIter=60, regParam=1e-3, elasticNetParam=1.0)]).fit(training)
    scored = model.transform(_words(rows)).withColumn("p", vector_to_array("probability"))
    return scored.select(*rows.columns, n_tokens, *(
        F.coalesce(F.get("p", k), F.lit(0.0)).alias(f"p{k}") for k in range(len(domains))))


def fit_rates(table: DataFrame, weights: list[float], scratch: Scratch, limit: float | None = None, tolerance: float = 1e-3) -> DataFrame:
    """``table`` (``n_tokens``, ``p0``, ``p1``, ...) with the ``rate`` of each row, at most ``limit`` if there is one.

    The domain with the largest weight sets the scale: its tokens stay as they are. A weight of zero means
    that a domain is unwanted. Rows that more likely than not belong to such domains get rate zero, and the
    others are not judged by their small remaining doubts. Steps end when every domain is within
    ``tolerance`` of its target, or when they no longer change anything: a domain without any tokens, or
    held back by ``limit``, stays below its target.
    """
    if max(weights, default=0) <= 0:
        raise ValueError("at least one domain needs a weight above zero")
    wanted = [k for k, w in enumerate(weights) if w > 0]
    p, n_tokens = [F.col(f"p{k}") for k in wanted], F.col("n_tokens")
    usable = sum((F.col(f"p{k}") for k in range(len(weights)) if k not in wanted), F.lit(0.0)) <= 0.5

    def sums(table: DataFrame, columns: list[Column]) -> np.ndarray:
        return np.array([x or 0.0 for x in table.where(usable).agg(*map(F.sum, columns)).first()])

    start = sums(table, [n_tokens * x for x in p] + [n_tokens * x * y for x in p for y in p])
    have, products = start[:len(p)], start[len(p):].reshape(len(p), len(p))
    share = np.array([weights[k] for k in wanted])
    target = share * have[share.argmax()] / share.max()
    # Errors weighed by this inverse make a full step the longest one that always descends.
    inverse, scale = np.linalg.pinv(products, rcond=1e-12, hermitian=True), np.maximum(target, 1.0)
    rate, error, step = F.lit(1.0), have - target, 0
    while np.abs(error / scale).max() > tolerance:
        moved = rate - sum((F.lit(float(m)) * x for m, x in zip(inverse @ error, p, strict=True)), F.lit(0.0))
        rate, step = F.greatest(moved, F.lit(0.0)), step + 1
        if limit is not None:
            rate = F.least(rate, F.lit(limit))
        if step % WRITTEN_STEPS == 0:
            table, rate = scratch.write(table.withColumn("rate", rate)), F.col("rate")
        before, error = error, sums(table, [rate * n_tokens * x for x in p]) - target
        if np.abs((error - before) / scale).max() < tolerance / 100:
            break
    return table.withColumn("rate", F.when(usable, rate).otherwise(0.0))


def document_rates(docs: DataFrame, labelled: DataFrame, weights: Mapping[str, float], text: str = "text", id_col: str = "doc_id",
                   limit: float | None = None, training_rows: int = TRAINING_ROWS, seed: int = 17) -> DataFrame:
    """One row per document: id, ``n_tokens``, a probability ``p_<domain>`` for each domain, ``rate``, ``copies``.

    ``labelled`` has columns ``id`` and ``domain``; about ``training_rows`` of it, picked by a hash of the
    id, train the classifier, and rows whose domain has no weight are not used. ``copies`` rounds the rate
    up or down by a hash of the id, so that copies match rates on average and repeated runs agree. Rates
    have no upper ``limit`` unless one is given. Null
    and empty texts have no tokens. Repeated rows are rated alike; an empty table gives no rows.
    """
    domains, scratch = list(weights), Scratch(docs.sparkSession, "mixing")
    rows = docs.select(docs[id_col].alias("id"), docs[text].alias("text"))
    table = scratch.write(_posteriors(rows, labelled, domains, training_rows, scratch).drop("text"))
    draw = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 30)) / float(1 << 30)
    rated = fit_rates(table, list(weights.values()), scratch, limit)
    return scratch.finish(rated.select(
        F.col("id").alias(id_col), "n_tokens", *(F.col(f"p{k}").alias(f"p_{d}") for k, d in enumerate(domains)), "rate",
        F.floor(F.col("rate") + draw).alias("copies")))


def reached_weights(rates: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Per domain its ``target`` and ``reached`` share of the expected tokens, from the result of ``document_rates``."""
    tokens = [F.sum(F.col("rate") * F.col("n_tokens") * F.col(f"p_{d}")) for d in weights]
    whole = F.aggregate("tokens", F.lit(0.0), lambda total, x: total + x)
    rows = [F.struct(F.lit(d).alias("domain"), F.lit(w / sum(weights.values())).alias("target"),
                     F.try_divide(F.get("tokens", k), whole).alias("reached")) for k, (d, w) in enumerate(weights.items())]
    return rates.agg(F.array(*tokens).alias("tokens")).select(F.inline(F.array(*rows)))


def mix_documents(docs: DataFrame, labelled: DataFrame, weights: Mapping[str, float], id_col: str = "doc_id", **options) -> DataFrame:
    """The documents, each as often as its ``copies`` say, with their own columns. A null id counts as one id."""
    copies = document_rates(docs, labelled, weights, id_col=id_col, **options).groupBy(F.col(id_col).alias("id")).agg(
        F.first("copies").alias("copies")).where("copies > 0")
    rows = docs.select(docs[id_col].alias("row_id"), F.struct("*").alias("row"))
    repeated = rows.join(copies, F.col("row_id").eqNullSafe(F.col("id"))).select(
        "row", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return repeated.select("row.*")
