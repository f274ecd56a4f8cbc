"""Spellings of one value: texts that differ only in letter case, Unicode form or white space."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopgraph.operators.sizing import BROADCAST_ROW_LIMIT, materialize

# The characters with the Unicode property White_Space.
WHITE_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+")


def spelling_key(text: str) -> str:
    """The same for all spellings of a value: folded case, decomposed accents, single inner blanks."""
    decomposed = lambda x: unicodedata.normalize("NFD", x)
    return WHITE_SPACE.sub(" ", decomposed(decomposed(text).casefold())).strip(" ")


def _keys(values: pd.Series) -> pd.Series:
    return values.map(spelling_key)


def unified_spellings(df: DataFrame, columns: list[str]) -> DataFrame:
    """The spelling that each stored value is replaced by: ``column, value, unified, n``.

    That is the spelling of most rows, the smallest text among equals. Only distinct values are compared.
    """
    counts = df.select(*columns).unpivot([], columns, "column", "value").where(F.col("value").isNotNull()).groupBy("column", "value").agg(
        F.count("*").alias("n"))
    keyed = materialize(counts.withColumn("key", F.pandas_udf(_keys, "string")("value")), "spellings")
    best = keyed.groupBy("column", "key").agg(F.min(F.struct(-F.col("n"), "value")).alias("best"))
    return keyed.join(best, ["column", "key"]).select("column", "value", F.col("best.value").alias("unified"), "n")


def replace_spellings(df: DataFrame, spellings: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` with the unified spellings in ``columns``; everything else stays as it is."""
    changed = materialize(spellings.where(F.col("value") != F.col("unified")), "changed-spellings")
    small = changed.count() <= BROADCAST_ROW_LIMIT
    new: dict[str, Column] = {}
    for column in columns:
        known = changed.where(F.col("column") == column).select(F.col("value").alias(column), F.col("unified").alias(f"_{column}"))
        df = df.join(F.broadcast(known) if small else known, column, "left")
        new[column] = F.coalesce(f"_{column}", column)
    return df.withColumns(new).drop(*(f"_{c}" for c in columns))
