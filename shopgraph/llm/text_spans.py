"""Places of regular-expression matches, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_SPANS = "array<struct<start:int,end:int,before:string,text:string>>"


def match_spans(text: Column, pattern: Column) -> Column:
    """All leftmost non-overlapping matches of ``pattern``: start and end in characters (end exclusive), the
    text since the match before, and the match itself.

    Splitting at the pattern gives what lies between the matches; positions are the running sum of lengths.
    """
    between = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    pairs = F.slice(F.arrays_zip(between.alias("before"), found.alias("text")), F.lit(1), F.size(found))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["before"])
        end = start + F.length(pair["text"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["before"], pair["text"])
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(NO_SPANS).alias("spans"))
    return F.aggregate(pairs, start, step, lambda state: state["spans"])
