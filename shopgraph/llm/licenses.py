"""License statements in documents: ordered signature rules behind a keyword test.

The text is reduced to its words. A few gate words decide whether it is looked at more closely; then each
rule whose keyword is in the text is tried. Detections that lie inside another one of the same or a higher
priority are dropped, so that "cc by nc" inside "released under cc by nc 4.0" counts once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopgraph.llm.license_rules import GATE_WORDS, Rule, license_rules
from shopgraph.llm.text_spans import match_spans

DETECTION = "struct<label:string,priority:int,score:double,start:int,end:int>"


def normal_words(text: Column) -> Column:
    """Runs of letters and digits in lower case, with one blank before and after each; a single blank if there are none."""
    padded = F.concat(F.lit(" "), text, F.lit(" "))
    return F.lower(F.regexp_replace(padded, r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " "))


def _blanks(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))


def _detections(words: Column, rules: Sequence[Rule]) -> Column:
    """What the rules find, in rule order; places are counted in words from 0."""
    table = F.array(*(F.struct(
        F.lit(r.label).alias("label"), F.array(*map(F.lit, r.keywords)).alias("keywords"), F.lit(f"(?<= )(?:{r.pattern})(?= )").alias("pattern"),
        F.lit(r.priority).alias("priority"), F.lit(r.score).alias("score")) for r in rules))

    def found(rule: Column) -> Column:
        def place(state: Column, match: Column) -> Column:
            start = state["at"] + _blanks(match["before"])
            end = start + _blanks(match["text"])
            item = F.struct(rule["label"], rule["priority"], rule["score"], (start - 1).alias("start"), end.alias("end"))
            return F.struct(end.alias("at"), F.array_append(state["out"], item).alias("out"))

        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{DETECTION}>").alias("out"))
        return F.aggregate(match_spans(words, rule["pattern"]), start, place, lambda state: state["out"])

    return F.flatten(F.transform(F.filter(table, lambda r: F.exists(r["keywords"], lambda k: F.contains(words, k))), found))


def _without_contained(found: Column, priorities: Sequence[int]) -> Column:
    """Drop detections inside another of at least their priority. In order of start, longest first, one lies
    inside an earlier one exactly if it ends no later than the farthest end so far."""
    ordered = F.array_sort(found, lambda a, b: F.coalesce(
        F.nullif(a["start"] - b["start"], F.lit(0)), F.nullif(b["end"] - a["end"], F.lit(0)), b["priority"] - a["priority"]))

    def step(state: Column, item: Column) -> Column:
        covered = F.exists(F.map_entries(state["ends"]), lambda e: (e["key"] >= item["priority"]) & (e["value"] >= item["end"]))
        ends = F.transform_values(state["ends"], lambda p, end: F.when(p == item["priority"], F.greatest(end, item["end"])).otherwise(end))
        return F.struct(ends.alias("ends"), F.when(covered, state["out"]).otherwise(F.array_append(state["out"], item)).alias("out"))

    ends = F.create_map(*(F.lit(x) for p in priorities for x in (p, -1)))
    start = F.struct(ends.alias("ends"), F.array().cast(f"array<{DETECTION}>").alias("out"))
    return F.aggregate(ordered, start, step, lambda state: state["out"])


def scan_licenses(docs: DataFrame, text: str = "text", id_col: str = "doc_id", phrases: dict[str, str] | None = None) -> DataFrame:
    """One row per document: id, ``n_words``, ``phrases`` and ``licenses``.

    ``licenses`` holds what the rules detect: label, priority, score, and place in words from 0, end
    exclusive. ``phrases`` lists, in the same form, every place of the caller's own phrases (lower-case words
    to label), none of which is ever suppressed. Null and empty texts have no words. Repeated rows and null
    ids stay; other columns are not read.
    """
    rules, own = license_rules(), [Rule(label, (words,), words, 0, 1.0) for words, label in (phrases or {}).items()]
    empty = F.array().cast(f"array<{DETECTION}>")
    rows = docs.select(docs[id_col].alias(id_col), normal_words(F.coalesce(docs[text], F.lit(""))).alias("words"))
    any_of = lambda words: F.greatest(*(F.contains(F.col("words"), F.lit(w)) for w in words), F.lit(False))
    gated = F.when(any_of(GATE_WORDS), _without_contained(_detections(F.col("words"), rules), sorted({r.priority for r in rules})))
    mine = F.when(any_of([words for r in own for words in r.keywords]), _detections(F.col("words"), own)) if own else F.lit(None)
    return rows.select(id_col, (_blanks(F.col("words")) - 1).cast("long").alias("n_words"),
                       F.coalesce(mine, empty).alias("phrases"), F.coalesce(gated, empty).alias("licenses"))
