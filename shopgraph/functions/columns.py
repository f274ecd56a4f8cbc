"""Scalar column expressions shared by the operators.

Every function returns a ``Column`` built from ``pyspark.sql.functions`` so Catalyst can push filters
down and keep the work inside generated code; none of them evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A spend amount is an optional minus, digits, and optionally a point with one or two digits.
# Anything else ("NA", "", "1.2e3", " 12", "45k") is unreadable and becomes null.
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
AMOUNT_TYPE = "decimal(18,2)"


def as_column(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_amount(col: str | Column) -> Column:
    """Amount text as DECIMAL(18,2) when it is well formed, else null (never an error under ANSI mode)."""
    c = as_column(col)
    return F.when(c.rlike(AMOUNT_PATTERN), c.try_cast(AMOUNT_TYPE)).cast(AMOUNT_TYPE)


def non_blank(col: str | Column) -> Column:
    """True when the text is neither null nor empty (blanks are content, so " " counts)."""
    c = as_column(col)
    return c.isNotNull() & (c != F.lit(""))


def is_digits(col: str | Column) -> Column:
    """True only for one or more ASCII digits; null, blanks and signs are not digits."""
    c = as_column(col)
    return F.coalesce(c.rlike(r"^[0-9]+\z"), F.lit(False))


def contains_ci(col: str | Column, text: str) -> Column:
    """Substring test ignoring ASCII letter case (``(?i)`` without Unicode folding)."""
    c = as_column(col)
    quoted = "".join("\\" + ch if not ch.isalnum() else ch for ch in text)
    return F.coalesce(c.rlike("(?i)" + quoted), F.lit(False))


def strip_quotes(col: str | Column) -> Column:
    """Delete every double quote, inner ones included."""
    return F.translate(as_column(col), '"', "")


def convert_delimiter(col: str | Column, old: str = ",", new: str = "\t") -> Column:
    """Replace every occurrence of one delimiter character by another, quoted or not."""
    return F.translate(as_column(col), old, new)


def reorder_fields(col: str | Column, first: int = 2, second: int = 1) -> Column:
    """Split at runs of spaces and tabs (ignoring leading and trailing ones) and emit two fields, tab-joined.

    A missing field is empty text, so ``"\\t77"`` gives ``"\\t77"`` for the default swap of fields 1 and 2.
    """
    fields = F.regexp_extract_all(as_column(col), F.lit(r"[^ \t]+"), 0)

    def pick(position: int) -> Column:
        return F.coalesce(F.get(fields, position - 1), F.lit(""))

    return F.concat(pick(first), F.lit("\t"), pick(second))


def bin_center(col: str | Column, width: float = 5000) -> Column:
    """Centre of the half-open bin ``[k*w, (k+1)*w)`` holding the value; negatives fall below zero."""
    c = as_column(col)
    return (F.floor(c / F.lit(width)) * F.lit(width)).cast("double") + F.lit(width / 2.0)
