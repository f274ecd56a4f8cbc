"""Column expressions: built-in Spark functions only, so they stay inside whole-stage codegen."""

from shopgraph.functions.columns import (
    AMOUNT_PATTERN,
    AMOUNT_TYPE,
    as_column,
    bin_center,
    convert_delimiter,
    contains_ci,
    is_digits,
    non_blank,
    parse_amount,
    reorder_fields,
    strip_quotes,
)

__all__ = [
    "AMOUNT_PATTERN",
    "AMOUNT_TYPE",
    "as_column",
    "bin_center",
    "contains_ci",
    "convert_delimiter",
    "is_digits",
    "non_blank",
    "parse_amount",
    "reorder_fields",
    "strip_quotes",
]
