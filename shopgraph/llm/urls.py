"""Parts of URLs as column expressions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next slash, question mark or hash, A-Z as a-z; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark or hash; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))
