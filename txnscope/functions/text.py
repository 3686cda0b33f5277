"""Text helpers for names sent by terminals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(text) -> Column:
    """Remove surrounding white space of any kind (Unicode-aware), keeping inner spaces."""
    return F.regexp_replace(_col(text), r"(?U)^\s+|\s+$", "")


def loose_key(text) -> Column:
    """Comparison key: surrounding white space removed and case folded, so that ß equals SS."""
    return F.upper(strip_whitespace(text))
