"""Text normalisation for grouping descriptive values."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def normalized(c: Column | str) -> Column:
    """Lower case with leading and trailing white space removed; null stays null.

    ``trim`` with no characters removes only spaces, so tabs, line breaks and
    other white space are stripped with a regular expression.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))
