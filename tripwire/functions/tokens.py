"""Tokenising text on single spaces, the way Java's ``String.split(" ")`` does.

Java's split keeps leading and inner empty tokens and drops trailing ones.
Spark's ``split`` keeps trailing empties, so the text is right-trimmed of
spaces first.  Two cases need care: ``''`` gives ``['']`` and a line of only
spaces gives ``[]``.  Tabs and other white space are ordinary characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def split_tokens(col: str | Column) -> Column:
    c = _c(col)
    right_trimmed = F.rtrim(c)
    return (F.when(c == F.lit(""), F.array(F.lit("")))
            .when(right_trimmed == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(right_trimmed, " ")))


def first_token(tokens: Column) -> Column:
    return F.get(tokens, 0)


def rest_tokens(tokens: Column) -> Column:
    """All tokens after the first, in order (possibly empty)."""
    return F.slice(tokens, 2, F.greatest(F.size(tokens), F.lit(1)))


def non_empty(tokens: Column) -> Column:
    return F.array_remove(tokens, "")
