"""String helpers counted in Unicode code points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def replace_range(col: Column, start: int, end: int, text: str) -> Column:
    """Replace characters ``[start, end)`` (0-based) with ``text``.

    A string shorter than ``start`` gives null; one shorter than ``end`` keeps
    its first ``start`` characters followed by ``text``.
    """
    if start < 0 or end < start:
        raise ValueError("need 0 <= start <= end")
    head = F.substring(col, 1, start) if start > 0 else F.lit("")
    rest = F.when(F.length(col) > end, F.substring(col, end + 1, 2 ** 31 - 1)).otherwise(F.lit(""))
    return F.when(F.length(col) >= start, F.concat(head, F.lit(text), rest))
