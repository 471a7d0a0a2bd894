"""Short fingerprints of texts that stay alike when the texts do.

All groups of three neighbouring bytes of a text are hashed into buckets.  The
fingerprint says for each bucket in which quarter its count lies among all
buckets of the text, two bits each, and about how long the text is.  The
difference of two fingerprints is the sum of the steps between their quarters;
what unrelated texts reach on average is its upper bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 512
#: Steps between two quarters picked at random, on average.
STEPS = 1.25
#: A length code is the logarithm of the number of bytes to this base; a step in it counts as much as one bucket's.
LENGTH_BASE = 1.1
#: Bytes looked at together; one longer text is still taken whole.
TOGETHER = 1 << 20


def digests(texts: list[bytes]) -> np.ndarray:
    """A row of bytes for each text: the length code, then the quarters of four buckets in each."""
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts) + b"\0\0", dtype=np.uint8).astype(np.uint32)
    key = (data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]) * np.uint32(0x9E3779B1)
    bucket = (key >> np.uint32(32 - (BUCKETS.bit_length() - 1))).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), sizes)
    ends = np.cumsum(sizes)
    for last in (1, 2):  # groups that would reach into the next text go to a text that isn't there
        text[(ends - last)[sizes >= last]] = len(texts)
    counts = np.bincount(text * BUCKETS + bucket, minlength=(len(texts) + 1) * BUCKETS)
    counts = counts[:len(texts) * BUCKETS].reshape(-1, BUCKETS)
    quarter = BUCKETS // 4
    limits = np.partition(counts, [quarter - 1, 2 * quarter - 1, 3 * quarter - 1], axis=1)
    codes = sum((counts > limits[:, [k * quarter - 1]]).astype(np.uint8) for k in (1, 2, 3))
    packed = codes[:, 0::4] | codes[:, 1::4] << 2 | codes[:, 2::4] << 4 | codes[:, 3::4] << 6
    length = np.minimum(np.log(np.maximum(sizes, 1)) / np.log(LENGTH_BASE), 255).astype(np.uint8)
    return np.concatenate([length[:, None], packed], 1)


def fingerprint(text: str | Column) -> Column:
    """The fingerprint of each text in hexadecimal digits; a null text counts as empty."""
    @F.pandas_udf("string")
    def of(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            out, held, size = [], [], 0
            for t in [*texts, None]:
                if t is not None:
                    held.append(bytes(t))
                    size += len(t)
                if held and (t is None or size >= TOGETHER):
                    out += [row.tobytes().hex() for row in digests(held)]
                    held, size = [], 0
            yield pd.Series(out, dtype="object")

    return of(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary"))


def likeness(a: str | Column, b: str | Column) -> Column:
    """How alike two fingerprints are: 1 for equal ones, about 0 for those of unrelated texts; null if one is."""
    @F.pandas_udf("double")
    def of(left: pd.Series, right: pd.Series) -> pd.Series:
        both = left.notna() & right.notna()
        out = np.full(len(left), np.nan)
        if both.any():
            x, y = (np.frombuffer(bytes.fromhex("".join(s[both])), np.uint8).reshape(int(both.sum()), -1)
                    for s in (left, right))
            steps = np.abs(x[:, 0].astype(int) - y[:, 0])
            for shift in (0, 2, 4, 6):
                steps += np.abs((x[:, 1:] >> shift & 3).astype(np.int8) - (y[:, 1:] >> shift & 3)).sum(1)
            out[both] = 1 - np.minimum(steps / (STEPS * BUCKETS), 1)
        return pd.Series(out).astype("Float64") if not both.all() else pd.Series(out)

    return of(a, b)


def with_fingerprints(docs: DataFrame, **texts: str) -> DataFrame:
    """``docs`` with a column for each of ``texts``, named ``name=column of the text``.

    Equal texts have equal fingerprints.  Texts of fewer than three bytes have
    the fingerprint of an empty one, but for their length.  Every row gives a row.
    """
    return docs.select("*", *[fingerprint(F.col(column)).alias(name) for name, column in texts.items()])
