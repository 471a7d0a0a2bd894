"""Merging intervals that overlap or touch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Intervals are merged day by day first.
CHUNK_S = 86_400


def merge_intervals(df: DataFrame, keys: list[str], start: str, end: str, longest_s: int,
                    first: dict[str, Column], then: dict[str, Column], chunk_s: int = CHUNK_S,
                    chunk: str | None = None) -> DataFrame:
    """One row for each run of intervals ``[start, end]`` of a key that overlap or touch.

    Intervals, of at most ``longest_s`` seconds, are merged within chunks of time by
    their start.  Only runs near the edges of a chunk can go on in another one, so
    only these are compared across chunks: a key that never rests isn't sorted in
    one task.  ``first`` are aggregates over intervals, ``then`` aggregates over the
    results of ``first``.  ``chunk`` names a column that holds the number of each
    interval's chunk; rows that lie together by it and the keys aren't shuffled again.
    """
    def numbered(rows: DataFrame, part: list[str]) -> DataFrame:
        """``rows`` with ``_run``: how many gaps come before each in its part."""
        order = Window.partitionBy(*part).orderBy(start, end)
        reached = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
        return (rows.withColumn("_gap", (F.col(start) > reached).cast("int"))
                .withColumn("_run", F.sum(F.coalesce("_gap", F.lit(0))).over(
                    order.rowsBetween(Window.unboundedPreceding, Window.currentRow))).drop("_gap"))

    chunked = df.withColumn("_chunk", F.col(chunk) if chunk else F.floor(F.unix_seconds(start) / chunk_s))
    runs = (numbered(chunked, [*keys, "_chunk"]).groupBy(*keys, "_chunk", "_run")
            .agg(F.min(start).alias(start), F.max(end).alias(end), *[c.alias(n) for n, c in first.items()]))
    edge = ((F.unix_seconds(start) <= F.col("_chunk") * chunk_s + longest_s)
            | (F.unix_seconds(end) >= (F.col("_chunk") + 1) * chunk_s))
    runs = runs.withColumn("_edge", edge)
    inner = runs.where(~F.col("_edge")).drop("_run", "_chunk", "_edge")
    merged = (numbered(runs.where("_edge").drop("_run", "_chunk", "_edge"), keys).groupBy(*keys, "_run")
              .agg(F.min(start).alias(start), F.max(end).alias(end), *[c.alias(n) for n, c in then.items()]).drop("_run"))
    alone = inner.groupBy(*keys, start, end).agg(*[c.alias(n) for n, c in then.items()])
    return merged.unionByName(alone)
