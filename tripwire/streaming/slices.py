"""Window results that stay right when rows come late and rules change.

Rows of a stream and the results of their windows are kept by slice of time.  A
batch reads the slices that its rows reach, works their results out anew and
writes these slices whole; of every slice, the newest writing counts.  An alert
that no longer holds is thereby taken back, and a batch costs what it changes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire import scratch
from tripwire.streaming.runner import BATCH, read_sink, write_batch

SLICE = "slice"
#: Seconds in a slice.
WIDTH = 60
#: History is written whole, in few files, every so many batches.
COMPACT_EVERY = 32


def slice_of(time: str | Column) -> Column:
    return F.floor(F.unix_seconds(time) / WIDTH).cast("bigint")


def _spread(slices: DataFrame, before: int, after: int) -> DataFrame:
    """The slices from ``before`` each of ``slices`` up to ``after`` it."""
    return slices.select(F.explode(F.sequence(F.col(SLICE) - before, F.col(SLICE) + after)).alias(SLICE)).distinct()


def in_slices(rows: DataFrame, slices: DataFrame) -> DataFrame:
    """Rows in ``slices``; their range is a plain filter, so files without any aren't read."""
    low, high = slices.agg(F.min(SLICE), F.max(SLICE)).first()
    if low is None:
        return rows.limit(0)
    return rows.where(F.col(SLICE).between(low, high)).join(F.broadcast(slices), SLICE, "left_semi")


class SlicedTable:
    """A table whose slices of time are replaced by batches; a retried batch replaces its own rows."""

    def __init__(self, spark: SparkSession, path: str, columns: str):
        self.spark, self.path, self.columns = spark, path, columns
        self.written: set[int] = set()

    def _log(self, before: int | None) -> DataFrame:
        log = read_sink(self.spark, f"{self.path}/log", f"{SLICE} bigint, kept_from bigint")
        return log if before is None else log.where(F.col(BATCH) < before)

    def replace(self, rows: DataFrame, slices: DataFrame, batch_id: int, kept_from: int | None = None) -> None:
        """Write ``slices`` anew with ``rows``, which have a column ``slice``."""
        write_batch(rows, f"{self.path}/rows", batch_id)
        write_batch(slices.select(SLICE, F.lit(kept_from).cast("bigint").alias("kept_from")),
                    f"{self.path}/log", batch_id)
        self.written.add(batch_id)
        scratch.made(f"{self.path}/rows/{BATCH}={batch_id}")

    def read(self, before: int | None = None) -> DataFrame:
        """The rows as batch ``before`` finds them, or the present ones."""
        newest = self._log(before).groupBy(SLICE).agg(F.max(BATCH).alias(BATCH))
        rows = read_sink(self.spark, f"{self.path}/rows", f"{self.columns}, {SLICE} bigint")
        return rows.join(F.broadcast(newest), [SLICE, BATCH]).drop(BATCH)

    def written_by(self, batch_id: int) -> DataFrame:
        """The rows that a batch wrote."""
        rows = read_sink(self.spark, f"{self.path}/rows", f"{self.columns}, {SLICE} bigint")
        return rows.where(F.col(BATCH) == batch_id).drop(BATCH, SLICE)

    def holds(self, slices: DataFrame, before: int) -> bool:
        """Whether any of ``slices`` was written before a batch."""
        return not self._log(before).join(F.broadcast(slices), SLICE, "left_semi").isEmpty()

    def kept_from(self, before: int) -> int | None:
        """The first slice that wasn't forgotten."""
        return self._log(before).agg(F.max("kept_from")).first()[0]

    def clean(self, before: int) -> None:
        """Remove files of earlier batches of this run that no slice needs any more."""
        old = {b for b in self.written if b < before}
        if old:
            needed = {r[0] for r in self._log(before).groupBy(SLICE).agg(F.max(BATCH).alias("b")).select("b")
                      .distinct().collect()}
            for batch in old - needed:
                scratch.remove(self.spark, f"{self.path}/rows/{BATCH}={batch}")
                self.written.discard(batch)


class WindowedResults:
    """The results of time windows over a stream's rows.

    ``keys`` identify a row; copies have the same time.  Without keys every row is
    taken as it comes, which suits sources without copies and results that copies
    don't change.  With ``lifetime_s``, rows
    so much older than the newest one are forgotten when history is compacted.
    Should a later batch need them, ``archive`` gives them again (a table of all rows
    with the history's columns); without an archive, rows that late are left out.
    """

    def __init__(self, spark: SparkSession, path: str, time: str, keys: list[str], columns: str,
                 result_columns: str, result_time: str, lifetime_s: int | None = None,
                 archive: Callable[[], DataFrame] | None = None, compact_every: int = COMPACT_EVERY):
        self.time, self.keys, self.result_time = time, keys, result_time
        self.history = SlicedTable(spark, f"{path}/history", columns)
        self.results = SlicedTable(spark, f"{path}/results", result_columns)
        self.lifetime_s, self.archive, self.compact_every = lifetime_s, archive, compact_every

    def add(self, rows: DataFrame, batch_id: int, judge: Callable[[DataFrame], DataFrame], reach_s: int,
            changed_from: int | None = None) -> None:
        """Take in a batch's ``rows`` and work out the results that they, or new rules, change.

        ``judge`` makes results of rows.  One at time ``t`` may depend on rows of the
        ``reach_s`` seconds before it.  Results from the second ``changed_from`` on
        are all judged again.
        """
        self.history.clean(batch_id)
        back = -(-reach_s // WIDTH)
        forgotten = self.history.kept_from(batch_id) if self.lifetime_s else None
        old = self.history.read(batch_id)
        new = rows.withColumn(SLICE, slice_of(self.time))
        if self.keys:  # shuffled first, so that no task sorts what it reads
            new = new.repartition(*self.keys).dropDuplicates(self.keys)
        if forgotten is not None and self.archive is None:
            new = new.where(F.col(SLICE) >= forgotten)
        new_rows = new = new.persist()
        slices = touched = new.select(SLICE).distinct().persist()  # read many times, and new rows but once
        if self.keys and self.history.holds(touched, batch_id):
            new = new.join(in_slices(old, touched).select(SLICE, *self.keys), [SLICE, *self.keys], "left_anti")
        affected = _spread(touched, 0, back)
        archived = None
        if forgotten is not None and self.archive:
            archived = self.archive().withColumn(SLICE, slice_of(self.time)).where(F.col(SLICE) < forgotten)
        if changed_from is not None:
            known = old.select(SLICE).union(archived.select(SLICE) if archived else old.select(SLICE).limit(0))
            affected = affected.union(_spread(known.distinct(), 0, back)
                                      .where(F.col(SLICE) >= changed_from // WIDTH)).distinct()
        if forgotten is not None and self.archive is None:  # what is left can't fill the windows before
            affected = affected.where(F.col(SLICE) >= forgotten + back)
        affected = affected.persist()
        needed = _spread(affected, back, 0)
        seen = new
        if self.history.holds(needed, batch_id):
            seen = in_slices(old, needed).unionByName(new)
        if archived is not None:
            seen = seen.unionByName(in_slices(archived, needed)).dropDuplicates(self.keys)
        if seen is not new_rows:
            seen = seen.persist()  # several windows are made of it
        found = judge(seen.drop(SLICE)).withColumn(SLICE, slice_of(self.result_time))
        self.results.replace(found.join(F.broadcast(affected), SLICE, "left_semi"), affected, batch_id)
        self._remember(old, new, touched, batch_id, forgotten)
        for df in (seen, affected, slices, new_rows):
            df.unpersist()

    def _remember(self, old: DataFrame, new: DataFrame, touched: DataFrame, batch_id: int,
                  forgotten: int | None) -> None:
        if (batch_id + 1) % self.compact_every:
            if forgotten is not None:  # the archive has those
                new, touched = (df.where(F.col(SLICE) >= forgotten) for df in (new, touched))
            self.history.replace(in_slices(old, touched).unionByName(new), touched, batch_id)
            return
        rows, first = old.unionByName(new), forgotten
        if self.lifetime_s:
            newest = rows.agg(F.max(SLICE)).first()[0]
            if newest is not None:
                first = max(newest - -(-self.lifetime_s // WIDTH), forgotten if forgotten is not None else newest - 2**40)
                rows = rows.where(F.col(SLICE) >= first)
        # Every slice written so far is named, also those without rows now, so no older file is needed.
        every = self.history._log(batch_id).select(SLICE).union(touched).distinct()
        self.history.replace(rows, every, batch_id, first)
