"""Folders for what a job stores between its steps."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tripwire import scratch
from tripwire.session import work_dir


def folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` on storage that all executors share.

    Where the session names no checkpoint folder (as in local tests), one is
    made and set.
    """
    if not spark.conf.get("spark.checkpoint.dir", None) and \
            not spark.sparkContext.getCheckpointDir():
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tripwire-"))
    return work_dir(spark, job)


_steps: ContextVar[list[str] | None] = ContextVar("steps", default=None)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet and read again: later steps don't compute it anew."""
    path = scratch.made(folder(df.sparkSession, job))
    steps = _steps.get()
    if steps is not None:
        steps.append(path)
    df.write.parquet(f"{path}/table")
    return df.sparkSession.read.schema(df.schema).parquet(f"{path}/table")


def result_of(make: Callable[[], DataFrame], job: str) -> DataFrame:
    """The stored result of ``make``; whatever it stored on the way is removed again."""
    outer, steps = _steps.get(), []
    _steps.set(steps)
    try:
        made = make()
        _steps.set(outer)
        return stored(made, job)
    finally:
        _steps.set(outer)
        spark = SparkSession.getActiveSession()
        for path in steps:
            scratch.remove(spark, path)


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def batches_of(spark: SparkSession, rows: int) -> Iterator[None]:
    """What runs meanwhile hands Python at most ``rows`` rows at once.

    Spark and the Python worker each hold a whole batch, so the usual 10,000
    rows take much memory where rows are whole texts.
    """
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)
