"""Starting streams and reading what their sinks wrote."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from tripwire.session import work_dir

BATCH = "batch_id"


@dataclass
class StreamRun:
    """Folders of one stream job: checkpoint, sinks, side tables.

    The same ``root`` resumes the job from its checkpoint.
    """
    root: str

    @classmethod
    def new(cls, spark: SparkSession, job: str, run_id: str | None = None) -> "StreamRun":
        return cls(work_dir(spark, job, run_id))

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


def write_batch(df: DataFrame, path: str, batch_id: int,
                partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch so that a retry replaces it (dynamic overwrite)."""
    (df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, BATCH).parquet(path))


def read_sink(spark: SparkSession, path: str, columns: str | StructType) -> DataFrame:
    """All batches a sink holds, with its declared ``columns``; no rows when none was written."""
    empty = spark.createDataFrame([], columns)
    schema = StructType(empty.schema.fields + [StructField(BATCH, LongType())])
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def latest_per_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Current rows of a change log: the row of the highest batch per key."""
    values = [c for c in changes.columns if c not in keys and c != BATCH]
    latest = (changes.groupBy(*keys)
              .agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_row")))
    return latest.select(*keys, *[F.col("_row")[c].alias(c) for c in values])


def once_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of an append log with replayed copies of a key removed."""
    spec = Window.partitionBy(*keys).orderBy(F.col(BATCH).desc())
    return (rows.withColumn("_rn", F.row_number().over(spec)).where("_rn = 1")
            .drop("_rn", BATCH))


def start(stream: DataFrame, handler: Callable[[DataFrame, int], None], run: StreamRun,
          output_mode: str = "append", trigger: dict | None = None,
          name: str | None = None) -> StreamingQuery:
    """Start ``handler`` on every micro-batch of ``stream``.

    ``trigger`` is passed to ``DataStreamWriter.trigger``; the default
    ``{"availableNow": True}`` processes what is there and stops, which
    replays archived input.  Live jobs pass ``{"processingTime": "10 seconds"}``.
    """
    writer = (stream.writeStream.foreachBatch(handler)
              .option("checkpointLocation", run.checkpoint)
              .outputMode(output_mode)
              .trigger(**(trigger or {"availableNow": True})))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` run and surface its failure."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"stream failed: {exc}")


def preview(df: DataFrame, n: int, order: list[str] | None = None) -> None:
    """Print up to ``n`` rows of a micro-batch, as a console sink would."""
    if n > 0:
        (df.orderBy(*order) if order else df).show(n, truncate=False)
