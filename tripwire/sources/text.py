"""Text lines: plain-text folders and sockets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_lines(lines: DataFrame, path: str, col: str = "value") -> None:
    """Write one column as UTF-8 text files, one value per line.

    A value holding a line break comes back as several lines.
    """
    lines.select(F.col(col).alias("value")).write.mode("errorifexists").text(path)


def read_lines(spark: SparkSession, path: str, stream: bool = False,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of text files as lines (``value``), as a table or as a
    file stream that picks up every new file."""
    if not stream:
        return spark.read.text(path)
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path)


def read_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP endpoint with their arrival time (``received_at``).

    The socket source keeps no offsets, so it cannot replay after a failure;
    it suits demos and tests, not production ingestion.
    """
    return (spark.readStream.format("socket").option("host", host).option("port", port)
            .option("includeTimestamp", True).load()
            .select(F.col("timestamp").alias("received_at"), "value"))
