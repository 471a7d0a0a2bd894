"""Ordered output files on shared storage.

Rows are dealt into shards by ranges of an id whose bounds depend on the data
alone, so a rerun cuts the same files.  Tasks write under temporary names and
report what they wrote; Spark stores the reports of the attempts that counted
as a manifest, and only files named there get their final names.  A lost
executor or a repeated attempt therefore leaves at most an unnamed file.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Ids looked at for each shard when its bounds are chosen.
IDS_PER_SHARD = 64


def range_bounds(df: DataFrame, key: str, rows_per_shard: int) -> list[int]:
    """Lower bounds of the second and later shards of about ``rows_per_shard`` rows.

    Ids are picked by hash, ``IDS_PER_SHARD`` for each shard, so a rerun finds the
    same bounds.  Spark sorts them; only the bounds themselves reach the driver.
    """
    ids = df.select(F.col(key).cast("long").alias("id"))
    n = ids.count()
    shards = max(1, round(n / rows_per_shard))
    if shards == 1:
        return []
    every = max(1, n // (shards * IDS_PER_SHARD))
    picked = ids.where(F.col("id").isNotNull() & (F.pmod(F.xxhash64("id"), F.lit(every)) == 0))
    placed = picked.withColumn("at", F.row_number().over(Window.orderBy("id")))
    step = max(1, n // (shards * every))
    return sorted({r.id for r in placed.where((F.col("at") % step == 0) & (F.col("at") >= step)).collect()})


def shard_column(key: str, bounds: list[int]) -> Column:
    """The number of the shard that a key belongs to; null keys are in the first."""
    @F.pandas_udf("int")
    def shard_of(ids: pd.Series) -> pd.Series:
        known = ids.notna()
        out = np.zeros(len(ids), dtype=np.int32)
        out[known] = np.searchsorted(bounds, ids[known].astype("int64"), side="right")
        return pd.Series(out)

    return shard_of(F.col(key)) if bounds else F.lit(0)


def in_ranges(df: DataFrame, key: str, bounds: list[int], *then: str) -> DataFrame:
    """``df`` with its ``shard`` number, a partition for each shard, sorted by ``key`` and ``then``.

    Null keys come first.
    """
    return (df.withColumn("shard", shard_column(key, bounds)).repartitionById(len(bounds) + 1, F.col("shard"))
            .sortWithinPartitions("shard", key, *then))


def open_folder(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a folder, and the folder's path there."""
    return pafs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") \
        else (pafs.LocalFileSystem(), uri)


def temporary_name(final: str) -> str:
    """A name that no other attempt at the same file uses."""
    return f"_temporary/{final}.{uuid.uuid4().hex}"


def commit(spark: SparkSession, folder: str, written: DataFrame) -> DataFrame:
    """Store the reports ``written`` as the manifest of ``folder`` and name its files.

    ``written`` has a row for each file with at least ``temporary`` and ``file``.
    Naming is a Spark job too, and may be repeated: a file that already has its
    final name is left alone.
    """
    manifest = f"{folder}/_manifest"
    written.write.parquet(manifest)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = open_folder(folder)
        for b in batches:
            for old, new in zip(*(b.column(i).to_pylist() for i in (0, 1)), strict=True):
                if store.get_file_info(f"{top}/{old}").type == pafs.FileType.File:
                    store.move(f"{top}/{old}", f"{top}/{new}")
            yield pa.RecordBatch.from_arrays([pa.array([b.num_rows], pa.int64())], ["n"])

    files = spark.read.parquet(manifest)
    (files.select("temporary", "file").mapInArrow(name, "n long")
     .agg(F.sum("n")).collect())
    return files


def read_files(files: DataFrame, columns: list[str], read: Callable, schema: str) -> DataFrame:
    """One task for each few files: ``read`` gets a manifest row as a dict, yields record batches."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row in b.to_pylist():
                yield from read(row)

    n = max(1, files.count())
    numbered = files.select(*columns).repartitionByRange(n, *columns[:1])
    return numbered.mapInArrow(each, schema)
