"""Folders that this process made, and may therefore remove."""

from __future__ import annotations

from pyspark.sql import SparkSession

_made: set[str] = set()


def made(path: str) -> str:
    """Remember that this process makes ``path``."""
    _made.add(path)
    return path


def remove(spark: SparkSession, path: str) -> bool:
    """Remove a folder with all it holds; one that this process didn't make stays."""
    if path not in _made:
        return False
    _made.discard(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
