"""One rule snapshot per micro-batch, recorded by batch id.

The first attempt of a batch reads the rule table, validates it and stores
the rule rows it used under ``batch_id=N``; a retried batch reads those rows
back instead, so it reproduces the same alerts even if the table changed in
between.  Invalid new versions are skipped by validation, which keeps the
last good version in force.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tripwire.rules.book import RuleBook
from tripwire.streaming.runner import BATCH, write_batch


class RuleSnapshots:
    def __init__(self, spark: SparkSession, rules: Callable[[], DataFrame], path: str,
                 rule_sets: list[str]):
        self.spark = spark
        self.rules = rules
        self.path = path
        self.rule_sets = rule_sets

    def _logged(self, batch_id: int) -> DataFrame | None:
        try:
            rows = self.spark.read.parquet(f"{self.path}/rules/{BATCH}={batch_id}")
            rows.schema  # resolves the folder; raises when absent
            return rows
        except AnalysisException:
            return None

    def for_batch(self, batch_id: int) -> RuleBook:
        logged = self._logged(batch_id)
        if logged is not None:
            return RuleBook.load(self.spark, logged)
        rows = self.rules().where(F.col("rule_set").isin(self.rule_sets))
        rows = self.spark.createDataFrame(rows.collect(), rows.schema)
        book = RuleBook.load(self.spark, rows)
        summary = [(s, (book.active(s).version if book.active(s) else None),
                    ",".join(str(v.version) for v in book.of(s) if v.valid),
                    ",".join(str(v.version) for v in book.of(s) if not v.valid),
                    datetime.now(timezone.utc))
                   for s in self.rule_sets]
        log = self.spark.createDataFrame(
            summary, "rule_set string, active_version bigint, valid_versions string, "
                     "invalid_versions string, taken_at timestamp")
        write_batch(log, f"{self.path}/log", batch_id)
        write_batch(rows, f"{self.path}/rules", batch_id)
        return book

    def before_batch(self, batch_id: int) -> RuleBook | None:
        """The rules of the batch before this one, if there was one."""
        logged = self._logged(batch_id - 1)
        return None if logged is None else RuleBook.load(self.spark, logged)

    def log(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/log")
