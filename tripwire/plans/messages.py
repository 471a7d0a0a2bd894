"""Jobs over user messages (``user_messages``: seq, ts, user_name, message)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwire.operators import transforms
from tripwire.sources.tables import read_table


def messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per seq (replayed ingest repeats whole rows)."""
    return read_table(spark, base_dir, "user_messages").dropDuplicates(["seq"])


def pair_count_group_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per user and the user's non-null messages, sorted."""
    return transforms.pair_count_group(messages(spark, base_dir), "user_name", "message")


def ordered_concat(spark: SparkSession, base_dir: str, sep: str = "") -> DataFrame:
    """Each user's non-null messages joined in (ts, seq) order."""
    return transforms.ordered_concat(messages(spark, base_dir), "message", ["ts", "seq"],
                                     ["user_name"], sep)


def error_switch(facts: DataFrame, trigger: str = "error") -> DataFrame:
    """Running count of trigger messages per user in (ts, seq) order.

    The count includes the row itself.  A window per user would put a hot
    user in one task; instead the running count is a prefix sum computed in
    two levels: per (user, hour) totals, a prefix over those small totals,
    and a running count inside each (user, hour).
    """
    hit = F.coalesce(F.col("message").contains(trigger), F.lit(False)).cast("bigint")
    day = F.date_trunc("hour", "ts")
    tagged = (facts.withColumn("_hit", hit).withColumn("_day", day)
              .withColumn("_key", F.struct("user_name", "_day")))
    per_day = tagged.groupBy("user_name", "_day").agg(F.sum("_hit").alias("_n"))
    before = (Window.partitionBy("user_name").orderBy("_day")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_day.select(F.struct("user_name", "_day").alias("_bkey"),
                             F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    inside = (Window.partitionBy("user_name", "_day").orderBy("ts", "seq")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = tagged.withColumn("_run", F.sum("_hit").over(inside))
    # Null-safe equality on the (user, hour) struct keeps the null user as a group.
    joined = running.join(offsets, F.col("_key").eqNullSafe(F.col("_bkey")))
    return joined.select("seq", "user_name", "message", "ts",
                         (F.col("_base") + F.col("_run")).alias("error_count"))

def inline_error_switch(spark: SparkSession, base_dir: str, trigger: str = "error") -> DataFrame:
    """Every message fires; from a user's first trigger on, the wording changes."""
    counted = error_switch(messages(spark, base_dir), trigger)
    return counted.select(
        "seq", "user_name", "message", "error_count",
        F.when(F.col("error_count") == 0, "record seen")
        .otherwise("record seen after error").alias("alert_message"))
