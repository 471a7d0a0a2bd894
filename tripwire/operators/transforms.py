"""Row transforms and keyed aggregates on text lines and events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from tripwire.functions.tokens import split_tokens


def filter_contains(df: DataFrame, needle: str, col: str = "value") -> DataFrame:
    """Rows whose text contains ``needle`` (case-sensitive, code points)."""
    return df.where(F.col(col).contains(F.lit(needle)))


def map_suffix(df: DataFrame, suffix: str, col: str = "value",
               out: str = "suffixed") -> DataFrame:
    """Append a literal to every line; nothing is trimmed."""
    return df.withColumn(out, F.concat(F.col(col), F.lit(suffix)))


def ordered_concat(df: DataFrame, value: str, order: list[str],
                   keys: list[str] | None = None, sep: str = "",
                   out: str = "joined") -> DataFrame:
    """Fold non-null values into one string per key in the given order.

    With no keys the whole input folds into one row -- only sensible for
    small inputs; keyed use bounds each result by its group.  ``listagg``
    is a partial aggregate, so a hot key still spreads its reading work.
    """
    keys = keys or []
    order_sql = ", ".join(f"`{c}`" for c in order)
    sep_sql = sep.replace("\\", "\\\\").replace("'", "\\'")
    agg = F.expr(f"listagg(`{value}`, '{sep_sql}') WITHIN GROUP (ORDER BY {order_sql})")
    grouped = df.groupBy(*keys) if keys else df.groupBy()
    return grouped.agg(agg.alias(out)).where(F.col(out).isNotNull())


def count_and_sum(df: DataFrame, keys: list[str], value: str,
                  count_name: str = "n_events", sum_name: str = "total") -> DataFrame:
    """Rows and the sum of non-null values per key (partial then final)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name),
                                 F.sum(value).alias(sum_name))


def count_by_key(df: DataFrame, keys: list[str], name: str = "n") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def gather_sorted(df: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Every non-null value of each key in one ascending list, repeats kept."""
    return df.groupBy(*keys).agg(F.array_sort(F.collect_list(value)).alias(out))


def pair_count_group(df: DataFrame, key: str, value: str,
                     count_name: str = "n_messages", list_name: str = "messages") -> DataFrame:
    """Count rows per key and gather the key's non-null values, sorted."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name),
                               F.array_sort(F.collect_list(value)).alias(list_name))


def tokens(df: DataFrame, col: str = "value", keep: list[str] | None = None,
           out: str = "tokens") -> DataFrame:
    keep = keep or []
    return df.select(*keep, split_tokens(col).alias(out))


def flatmap_tokens(df: DataFrame, col: str = "value",
                   keep: list[str] | None = None) -> DataFrame:
    """One row per token with its 1-based position; empty tokens included."""
    keep = keep or []
    return (df.select(*keep, F.posexplode(split_tokens(col)).alias("_pos", "token"))
            .select(*keep, (F.col("_pos") + 1).cast("int").alias("pos"), "token"))


def word_count(df: DataFrame, col: str = "value",
               keys: list[Column | str] | None = None) -> DataFrame:
    """Occurrences of every space-separated word (exact comparison).

    Map-side partial counts keep a hot word from flooding one reducer.
    """
    keys = keys or []
    words = df.select(*keys, F.explode(split_tokens(col)).alias("word"))
    return words.groupBy(*[c for c in words.columns if c != "word"], "word") \
        .agg(F.count(F.lit(1)).alias("n"))


def cached_count(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Persist ``df`` for later actions and give a one-row count over it."""
    kept = df.persist()
    return kept, kept.agg(F.count(F.lit(1)).alias("n_rows"))


def first_n_per_window(df: DataFrame, ts: str, order: list[str], interval_s: int,
                       n: int, keep: list[str]) -> DataFrame:
    """The first ``n`` rows of every tumbling window of ``ts``, ranked.

    A rank filter over a window lets Spark apply a per-partition group limit
    before the shuffle, so a crowded window sends at most ``n`` rows per
    map task.
    """
    w = df.withColumn("window_start", F.window(ts, f"{interval_s} seconds").start)
    spec = Window.partitionBy("window_start").orderBy(*order)
    return (w.withColumn("rank", F.row_number().over(spec).cast("int"))
            .where(F.col("rank") <= n)
            .select("window_start", "rank", *keep))
