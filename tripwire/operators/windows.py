"""Sliding, tumbling and trailing-time window operators.

Sliding windows are epoch-aligned ``[start, start + size)`` with one window
starting every ``slide``.  Trailing windows ``(t - L, t]`` are evaluated per event
from running counts or a range frame; see ``trailing_aggregate`` for how they stay parallel.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from datetime import datetime, timedelta
from math import gcd

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def _window(ts: str, size_s: int, slide_s: int | None = None) -> Column:
    if slide_s is None or slide_s == size_s:
        return F.window(ts, f"{size_s} seconds")
    return F.window(ts, f"{size_s} seconds", f"{slide_s} seconds")


def _unpack(df: DataFrame, rest: list[str]) -> DataFrame:
    return df.select(F.col("w.start").alias("window_start"),
                     F.col("w.end").alias("window_end"), *rest)


def _pane_seconds(size_s: int, slide_s: int | None) -> int:
    return gcd(size_s, slide_s or size_s)


#: Sliding windows are worked out in chunks of time about so many windows long.
CHUNK_WINDOWS = 8
#: A task works out the windows of about so many rows, so its memory doesn't grow with the table.
TASK_ROWS = 250_000


def chunk_seconds(size_s: int, slide_s: int) -> int:
    """Length of a chunk; the windows that start in it are worked out together."""
    return -(-CHUNK_WINDOWS * size_s // slide_s) * slide_s


def _in_chunks(df: DataFrame, ts: str, keys: list[str], size_s: int, slide_s: int,
               rows: int | None, keep_ts: bool = False) -> DataFrame:
    """Rows with the second ``_pane`` their pane starts, and the ``_chunk`` of the windows they lie in.

    A row near the start of a chunk also lies in windows of the one before, so it
    goes into both.  All rows of a key and chunk are in one partition.  ``rows`` says
    how many rows there are about, and so how many partitions; else Spark sets them.
    """
    pane, length = _pane_seconds(size_s, slide_s), chunk_seconds(size_s, slide_s)
    placed = df.where(F.col(ts).isNotNull()).withColumn(
        "_pane", F.floor(F.unix_seconds(F.col(ts).cast("timestamp")) / pane) * pane)
    chunks = F.sequence(F.floor((F.col("_pane") - (size_s - pane)) / length), F.floor(F.col("_pane") / length))
    placed = placed.withColumn("_chunk", F.explode(chunks))
    tasks = [] if rows is None else [max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // TASK_ROWS))]
    return (placed if keep_ts else placed.drop(ts)).repartition(*tasks, *keys, "_chunk")


def _starts(low: str, high: str, size_s: int, slide_s: int) -> Column:
    """Starts of the windows of ``_chunk`` that reach from the pane ``low`` to the pane ``high``; null if none."""
    length = chunk_seconds(size_s, slide_s)
    first = F.greatest(F.col("_chunk") * length, (F.floor((F.col(low) - size_s) / slide_s) + 1) * slide_s)
    last = F.least((F.col("_chunk") + 1) * length - slide_s, F.floor(F.col(high) / slide_s) * slide_s)
    return F.when(first <= last, F.sequence(first, last, F.lit(slide_s).cast("bigint")))


def _chunk_windows(df: DataFrame, keys: list[str], row: Column, size_s: int, slide_s: int,
                   result: Callable[[Column], Column]) -> DataFrame:
    """``keys``, ``_chunk``, ``window_start``, ``window_end`` and ``_found``: ``result`` of the distinct
    ``row`` structs in each window that holds any.  Takes what ``_in_chunks`` gives."""
    seen = df.groupBy(*keys, "_chunk").agg(
        F.collect_set(F.struct("_pane", row.alias("row"))).alias("_seen"),
        F.min("_pane").alias("_low"), F.max("_pane").alias("_high"))

    def window(start: Column) -> Column:
        inside = F.filter("_seen", lambda x: (x["_pane"] >= start) & (x["_pane"] < start + size_s))
        return F.struct(start.alias("start"), result(F.transform(inside, lambda x: x["row"])).alias("found"))

    starts = _starts("_low", "_high", size_s, slide_s)
    return (seen.select(*keys, "_chunk", F.explode(F.transform(starts, window)).alias("_w"))
            .where(F.size("_w.found") > 0)
            .select(*keys, "_chunk", F.timestamp_seconds("_w.start").alias("window_start"),
                    F.timestamp_seconds(F.col("_w.start") + size_s).alias("window_end"),
                    F.col("_w.found").alias("_found")))


def sliding_distinct_set(df: DataFrame, ts: str, keys: list[str], value: str,
                         size_s: int, slide_s: int, count_name: str = "n_ips",
                         set_name: str = "ips", chunk: str | None = None, rows: int | None = None) -> DataFrame:
    """Distinct values per key and window, sorted by code point.

    Null values are ignored; groups without a value give no row.  Rows are
    shuffled once, by key and chunk of time, and never copied into their
    windows: each window picks its values from those of its chunk.  A hot key
    is spread over its chunks.  ``chunk`` names a further column with the number
    of the ``chunk_seconds`` that a window starts in, by which rows stay together.
    ``rows`` is about the number of rows; with it, tasks stay small however many come.
    """
    filled = df.where(F.col(value).isNotNull()).select(ts, *keys, value)
    found = _chunk_windows(_in_chunks(filled, ts, keys, size_s, slide_s, rows), keys, F.col(value), size_s, slide_s,
                           lambda values: F.array_sort(F.array_distinct(values)))
    return found.select("window_start", "window_end", *keys, F.size("_found").cast("bigint").alias(count_name),
                        F.col("_found").alias(set_name), *([F.col("_chunk").alias(chunk)] if chunk else []))


def sliding_count(df: DataFrame, ts: str, keys: list[str], size_s: int,
                  slide_s: int | None = None, name: str = "n", rows: int | None = None) -> DataFrame:
    """Rows per key and window; absent keys give no row (no zero counts).

    Counts are taken per pane first and summed into windows, so each input
    row is read once instead of once per window it belongs to.  For sliding windows
    rows are shuffled once, by key and chunk of time, and their panes and windows are
    counted there.  ``rows`` is about their number; with it, tasks stay small
    however many come.
    """
    pane = _pane_seconds(size_s, slide_s)
    if pane == size_s:
        grouped = (df.groupBy(_window(ts, size_s).alias("w"), *keys)
                   .agg(F.count(F.lit(1)).alias(name)))
        return _unpack(grouped, keys + [name])
    panes = (_in_chunks(df.select(ts, *keys), ts, keys, size_s, slide_s, rows)
             .groupBy(*keys, "_chunk", "_pane").agg(F.count(F.lit(1)).alias("_c")))
    counted = (panes.select(*keys, "_chunk", "_c", F.explode(_starts("_pane", "_pane", size_s, slide_s)).alias("_start"))
               .groupBy(*keys, "_chunk", "_start").agg(F.sum("_c").alias(name)))
    return counted.select(F.timestamp_seconds("_start").alias("window_start"),
                          F.timestamp_seconds(F.col("_start") + size_s).alias("window_end"), *keys, name)


def at_least(df: DataFrame, col: str, threshold: int) -> DataFrame:
    return df.where(F.col(col) >= threshold)


def first_distinct_values(df: DataFrame, ts: str, tie: list[str], key: str, value: str,
                          size_s: int, slide_s: int, n: int = 2,
                          out: str = "first_values", sep: str = ",", rows: int | None = None) -> DataFrame:
    """The first ``n`` distinct values per key and window in time order.

    What comes first in a window also comes first in its pane, so of each pane only
    ``n`` values with their earliest positions are kept.  Rows are shuffled once, by
    key and chunk of time, and each window picks from the panes of its chunk.
    ``rows`` is about the number of rows; with it, tasks stay small however many come.
    """
    panes = (_in_chunks(df.select(ts, *tie, key, value), ts, [key], size_s, slide_s, rows, keep_ts=True)
             .groupBy(key, "_chunk", "_pane", value).agg(F.min(F.struct(ts, *tie)).alias("_first")))
    spec = Window.partitionBy(key, "_chunk", "_pane").orderBy("_first", value)
    top = panes.withColumn("_rank", F.row_number().over(spec)).where(F.col("_rank") <= n)
    found = _chunk_windows(top, [key], F.struct("_first", F.col(value).alias("value")), size_s, slide_s,
                           lambda rows: F.slice(F.array_distinct(
                               F.transform(F.array_sort(rows), lambda x: x["value"])), 1, n))
    return found.select("window_start", "window_end", key, F.array_join("_found", sep).alias(out))


def sliding_aggregate(df: DataFrame, ts: str, keys: list[str], size_s: int, slide_s: int,
                      aggregate: str, out: str = "agg_value") -> DataFrame:
    """Any Spark SQL aggregate per key and window.

    Counts are summed from panes, and distinct counts start from the distinct
    values of each pane; for other aggregates every row goes into all its windows.
    """
    condition, distinct = _counted(df, aggregate)
    pane = F.window(ts, f"{_pane_seconds(size_s, slide_s)} seconds").start.alias("_pane")
    window = _window(ts if condition is None and distinct is None else "_pane", size_s, slide_s).alias("w")
    if condition is not None:
        panes = df.groupBy(pane, *keys).agg(F.count_if(condition).alias("_n"))
        return _unpack(panes.groupBy(window, *keys).agg(F.sum("_n").alias(out)), [*keys, out])
    if distinct is not None:
        panes = df.select(pane, *keys, distinct.alias("_value")).distinct()
        return _unpack(panes.groupBy(window, *keys).agg(F.count_distinct("_value").alias(out)), [*keys, out])
    return _unpack(df.groupBy(window, *keys).agg(F.expr(aggregate).alias(out)), [*keys, out])


#: Running counts restart in every slice of time; a trailing window is about so many slices long.
SLICES = 32
# A single count: of rows, of non-null values or of true conditions.
_COUNT = re.compile(r"\s*(count|count_if)\s*\((.*)\)\s*", re.I | re.S)
_DISTINCT = re.compile(r"\s*distinct\b(.*)", re.I | re.S)
_SET_SIZE = re.compile(r"\s*size\s*\(\s*collect_set\s*\((.*)\)\s*\)\s*", re.I | re.S)


def _counted(df: DataFrame, aggregate: str) -> tuple[Column | None, Column | None]:
    """What an aggregate counts: a condition on rows, or the column whose distinct values count."""
    m = _COUNT.fullmatch(_SET_SIZE.sub(r"count(distinct \1)", aggregate))
    if not m:
        return None, None
    inner = m[2].strip()
    if m[1].lower() == "count" and inner == "*":
        return F.lit(True), None
    distinct = _DISTINCT.fullmatch(inner)
    try:
        value = F.expr(distinct[1] if distinct else inner)
        df.select(value)
    except (AnalysisException, ParseException):  # several columns, or more than one call
        return None, None
    if distinct:
        return None, value
    return (value.isNotNull() if m[1].lower() == "count" else F.coalesce(value, F.lit(False))), None


def trailing_aggregate(df: DataFrame, ts: str, tie: list[str], keys: list[str],
                       length_s: int, aggregate: str = "count(1)",
                       out: str = "agg_value") -> DataFrame:
    """Per event ``e``: ``aggregate`` over the events of its key group with time
    in ``(e.ts - L, e.ts]`` that do not come after ``e`` in (ts, *tie) order.

    ``aggregate`` is any Spark SQL aggregate expression.  Null keys are a group,
    and ``tie`` must tell events of equal time apart.  There are three plans, by
    what is asked and never by the data's size: running counts for a count, a
    window frame for any other single function, and a join of each event with its
    window for what has no frame, such as a quotient of two aggregates.
    """
    condition, distinct = _counted(df, aggregate)
    if condition is not None:
        return _trailing_by_running_count(df, ts, tie, keys, length_s, condition, out)

    def over(window: WindowSpec) -> Column:
        if distinct is not None:  # frames have no distinct counts, but sets
            return F.size(F.collect_set(distinct).over(window)).cast("bigint")
        return F.expr(aggregate).over(window)

    try:
        df.select(over(Window.orderBy(ts)))
    except AnalysisException:
        return _trailing_by_join(df, ts, tie, keys, length_s, aggregate, out)
    return _trailing_by_frame(df, ts, tie, keys, length_s, over, out)


def _trailing_by_running_count(df: DataFrame, ts: str, tie: list[str], keys: list[str],
                               length_s: int, condition: Column, out: str) -> DataFrame:
    """An event adds one at its time and takes it back when it leaves the window.

    The count at any event is the sum of all changes up to it: those of earlier
    slices of time, from a small table of slice totals, and those before it in its
    own slice.  So a burst of events is spread over its slices.
    """
    length = int(length_s * 1_000_000)
    group = F.struct(F.lit(0).alias("_all"), *keys)  # never null itself, so null keys join like others
    rows = df.select("*", group.alias("_group"), F.unix_micros(ts).alias("_us"),
                     condition.cast("int").alias("_change"), F.lit(1).alias("_is_event"))
    gone = rows.where("_change = 1").select("_group", (F.col("_us") + length).alias("_us"),
                                            F.lit(-1).alias("_change"), F.lit(0).alias("_is_event"))
    width = max(1, length // SLICES)
    both = rows.unionByName(gone, allowMissingColumns=True).withColumn(
        "_slice", F.floor(F.col("_us") / F.lit(width)))
    before = Window.partitionBy("_group").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = (both.groupBy("_group", "_slice").agg(F.sum("_change").alias("_total"))
              .select("_group", "_slice", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before")))
    inside = (Window.partitionBy("_group", "_slice").orderBy("_us", "_is_event", *tie)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = both.withColumn("_here", F.sum("_change").over(inside)).where("_is_event = 1")
    return (running.join(totals, ["_group", "_slice"])
            .select(*df.columns, (F.col("_before") + F.col("_here")).cast("bigint").alias(out)))


def _in_buckets(df: DataFrame, ts: str, length: int) -> DataFrame:
    """``df`` cut into buckets as long as the window; every event also goes into the next bucket, as context."""
    return (df.withColumn("_us", F.unix_micros(F.col(ts)))
            .withColumn("_own", F.explode(F.array(F.lit(True), F.lit(False))))
            .withColumn("_part", F.floor(F.col("_us") / F.lit(length)) + F.when(F.col("_own"), 0).otherwise(1)))


def _trailing_by_frame(df: DataFrame, ts: str, tie: list[str], keys: list[str], length_s: int,
                       over: Callable[[WindowSpec], Column], out: str) -> DataFrame:
    """A range frame in each bucket.

    A frame orders by one number, so events of equal time get places less than half
    a microsecond apart: enough to order them, too little to change who is in a window.
    """
    length = int(length_s * 1_000_000)
    places = 1 << 62 - (2 * length).bit_length()  # of events within one microsecond
    part = [*keys, "_part"]
    at_time = Window.partitionBy(*part).orderBy("_us")
    in_order = Window.partitionBy(*part).orderBy("_us", *tie)
    nth = F.row_number().over(in_order) - F.rank().over(at_time)
    placed = _in_buckets(df, ts, length).withColumn("_nth", nth).withColumn(
        "_at", (F.col("_us") - (F.col("_part") - 1) * length) * places + F.col("_nth"))
    frame = Window.partitionBy(*part).orderBy("_at").rangeBetween(-(length * places - places // 2), 0)
    return placed.withColumn(out, over(frame)).where("_own").select(*df.columns, out)


def _trailing_by_join(df: DataFrame, ts: str, tie: list[str], keys: list[str], length_s: int,
                      aggregate: str, out: str) -> DataFrame:
    """Every event joined with the events of its window, then any aggregate; work grows with their number."""
    length = int(length_s * 1_000_000)
    place = F.struct("_us", *tie)
    seen = _in_buckets(df.withColumn("_group", F.struct(F.lit(0).alias("_all"), *keys)), ts, length)
    events = seen.where("_own").select(F.col("_group").alias("_g"), F.col("_part").alias("_p"), place.alias("_place"),
                                       F.struct(*df.columns).alias("_event"))
    return (events.join(seen, (F.col("_g") == F.col("_group")) & (F.col("_p") == F.col("_part"))
                        & (F.col("_us") > F.col("_place._us") - length) & (place <= F.col("_place")))
            .groupBy("_g", "_place").agg(F.first("_event").alias("_event"), F.expr(aggregate).alias(out))
            .select(*[F.col("_event")[c].alias(c) for c in df.columns], out))


def trailing_count(df: DataFrame, ts: str, tie: list[str], keys: list[str],
                   length_s: int, out: str = "event_count") -> DataFrame:
    """Events of the trailing ``(t - L, t]`` up to each event, per key group."""
    return trailing_aggregate(df, ts, tie, keys, length_s, "count(1)", out)


def alive_as_of(df: DataFrame, ts: str, as_of: datetime, lifetime_s: int) -> DataFrame:
    """Events seen by ``as_of`` whose lifetime has not run out:
    ``as_of - lifetime < ts <= as_of``.  Both bounds are literals, so on a raw
    column the filter reaches the Parquet scan."""
    lower = as_of - timedelta(seconds=lifetime_s)
    return df.where((F.col(ts) > F.lit(lower)) & (F.col(ts) <= F.lit(as_of)))
