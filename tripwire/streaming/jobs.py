"""Streaming jobs.  Each reads a stream (by default the named table of a
data folder watched as a file stream; a live Kafka or socket source can be
passed in), runs it, and returns the current content of its sink.

With the default ``availableNow`` trigger a job processes what is there and
stops, and calling it again with the same ``run_id`` resumes from its
checkpoint; pass ``trigger={"processingTime": "10 seconds"}`` and
``wait=False`` to run live.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.functions.tokens import split_tokens
from tripwire.operators import parse, windows
from tripwire.operators.transforms import filter_contains
from tripwire.plans.inputs import login_ips
from tripwire.sources.kafka import POSITION, utf8
from tripwire.sources.tables import read_table, read_table_stream
from tripwire.streaming.runner import (StreamRun, once_per_key, preview, read_sink, run_to_end, start,
                                       write_batch)
from tripwire.streaming.slices import WindowedResults
from tripwire.streaming.snapshots import RuleSnapshots

#: Rows that come later than this may be left out.
LATENESS_S = 6 * 3600
_POSITION = "topic string, partition int, offset bigint"


def _finish(query, wait: bool) -> None:
    if wait:
        run_to_end(query)


def _changelog_handler(path: str, preview_rows: int, order: list[str]):
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch, path, batch_id)
        preview(batch, preview_rows, order)
        batch.unpersist()
    return handle


def _windowed(spark: SparkSession, run: StreamRun, time: str, keys: list[str], columns: str,
              result_columns: str) -> WindowedResults:
    """Window results kept by slice of time: a batch costs what it brings and changes, not what came before."""
    return WindowedResults(spark, run.root, time, keys, columns, result_columns, "window_end", LATENESS_S)


def sliding_message_count_stream(spark: SparkSession, base_dir: str, size_s: int = 30,
                                 slide_s: int = 10, run_id: str | None = None,
                                 trigger: dict | None = None, preview_rows: int = 10,
                                 source: DataFrame | None = None, wait: bool = True) -> DataFrame | None:
    """Identical login texts per sliding window, as a stream."""
    run = StreamRun.new(spark, "sliding_message_count_stream", run_id)
    src = source if source is not None else read_table_stream(spark, base_dir, "login_feed")
    msgs = src.select(*POSITION, "timestamp", utf8("value").alias("message")).where(F.col("message").isNotNull())
    state = _windowed(spark, run, "timestamp", POSITION, f"{_POSITION}, timestamp timestamp, message string",
                      "window_start timestamp, window_end timestamp, message string, n bigint")

    def handle(batch: DataFrame, batch_id: int) -> None:
        state.add(batch, batch_id, lambda seen: windows.sliding_count(
            seen, "timestamp", ["message"], size_s, slide_s, "n", seen.count()), size_s)
        preview(state.results.written_by(batch_id), preview_rows, ["window_start", "message"])

    _finish(start(msgs, handle, run, "append", trigger), wait)
    if not wait:
        return None
    return state.results.read().select("window_start", "window_end", "message", "n")


def _word_counts_stream(spark: SparkSession, job: str, src: DataFrame, ts: str, text: str,
                        interval_s: int, run_id: str | None, trigger: dict | None,
                        preview_rows: int, wait: bool, keys: list[str], key_columns: str = "") -> DataFrame | None:
    """Words of ``text`` per interval of ``ts``; ``keys`` tell copies of a row, if there can be any."""
    run = StreamRun.new(spark, job, run_id)
    state = _windowed(spark, run, ts, keys, f"{key_columns}{ts} timestamp, {text} string",
                      "window_start timestamp, window_end timestamp, word string, n bigint")

    def count(seen: DataFrame) -> DataFrame:
        words = seen.select(ts, F.explode(split_tokens(F.col(text))).alias("word"))
        return windows.sliding_count(words, ts, ["word"], interval_s)

    def handle(batch: DataFrame, batch_id: int) -> None:
        state.add(batch, batch_id, count, interval_s)
        preview(state.results.written_by(batch_id).drop("window_end"), preview_rows, ["window_start", "word"])

    _finish(start(src.select(*keys, ts, text), handle, run, "append", trigger), wait)
    if not wait:
        return None
    return state.results.read().select("window_start", "word", "n")


def kafka_word_count_stream(spark: SparkSession, base_dir: str, interval_s: int = 5,
                            run_id: str | None = None, trigger: dict | None = None,
                            preview_rows: int = 10, source: DataFrame | None = None,
                            wait: bool = True) -> DataFrame | None:
    """Words of Kafka login messages per 5 s batch of create time; each batch
    counts from zero (a tumbling window, not a running total)."""
    src = source if source is not None else read_table_stream(spark, base_dir, "login_feed")
    msgs = src.select(*POSITION, "timestamp", utf8("value").alias("text")).where(F.col("text").isNotNull())
    return _word_counts_stream(spark, "kafka_word_count_stream", msgs, "timestamp", "text",
                               interval_s, run_id, trigger, preview_rows, wait, POSITION, f"{_POSITION}, ")


def socket_word_count_stream(spark: SparkSession, base_dir: str, interval_s: int = 1,
                             run_id: str | None = None, trigger: dict | None = None,
                             preview_rows: int = 10, source: DataFrame | None = None,
                             wait: bool = True) -> DataFrame | None:
    """Words of received text lines per 1 s batch of arrival time.

    ``source`` may be a socket stream (see ``sources.text.read_socket``)
    with ``received_at`` and ``value`` columns.
    """
    src = source if source is not None else read_table_stream(spark, base_dir, "log_lines")
    return _word_counts_stream(spark, "socket_word_count_stream", src, "received_at", "value",
                               interval_s, run_id, trigger, preview_rows, wait, [])


def socket_error_filter_stream(spark: SparkSession, base_dir: str, needle: str = "error",
                               run_id: str | None = None, trigger: dict | None = None,
                               preview_rows: int = 10, source: DataFrame | None = None,
                               wait: bool = True) -> DataFrame | None:
    """Received lines containing ``needle``, printed 10 per batch."""
    run = StreamRun.new(spark, "socket_error_filter_stream", run_id)
    src = source if source is not None else read_table_stream(spark, base_dir, "log_lines")
    hits = filter_contains(src.select("seq", "received_at", "value"), needle)
    out = run.table("lines")
    _finish(start(hits, _changelog_handler(out, preview_rows, ["seq"]), run, "append",
                  trigger), wait)
    if not wait:
        return None
    return once_per_key(read_sink(spark, out, "seq bigint, received_at timestamp, value string"),
                        ["seq"])


def multi_ip_alert_stream(spark: SparkSession, base_dir: str, size_s: int = 30,
                          slide_s: int = 10, rule_set: str = "multi_ip",
                          run_id: str | None = None, trigger: dict | None = None,
                          source: DataFrame | None = None, wait: bool = True) -> DataFrame | None:
    """Accounts with two or more distinct IPs per sliding window, as a stream.

    Every micro-batch takes a rule snapshot (recorded by batch id) and works out
    the windows that its logins reach; the active version's condition is applied
    to their sets, whose size it sees as ``agg_value``.  A batch that is run again
    replaces its own alerts.
    Unparsable lines go to a rejects sink from a second query on the source.
    """
    run = StreamRun.new(spark, "multi_ip_alert_stream", run_id)
    src = source if source is not None else read_table_stream(spark, base_dir, "login_feed")
    snapshots = RuleSnapshots(spark, lambda: read_table(spark, base_dir, "rule_versions"),
                              run.table("rule_snapshots"), [rule_set])
    pairs = login_ips(src.select("timestamp", "value"))
    state = _windowed(spark, run, "timestamp", [], "timestamp timestamp, account string, ip string",
                      "window_start timestamp, window_end timestamp, account string, n_ips bigint, ips array<string>")

    def handle(batch: DataFrame, batch_id: int) -> None:
        version = snapshots.for_batch(batch_id).active(rule_set)
        holds = F.expr(version.rules[0].condition) if version else F.lit(False)
        state.add(batch, batch_id, lambda seen: windows.sliding_distinct_set(
            seen, "timestamp", ["account"], "ip", size_s, slide_s, rows=seen.count())
            .withColumn("agg_value", F.col("n_ips")).where(holds).drop("agg_value"), size_s)

    rejects = parse.parse_key_list(src.select(*POSITION, "timestamp",
                                              utf8("value").alias("text")),
                                   "text", [*POSITION, "timestamp"]).rejects
    reject_run = StreamRun(run.table("rejects_query"))
    q_rejects = start(rejects, lambda b, i: write_batch(b, run.table("rejects"), i),
                      reject_run, "append", trigger)
    _finish(start(pairs, handle, run, "append", trigger), wait)
    _finish(q_rejects, wait)
    if not wait:
        return None
    return state.results.read().select("window_start", "window_end", "account", "n_ips", "ips")


def first_two_values_stream(spark: SparkSession, base_dir: str, size_s: int = 60,
                            slide_s: int = 10, n: int = 2, run_id: str | None = None,
                            trigger: dict | None = None, source: DataFrame | None = None,
                            wait: bool = True) -> DataFrame | None:
    """First ``n`` distinct values per key and sliding window, as a stream.

    A batch works out the windows that its messages reach, so a late message
    also changes what came first.  Lines of fewer than two tokens go to a
    rejects sink.
    """
    run = StreamRun.new(spark, "first_two_values_stream", run_id)
    src = source if source is not None else read_table_stream(spark, base_dir, "login_feed")
    msgs = src.select("timestamp", "partition", "offset", utf8("value").alias("text"))
    parsed = parse.parse_key_value(msgs, "text", ["timestamp", "partition", "offset"])
    state = _windowed(spark, run, "timestamp", [],
                      "timestamp timestamp, partition int, offset bigint, key string, value string",
                      "window_start timestamp, window_end timestamp, key string, first_values string")

    def handle(batch: DataFrame, batch_id: int) -> None:
        state.add(batch, batch_id, lambda seen: windows.first_distinct_values(
            seen, "timestamp", ["partition", "offset"], "key", "value", size_s, slide_s, n, rows=seen.count()), size_s)

    q_rejects = start(parsed.rejects, lambda b, i: write_batch(b, run.table("rejects"), i),
                      StreamRun(run.table("rejects_query")), "append", trigger)
    pairs = parsed.rows.select("timestamp", "partition", "offset", "key", "value")
    _finish(start(pairs, handle, run, "append", trigger), wait)
    _finish(q_rejects, wait)
    if not wait:
        return None
    return state.results.read().select("window_start", "window_end", "key", "first_values")
