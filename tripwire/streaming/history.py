"""Streams whose results depend on event order across batches.

Spark rejects ``OVER`` windows on streams, and a late event must revise what was
said about those after it.  These jobs keep their rows by slice of time (see
``slices``) and run the table form of the operator over the slices that a batch
can affect.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwire.operators import parse
from tripwire.plans.inputs import POS, txn_events
from tripwire.plans.login_rules import ALERTS, both_feeds, login_rule_alerts
from tripwire.rules.book import Rule, RuleBook
from tripwire.rules.fire import fire_trailing, fire_trailing_in_force
from tripwire.sources.tables import read_table, read_table_stream
from tripwire.streaming.runner import StreamRun, run_to_end, start, write_batch
from tripwire.streaming.slices import SLICE, SlicedTable, WindowedResults, in_slices, slice_of
from tripwire.streaming.snapshots import RuleSnapshots

#: Payment events live for two and a half hours.
EVENT_LIFETIME_S = 9000
#: Logins that come later than this may be left out.
LOGIN_LATENESS_S = 6 * 3600
_EVENTS = ("topic string, partition int, offset bigint, ts timestamp, customer_id bigint,"
           " total_amount double")
_TIE = ["partition", "offset"]


def _snapshots(spark: SparkSession, base_dir: str, run: StreamRun, rule_set: str,
               rules: Callable[[], DataFrame] | None) -> RuleSnapshots:
    return RuleSnapshots(spark, rules or (lambda: read_table(spark, base_dir, "rule_versions")),
                         run.table("rule_snapshots"), [rule_set])


def _payments(spark: SparkSession, base_dir: str, run: StreamRun, columns: str) -> WindowedResults:
    """Results over payment events; the feed itself gives events again that history has forgotten."""
    return WindowedResults(
        spark, run.root, "ts", POS, _EVENTS, columns, "ts", EVENT_LIFETIME_S,
        lambda: txn_events(spark, base_dir).rows.select(*POS, "ts", "customer_id", "total_amount"))


def txn_trailing_alert_stream(spark: SparkSession, base_dir: str, rule_name: str = "two_in_ten_min",
                              rule_set: str = "txn_burst", run_id: str | None = None,
                              trigger: dict | None = None, source: DataFrame | None = None,
                              rules: Callable[[], DataFrame] | None = None,
                              wait: bool = True) -> DataFrame | None:
    """Payment events as a stream; each is judged by one stored rule over the
    events of the trailing window up to it.

    The rule is taken from the highest valid version that holds it, and read again
    for every batch; when it changes, all events are judged anew.  Events are
    forgotten after their lifetime, and read from the feed again should a late one
    need them.  Rejects go to a quarantine sink.
    """
    run = StreamRun.new(spark, "txn_trailing_alert_stream", run_id)
    src = source if source is not None else read_table_stream(spark, base_dir, "txn_feed")
    snapshots = _snapshots(spark, base_dir, run, rule_set, rules)
    state = _payments(spark, base_dir, run, f"{_EVENTS}, event_count bigint")

    def handle(records: DataFrame, batch_id: int) -> None:
        rule = snapshots.for_batch(batch_id).latest_with(rule_set, rule_name)
        earlier = snapshots.before_batch(batch_id)
        changed = earlier is not None and _judges(earlier.latest_with(rule_set, rule_name)) != _judges(rule)
        parsed = txn_events(spark, base_dir, records)
        write_batch(parsed.rejects, run.table("quarantine"), batch_id)

        def judge(events: DataFrame) -> DataFrame:
            columns = [*POS, "ts", "customer_id", "total_amount"]
            return fire_trailing(events, [rule] if rule else [], "ts", _TIE, columns).select(
                *columns, F.col("agg_value").cast("bigint").alias("event_count"))

        state.add(parsed.rows.select(*POS, "ts", "customer_id", "total_amount"), batch_id, judge,
                  rule.window_seconds if rule else 0, -2**40 if changed else None)

    q = start(src, handle, run, "append", trigger)
    if not wait:
        return None
    run_to_end(q)
    return state.results.read().select("partition", "offset", "ts", "customer_id", "total_amount", "event_count")


def _judges(rule: Rule | None) -> tuple | None:
    """What a rule's results depend on."""
    return rule and (rule.condition, rule.window_kind, rule.window_seconds, rule.group_keys, rule.prefilter,
                     rule.aggregate)


def txn_rules_reload_stream(spark: SparkSession, base_dir: str, rule_set: str = "txn_burst",
                            run_id: str | None = None, trigger: dict | None = None,
                            source: DataFrame | None = None,
                            rules: Callable[[], DataFrame] | None = None,
                            wait: bool = True) -> DataFrame | None:
    """Stored trailing rules on the payment stream, each payment judged by the
    version in force at its time.

    The rule table is read again for every batch; a version that fails validation
    leaves the last good one in force.  A late event, or a version published for a
    time already seen, changes and takes back earlier alerts.
    """
    run = StreamRun.new(spark, "txn_rules_reload_stream", run_id)
    src = source if source is not None else read_table_stream(spark, base_dir, "txn_feed")
    snapshots = _snapshots(spark, base_dir, run, rule_set, rules)
    state = _payments(spark, base_dir, run,
                      "topic string, partition int, offset bigint, ts timestamp, customer_id bigint, version bigint,"
                      " rule_name string, agg_value double, alert_message string")

    def handle(records: DataFrame, batch_id: int) -> None:
        book = snapshots.for_batch(batch_id)
        parsed = txn_events(spark, base_dir, records)
        write_batch(parsed.rejects, run.table("quarantine"), batch_id)
        state.add(parsed.rows.select(*POS, "ts", "customer_id", "total_amount"), batch_id,
                  lambda events: fire_trailing_in_force(events, book, rule_set, "ts", _TIE, [*POS, "ts", "customer_id"]),
                  _reach(book, rule_set), _changed(snapshots, book, rule_set, batch_id))

    q = start(src, handle, run, "append", trigger)
    if not wait:
        return None
    run_to_end(q)
    return state.results.read().select("partition", "offset", "ts", "customer_id", "version", "rule_name",
                                       "agg_value", "alert_message")


def _reach(book: RuleBook, rule_set: str) -> int:
    return max((r.window_seconds for v, _, _ in book.intervals(rule_set) for r in v.rules if r.window_kind), default=0)


def _changed(snapshots: RuleSnapshots, book: RuleBook, rule_set: str, batch_id: int) -> int | None:
    """The second from which on other rules are in force than in the batch before."""
    earlier = snapshots.before_batch(batch_id)
    since = book.changed_since(earlier, rule_set) if earlier is not None else None
    return None if since is None else int(since.timestamp())


def login_rules_reload_stream(spark: SparkSession, base_dir: str, rule_set: str = "multi_ip",
                              run_id: str | None = None, trigger: dict | None = None,
                              lines: DataFrame | None = None, objects: DataFrame | None = None,
                              rules: Callable[[], DataFrame] | None = None,
                              wait: bool = True) -> DataFrame | None:
    """Stored sliding rules on live logins: publishing a version changes window,
    grouping, threshold, or the kind of login that is looked at, without a restart.

    ``lines`` and ``objects`` are the streams of login lines and JSON logins.
    Each window is judged by the version in force at its end, over all its
    logins.  Logins over six hours late may be left out.
    """
    run = StreamRun.new(spark, "login_rules_reload_stream", run_id)
    lines = lines if lines is not None else read_table_stream(spark, base_dir, "login_feed")
    objects = objects if objects is not None else read_table_stream(spark, base_dir, "json_login_feed")
    snapshots = _snapshots(spark, base_dir, run, rule_set, rules)
    state = WindowedResults(spark, run.root, "ts", ["feed", *POS],
                            "feed string, topic string, partition int, offset bigint, ts timestamp, text string",
                            ALERTS, "window_end", LOGIN_LATENESS_S)

    def handle(messages: DataFrame, batch_id: int) -> None:
        book = snapshots.for_batch(batch_id)
        bad = [parser(messages.where(F.col("feed") == feed), "text", POS).rejects
               for feed, parser in (("lines", parse.parse_key_list), ("json", parse.parse_json_object))]
        write_batch(reduce(DataFrame.unionByName, bad).dropDuplicates(POS), run.table("quarantine"), batch_id)
        state.add(messages, batch_id, lambda seen: login_rule_alerts(seen, book, rule_set),
                  _reach(book, rule_set), _changed(snapshots, book, rule_set, batch_id))

    q = start(both_feeds(lines, objects), handle, run, "append", trigger)
    if not wait:
        return None
    run_to_end(q)
    return state.results.read().select(*[c.split()[0] for c in ALERTS.split(", ")])


def inline_rule_error_switch_stream(spark: SparkSession, base_dir: str, trigger_text: str = "error",
                                    run_id: str | None = None, trigger: dict | None = None,
                                    source: DataFrame | None = None,
                                    wait: bool = True) -> DataFrame | None:
    """Every user message fires a rule; from the user's first message
    containing ``trigger_text`` on, the alert uses the after-error wording.

    What is kept is each message's count within its own slice of time.  The count
    before a slice is the sum of the user's slices before it, so a message changes
    its slice only, however late it is and however much its user has sent.
    """
    run = StreamRun.new(spark, "inline_rule_error_switch_stream", run_id)
    src = source if source is not None else read_table_stream(spark, base_dir, "user_messages")
    columns = ["seq", "ts", "user_name", "message"]
    state = SlicedTable(spark, run.table("counts"),
                        "seq bigint, ts timestamp, user_name string, message string, here bigint")

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.select(*columns).dropDuplicates(["seq"]).withColumn(SLICE, slice_of("ts")).persist()
        touched = new.select(SLICE).distinct()
        old = in_slices(state.read(batch_id), touched).select(*columns, SLICE)
        rows = old.unionByName(new.join(old.select(SLICE, "seq"), [SLICE, "seq"], "left_anti"))
        hit = F.coalesce(F.col("message").contains(trigger_text), F.lit(False)).cast("bigint")
        inside = (Window.partitionBy("user_name", SLICE).orderBy("ts", "seq")
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        state.replace(rows.withColumn("here", F.sum(hit).over(inside)), touched, batch_id)
        new.unpersist()

    q = start(src, handle, run, "append", trigger)
    if not wait:
        return None
    run_to_end(q)
    counts = state.read().withColumn("_user", F.struct("user_name"))
    before = Window.partitionBy("_user").orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    totals = (counts.groupBy("_user", SLICE).agg(F.max("here").alias("_n"))
              .select("_user", SLICE, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    return (counts.join(totals, ["_user", SLICE])
            .withColumn("error_count", F.col("_before") + F.col("here"))
            .select("seq", "user_name", "message", "error_count",
                    F.when(F.col("error_count") == 0, "record seen").otherwise("record seen after error")
                    .alias("alert_message")))
