"""Stream forms equal their table forms, across several micro-batches."""

import datetime as dt
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of_spark
from tripwire.operators import windows
from tripwire.plans import login_rules, logins, messages, payments
from tripwire.session import checkpoint_root, work_dir
from tripwire.sources.kafka import KAFKA_SCHEMA
from tripwire.sources.tables import read_table
from tripwire.streaming import history, jobs, rule_streams


def parts_stream(spark, sf001, table, n=3):
    """The table delivered as ``n`` successive files of create time, one per batch."""
    feed = read_table(spark, sf001, table)
    ts = "timestamp" if "timestamp" in feed.columns else "ts"
    landing = f"{checkpoint_root(spark)}/landing-{uuid.uuid4().hex}"
    lo, hi = feed.agg(F.min(F.unix_micros(ts)), F.max(F.unix_micros(ts))).first()
    width = (hi - lo) // n + 1
    for i in range(n):
        feed.where(F.floor((F.unix_micros(ts) - lo) / width) == i).coalesce(1) \
            .write.parquet(f"{landing}/part={i}")
    return (spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(landing))


def test_sliding_count_stream_equals_table(spark, sf001):
    stream = jobs.sliding_message_count_stream(spark, sf001, preview_rows=0,
                                               source=parts_stream(spark, sf001, "login_feed"))
    table = logins.sliding_message_count_batch(spark, sf001)
    assert rows_of_spark(stream) == rows_of_spark(table)


def test_trailing_alert_stream_equals_table_across_batches(spark, sf001):
    stream = history.txn_trailing_alert_stream(spark, sf001,
                                               source=parts_stream(spark, sf001, "txn_feed"))
    table = payments.trailing_txn_count_global(spark, sf001)
    assert rows_of_spark(stream.select(*table.columns)) == rows_of_spark(table)


def test_error_switch_stream_equals_table_across_batches(spark, sf001):
    stream = history.inline_rule_error_switch_stream(
        spark, sf001, source=parts_stream(spark, sf001, "user_messages"))
    table = messages.inline_error_switch(spark, sf001)
    assert rows_of_spark(stream.select(*table.columns)) == rows_of_spark(table)


def test_multi_ip_stream_resumes_from_checkpoint(spark, sf001):
    run_id = uuid.uuid4().hex
    source = parts_stream(spark, sf001, "login_feed")
    first = jobs.multi_ip_alert_stream(spark, sf001, run_id=run_id, source=source)
    again = jobs.multi_ip_alert_stream(spark, sf001, run_id=run_id, source=source)
    table = logins.multi_ip_alert_batch(spark, sf001, 30, 10)
    assert rows_of_spark(first) == rows_of_spark(again) == rows_of_spark(table)


def feed_by_offset(spark, feed, n):
    """The feed in ``n`` batches by offset, so that a lagging partition's messages come late."""
    last = feed.agg(F.max("offset")).first()[0] + 1
    landing = f"{checkpoint_root(spark)}/landing-{uuid.uuid4().hex}"
    for i in range(n):
        feed.where(F.floor(F.col("offset") * n / last) == i).coalesce(1).write.parquet(f"{landing}/part={i}")
    return (spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(landing))


def test_login_rules_stream_equals_table_across_a_restart_and_a_new_version(spark, sf001):
    run_id = uuid.uuid4().hex
    expected = rows_of_spark(login_rules.login_rules_in_force(spark, sf001))
    assert {r[2] for r in expected} == {1, 2, 3}  # versions
    rules = read_table(spark, sf001, "rule_versions")
    objects = parts_stream(spark, sf001, "json_login_feed", 2)
    before = history.login_rules_reload_stream(
        spark, sf001, run_id=run_id, lines=parts_stream(spark, sf001, "login_feed", 2), objects=objects,
        rules=lambda: rules.where("version < 3"))
    assert {r.version for r in before.select("version").distinct().collect()} == {1, 2}
    # Version 3 comes to light after its time; the logins that come with it are copies.
    after = history.login_rules_reload_stream(
        spark, sf001, run_id=run_id, lines=parts_stream(spark, sf001, "login_feed", 1), objects=objects)
    assert rows_of_spark(after) == expected


def payment(offset, second, customer, amount):
    return (None, f'{{"id": {customer}, "amount": {amount}}}'.encode(), "payments", 0, offset,
            dt.datetime(2025, 3, 7) + dt.timedelta(seconds=second), 0)


def test_a_late_refund_takes_an_alert_back(spark, sf001):
    """Made-up payments; the refund comes in a batch of its own."""
    run_id = uuid.uuid4().hex
    landing = f"{checkpoint_root(spark)}/landing-{uuid.uuid4().hex}"

    def after(*rows):
        spark.createDataFrame(rows, KAFKA_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        source = spark.readStream.schema(KAFKA_SCHEMA).parquet(landing)
        found = history.txn_rules_reload_stream(spark, sf001, run_id=run_id, source=source)
        return sorted((r.offset, r.rule_name, r.agg_value) for r in found.collect())

    assert after(payment(1, 0, 7, 900), payment(2, 100, 7, 200), payment(3, 650, 7, 900)) == [
        (2, "big_spender", 1100), (3, "big_spender", 1100)]
    assert after(payment(4, 60, 7, -150)) == []
    # The refund is read again (a copy), and another late payment brings the alerts back.
    assert after(payment(4, 60, 7, -150), payment(5, 99, 7, 60)) == [(2, "big_spender", 1010), (3, "big_spender", 1010)]


@pytest.mark.parametrize(("job", "table", "columns"), [
    (jobs.sliding_message_count_stream, "login_feed", "window_start window_end message n"),
    (jobs.kafka_word_count_stream, "login_feed", "window_start word n"),
    (jobs.socket_word_count_stream, "log_lines", "window_start word n"),
    (jobs.socket_error_filter_stream, "log_lines", "seq received_at value"),
    (jobs.multi_ip_alert_stream, "login_feed", "window_start window_end account n_ips ips"),
    (jobs.first_two_values_stream, "login_feed", "window_start window_end key first_values"),
    (history.txn_trailing_alert_stream, "txn_feed",
     "partition offset ts customer_id total_amount event_count"),
    (history.inline_rule_error_switch_stream, "user_messages",
     "seq user_name message error_count alert_message"),
    (rule_streams.log_rules_hot_reload_stream, "log_lines",
     "seq received_at message rule_set version rule_name alert_message"),
])
def test_streams_without_matching_input_return_no_rows(spark, sf001, job, table, columns):
    landing = f"{checkpoint_root(spark)}/landing-{uuid.uuid4().hex}"
    feed = read_table(spark, sf001, table)
    feed.limit(0).coalesce(1).write.parquet(landing)
    got = job(spark, sf001, source=spark.readStream.schema(feed.schema).parquet(landing))
    assert got.columns == columns.split()
    assert got.collect() == []


@pytest.mark.parametrize("job", [jobs.kafka_word_count_stream, jobs.sliding_message_count_stream,
                                 jobs.first_two_values_stream, jobs.multi_ip_alert_stream])
def test_windowed_streams_keep_no_state_for_each_row(spark, sf001, job):
    """Made-up logins; results lie in files by slice of time, not in state stores that grow with every row."""
    run_id = uuid.uuid4().hex
    landing = f"{checkpoint_root(spark)}/landing-{uuid.uuid4().hex}"
    rows = [(None, f"ann 10.0.0.{i}".encode(), "logins", 0, i, dt.datetime(2025, 3, 7, 0, 0, i), 0) for i in (1, 2)]
    spark.createDataFrame(rows, KAFKA_SCHEMA).coalesce(1).write.parquet(landing)
    found = job(spark, sf001, run_id=run_id, source=spark.readStream.schema(KAFKA_SCHEMA).parquet(landing))
    assert found.count() > 0
    checkpoint = Path(work_dir(spark, job.__name__, run_id)) / "checkpoint"
    assert (checkpoint / "commits").exists() and not (checkpoint / "state").exists()


@pytest.mark.parametrize("job", [jobs.sliding_message_count_stream, jobs.first_two_values_stream,
                                 jobs.multi_ip_alert_stream])
def test_windows_of_a_large_batch_take_more_tasks_not_larger_ones(spark, sf001, monkeypatch, job):
    """Each task writes its results to a file of its own."""
    monkeypatch.setattr(windows, "TASK_ROWS", 1000)
    run_id = uuid.uuid4().hex
    job(spark, sf001, run_id=run_id)
    files = (Path(work_dir(spark, job.__name__, run_id)) / "results" / "rows").rglob("*.parquet")
    assert len(list(files)) > int(spark.conf.get("spark.sql.shuffle.partitions"))
