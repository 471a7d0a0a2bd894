"""Window operators and rules on the small cases worked out by hand."""

import datetime as dt
import random
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tripwire.operators import windows
from tripwire.plans import logins as plans
from tripwire.rules.book import RuleBook
from tripwire.rules.fire import fire_active, fire_in_force
from tripwire.plans.messages import error_switch
from tripwire.sources.tables import read_table

T0 = dt.datetime(2024, 1, 1)


def at(s):
    return T0 + dt.timedelta(seconds=s)


def logins(spark):
    rows = [(1, 1, "alice", "10.0.0.2"), (2, 5, "alice", "10.0.0.2"), (3, 12, "alice", "10.0.0.1"),
            (4, 15, "bob", "10.0.0.9"), (5, 30, "alice", "10.0.0.3")]
    return spark.createDataFrame([(s, at(t), a, ip) for s, t, a, ip in rows],
                                 "seq bigint, ts timestamp, account string, ip string")


def test_sliding_sets_counts_and_boundaries(spark):
    sets = windows.sliding_distinct_set(logins(spark), "ts", ["account"], "ip", 30, 10)
    alice = {(r.window_end - T0).seconds: r.ips for r in sets.where("account = 'alice'").collect()}
    assert alice == {10: ["10.0.0.2"], 20: ["10.0.0.1", "10.0.0.2"], 30: ["10.0.0.1", "10.0.0.2"],
                     40: ["10.0.0.1", "10.0.0.3"], 50: ["10.0.0.3"], 60: ["10.0.0.3"]}
    counts = windows.sliding_count(logins(spark), "ts", ["account"], 30, 10)
    c = {(r.window_end - T0).seconds: r.n for r in counts.where("account = 'alice'").collect()}
    assert c == {10: 2, 20: 3, 30: 3, 40: 2, 50: 1, 60: 1}


def test_first_two_distinct_values_in_time_order(spark):
    df = logins(spark).withColumn("p", F.lit(0))
    got = windows.first_distinct_values(df, "ts", ["p", "seq"], "account", "ip", 60, 10, 2)
    alice = {(r.window_end - T0).seconds: r.first_values for r in got.where("account = 'alice'").collect()}
    assert alice[10] == "10.0.0.2" and alice[40] == "10.0.0.2,10.0.0.1"
    assert alice[70] == "10.0.0.1,10.0.0.3" and alice[90] == "10.0.0.3"


def test_trailing_count_with_ties_and_gaps(spark):
    rows = [(1, 0), (2, 60), (3, 60), (4, 600), (5, 660), (6, 2000)]
    df = spark.createDataFrame([(s, at(t)) for s, t in rows], "seq bigint, ts timestamp")
    got = windows.trailing_count(df, "ts", ["seq"], [], 600)
    assert {r.seq: r.event_count for r in got.collect()} == {1: 1, 2: 2, 3: 3, 4: 3, 5: 2, 6: 1}
    summed = windows.trailing_aggregate(df.withColumn("v", F.col("seq").cast("double")), "ts",
                                        ["seq"], [], 600, "sum(v)")
    assert {r.seq: r.agg_value for r in summed.collect()} == {
        1: 1.0, 2: 3.0, 3: 6.0, 4: 9.0, 5: 9.0, 6: 6.0}


def rule_table(spark):
    rows = [(1, "logs", 1, at(0), "message STRING", "always", "true", "'log'"),
            (2, "logs", 2, at(100), "message STRING", "code_two", "try_cast(message AS INT) = 2",
             "concat('two: ', message)"),
            (3, "logs", 2, at(100), "message STRING", "has_error", "contains(message, 'error')", None),
            (3, "logs", 2, at(100), "message STRING", "has_error", "contains(message, 'error')", None),
            (4, "logs", 3, at(200), "message STRING", "broken", "message >=", "'x'")]
    df = spark.createDataFrame(rows, "rule_id bigint, rule_set string, version bigint, "
                                     "published_at timestamp, fact_schema string, rule_name string, "
                                     "condition string, message string")
    for c in ["window_kind", "group_keys", "prefilter", "aggregate"]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    for c in ["window_seconds", "slide_seconds"]:
        df = df.withColumn(c, F.lit(None).cast("bigint"))
    return df


def test_invalid_version_keeps_last_good_and_rules_fire(spark):
    book = RuleBook.load(spark, rule_table(spark))
    assert [v.valid for v in book.of("logs")] == [True, True, False]
    assert book.active("logs").version == 2
    facts = spark.createDataFrame([(1, at(50), "2"), (2, at(150), "disk error"), (3, at(160), "ok"),
                                   (4, at(170), None)], "seq bigint, received_at timestamp, message string")
    fired = sorted((r.seq, r.rule_name, r.alert_message)
                   for r in fire_active(facts, book, "logs", ["seq"]).collect())
    assert fired == [(1, "code_two", "two: 2"), (2, "has_error", None)]
    in_force = sorted((r.seq, r.version, r.rule_name)
                      for r in fire_in_force(facts, book, "logs", "received_at", ["seq"]).collect())
    assert in_force == [(1, 1, "always"), (2, 2, "has_error")]


def test_error_switch_running_count(spark):
    rows = [(1, at(1), "alice", "2"), (2, at(2), "alice", "disk error"), (3, at(3), "alice", "ok"),
            (4, at(4), "bob", None), (5, at(5), None, "error"), (6, at(0), "alice", "x")]
    df = spark.createDataFrame(rows, "seq bigint, ts timestamp, user_name string, message string")
    got = {r.seq: r.error_count for r in error_switch(df).collect()}
    assert got == {1: 0, 2: 1, 3: 1, 4: 0, 5: 1, 6: 0}


def test_stored_sliding_rule_agrees_with_region_alert(spark, sf001):
    from tripwire.plans import json_logins
    stored = json_logins.rules_sliding_logins(spark, sf001)
    keyed = stored.select("window_start", F.get_json_object("group_key", "$.userName").alias("u"),
                          F.get_json_object("group_key", "$.region").alias("r"),
                          F.col("agg_value").cast("bigint").alias("n"))
    direct = json_logins.multi_ip_alert_by_region(spark, sf001).select(
        "window_start", F.col("userName").alias("u"), F.col("region").alias("r"),
        F.col("n_ips").alias("n"))
    assert sorted(map(tuple, keyed.collect()), key=repr) == \
        sorted(map(tuple, direct.collect()), key=repr)


def test_trailing_aggregates_with_ties_and_null_keys(spark):
    rows = [(1, 0, "a", 5.0), (2, 60, "a", 1.0), (3, 60, "a", 7.0), (4, 600, None, 2.0),
            (5, 660, "a", None), (6, 661, None, 4.0)]
    df = spark.createDataFrame([(s, at(t), k, v) for s, t, k, v in rows],
                               "seq bigint, ts timestamp, k string, v double")
    # Worked out by hand: the event itself, and its key's events of the 600 s before it.
    expected = {"count(1)": [1, 2, 3, 1, 1, 2], "count(v)": [1, 2, 3, 1, 0, 2],
                "sum(v)": [5, 6, 13, 2, None, 6], "min(v)": [5, 1, 1, 2, None, 2],
                "max(v)": [5, 5, 7, 2, None, 4], "avg(v)": [5, 3, 13 / 3, 2, None, 3],
                "count_if(v > 4)": [1, 1, 2, 0, 0, 0], "count(DISTINCT v)": [1, 2, 3, 1, 0, 2],
                "sum(v) / count(*)": [5, 3, 13 / 3, 2, None, 3], "count(*) - count(v)": [0, 0, 0, 0, 1, 0],
                "sum(DISTINCT v)": [5, 6, 13, 2, None, 6]}
    for aggregate, want in expected.items():
        got = windows.trailing_aggregate(df, "ts", ["seq"], ["k"], 600, aggregate, "x")
        assert [r.x for r in got.orderBy("seq").collect()] == want, aggregate


@pytest.mark.parametrize("change", [
    {"condition": "count(1) > 0"},
    {"group_keys": "nobody"},
    {"window_kind": "trailing", "window_seconds": 60, "aggregate": "length(message)",
     "condition": "agg_value > 1"},
    {"window_kind": "trailing", "window_seconds": 60},
])
def test_versions_that_cannot_run_leave_the_last_good_one_in_force(spark, change):
    fields = ("rule_id bigint, rule_set string, version bigint, published_at timestamp, fact_schema string, rule_name string, "
              "condition string, message string, window_kind string, window_seconds bigint, "
              "slide_seconds bigint, group_keys string, prefilter string, aggregate string")
    names = [f.split()[0] for f in fields.split(", ")]
    good = dict.fromkeys(names) | {"rule_id": 1, "rule_set": "s", "version": 1, "published_at": at(0), "rule_name": "b",
                                   "condition": "message = 'x'", "fact_schema": "message string"}
    no_schema = good | {"rule_id": 0, "rule_name": "a", "fact_schema": None}  # another row of the version has it
    bad = good | {"rule_id": 2, "version": 2} | change
    book = RuleBook.load(spark, spark.createDataFrame(
        [tuple(r[n] for n in names) for r in (no_schema, good, bad)], fields))
    assert [v.valid for v in book.of("s")] == [True, False]
    facts = spark.createDataFrame([(1, "x"), (2, "y")], "seq bigint, message string")
    assert sorted((r.seq, r.rule_name) for r in fire_active(facts, book, "s", ["seq"]).collect()) == \
        [(1, "a"), (1, "b")]


AGGREGATES = {
    "count(1)": len,
    "count(v)": lambda vs: sum(v is not None for v in vs),
    "count_if(v % 2 = 0)": lambda vs: sum(v is not None and v % 2 == 0 for v in vs),
    "count(DISTINCT v)": lambda vs: len({v for v in vs if v is not None}),
    "avg(v)": lambda vs: mean(v for v in vs if v is not None) if any(v is not None for v in vs) else None,
    "max(v) - min(v)": lambda vs: max(v for v in vs if v is not None) - min(v for v in vs if v is not None)
    if any(v is not None for v in vs) else None,
}


@pytest.mark.parametrize("aggregate", AGGREGATES)
@pytest.mark.parametrize("keys", [[], ["k"]])
def test_trailing_aggregates_equal_looking_at_every_window(spark, aggregate, keys):
    """Bursts, ties, gaps and events exactly one window apart."""
    rng = random.Random(4)
    rows, t = [], 0
    for i in range(400):
        t += rng.choice([0, 0, 1, 7, 30, 59, 60, 61, 500])
        rows.append((i, at(t), rng.choice(["a", "b", None]), rng.choice([None, 1, 2, 3, 4, 5])))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "seq bigint, ts timestamp, k string, v int")
    want = {}
    for seq, ts, k, _ in rows:
        window = [r[3] for r in rows if ts - dt.timedelta(seconds=60) < r[1] and (r[1], r[0]) <= (ts, seq)
                  and (not keys or r[2] == k)]
        want[seq] = AGGREGATES[aggregate](window)
    got = {r.seq: r.x for r in windows.trailing_aggregate(df, "ts", ["seq"], keys, 60, aggregate, "x").collect()}
    assert got == pytest.approx(want)


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_multi_ip_alerts_shuffle_logins_once_and_not_per_window(spark, sf001):
    assert shuffles(plans.multi_ip_alert_batch(spark, sf001)) == 1


def test_alert_records_shuffle_logins_once(spark, sf001):
    assert shuffles(plans.alert_records(spark, sf001)) == 1


def test_distinct_ips_are_not_gathered_before_the_shuffle(spark, sf001):
    """Reading tasks hold no table of what they saw, so their memory doesn't grow with the feed."""
    plan = plans.sliding_distinct_ips(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan[plan.index("Exchange"):]


def test_sets_of_windows_that_reach_over_chunks(spark):
    start = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
    rows = [(start + dt.timedelta(seconds=s), None if s % 3 else "a", str(s)) for s in range(0, 500, 7)]
    df = spark.createDataFrame(rows, "ts timestamp, account string, ip string")
    got = {(r.account, int(r.s)): r.ips for r in windows.sliding_distinct_set(df, "ts", ["account"], "ip", 30, 20)
           .select("account", F.unix_seconds("window_start").alias("s"), "ips").collect()}
    first = int(start.timestamp())
    want = {}
    for at, account, ip in rows:
        second = int(at.timestamp())
        for s in range(first - 40, first + 520):
            if s % 20 == 0 and s <= second < s + 30:
                want.setdefault((account, s), []).append(ip)
    assert got == {k: sorted(v) for k, v in want.items()}


def test_first_values_are_shuffled_once_after_the_messages(spark, sf001):
    """Once for the positions of messages, once for all windows."""
    assert shuffles(plans.first_two_values_batch(spark, sf001)) == 2


def test_incidents_are_merged_where_alerts_are_found(spark, sf001):
    """Twice the logins, for incidents within chunks of time and at their edges, and these incidents."""
    assert shuffles(plans.multi_ip_incidents(spark, sf001)) == 4


def test_sliding_counts_shuffle_rows_once(spark):
    """By key and chunk of time; panes aren't shuffled again for their windows."""
    assert shuffles(windows.sliding_count(logins(spark), "ts", ["account"], 30, 10)) == 1


def test_sliding_counts_equal_looking_at_every_window(spark):
    """Windows that overlap, and that reach over chunks; null is a key."""
    rng = random.Random(8)
    rows = [(at(rng.randrange(900)), rng.choice(["a", "b", None])) for _ in range(300)]
    df = spark.createDataFrame(rows, "ts timestamp, k string")
    for size, slide in ((30, 10), (30, 20), (600, 60)):
        want = Counter((start, k) for ts, k in rows for start in range(-size, 900)
                       if start % slide == 0 and at(start) <= ts < at(start + size))
        got = windows.sliding_count(df, "ts", ["k"], size, slide).collect()
        assert {(int((r.window_start - T0).total_seconds()), r.k): r.n for r in got} == want
        assert all(r.window_end - r.window_start == dt.timedelta(seconds=size) for r in got)


@pytest.mark.parametrize("job", [plans.sliding_distinct_ips, plans.alert_records, plans.first_two_values_batch,
                                 plans.sliding_message_count_batch])
def test_windows_of_more_logins_take_more_tasks_not_larger_ones(spark, sf001, monkeypatch, job):
    monkeypatch.setattr(windows, "TASK_ROWS", 1000)
    assert job(spark, sf001).rdd.getNumPartitions() == -(-read_table(spark, sf001, "login_feed").count() // 1000)
