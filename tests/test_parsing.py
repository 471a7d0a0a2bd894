"""Tokenising, parsing and date rules on small rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from tripwire.functions.text import replace_range
from tripwire.functions.timeparse import format_utc, parse_log_timestamp
from tripwire.functions.tokens import split_tokens
from tripwire.operators import parse


def test_split_tokens_follows_java_split(spark):
    rows = ["a 2", "a b c", "a  b", "a b  ", "a", "", " ", "\ta b\t", None]
    df = spark.createDataFrame([(r,) for r in rows], "value string")
    got = [r[0] for r in df.select(split_tokens("value")).collect()]
    assert got == [["a", "2"], ["a", "b", "c"], ["a", "", "b"], ["a", "b"], ["a"], [""], [],
                   ["\ta", "b\t"], None]


def test_key_value_and_key_list_and_name_count(spark):
    rows = ["a 2", "a b c", "a  b", "a b  ", "a", "", " ", None, "x +7", "x 2.5",
            "x 99999999999"]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "seq bigint, text string")
    kv = parse.parse_key_value(df, "text", ["seq"])
    assert sorted(tuple(r) for r in kv.rows.collect()) == [
        (0, "a", "2"), (1, "a", "b"), (2, "a", ""), (3, "a", "b"), (8, "x", "+7"),
        (9, "x", "2.5"), (10, "x", "99999999999")]
    assert {r.seq: r.reason for r in kv.rejects.collect()} == {
        4: "too_few_tokens", 5: "too_few_tokens", 6: "too_few_tokens", 7: "null_value"}
    kl = {r.seq: (r.account, r.ips) for r in parse.parse_key_list(df, "text", ["seq"]).rows.collect()}
    assert kl[2] == ("a", ["", "b"]) and kl[4] == ("a", []) and kl[5] == ("", [])
    assert 6 not in kl and 7 not in kl
    nc = parse.parse_name_count(df, "text", ["seq"])
    assert sorted(tuple(r) for r in nc.rows.collect()) == [(0, "a", 2), (8, "x", 7)]


def test_strict_mode_raises_on_first_reject(spark):
    df = spark.createDataFrame([(1, "a")], "seq bigint, text string")
    try:
        parse.parse_key_value(df, "text", ["seq"], strict=True)
    except parse.MalformedRecord:
        return
    raise AssertionError("strict mode did not raise")


def test_json_transactions_and_reasons(spark):
    # Made-up payment messages covering the accepted and rejected shapes.
    rows = ['{"id":1,"amount":10.0}', '{"id":"7","amount":"1.5"}', '{"id":1.5,"amount":"n/a"}',
            '{"ID":3,"Amount":2}', '{"id":2,"amount":1e3}', '{bad', '[1,2]', None,
            '{"id":99999999999999999999,"amount":null}']
    df = spark.createDataFrame([(i, r, dt.datetime(2025, 3, 3)) for i, r in enumerate(rows)],
                               "offset bigint, text string, timestamp timestamp")
    parsed = parse.json_to_transaction(df, keep=["offset"])
    got = {r.offset: (r.customer_id, r.total_amount) for r in parsed.rows.collect()}
    assert got == {0: (1, 10.0), 1: (7, 1.5), 2: (None, None), 3: (None, None),
                   4: (2, 1000.0), 8: (None, None)}
    assert {r.offset: r.reason for r in parsed.rejects.collect()} == {
        5: "not_json", 6: "not_object", 7: "null_value"}


def test_declared_fact_requires_keys_and_casts(spark):
    from tripwire.rules.book import parse_schema
    # Made-up login objects; a JSON null counts as a present key.
    rows = ['{"userName":"alice","ipAddress":"10.0.0.1","x":1}', '{"userName":"bob","ipAddress":null}',
            '{"userName":"carol"}', '{"UserName":"dan","ipAddress":"1"}']
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "offset bigint, text string")
    objects = parse.parse_json_object(df, keep=["offset"]).rows
    facts = parse.declared_fact(objects, parse_schema("userName STRING, ipAddress STRING"), ["offset"])
    assert sorted(tuple(r) for r in facts.rows.collect()) == [(0, "alice", "10.0.0.1"), (1, "bob", None)]
    assert sorted(r.offset for r in facts.rejects.collect()) == [2, 3]


def test_log_timestamp_zones_and_invalid_dates(spark):
    rows = ["Thu Jan 10 13:55:45 CST 2019 x", "Mon Mar 10 01:02:03 CST 2025", "Sat Mar 08 17:49:34 JST 2025",
            "Mon Feb 30 99:99:99 UTC 2025", "error", "Thu Jan 10 13:55:45 XYZ 2019"]
    df = spark.createDataFrame([(r,) for r in rows], "value string")
    ts = df.select(parse_log_timestamp(F.col("value")).alias("ts"))
    got = [r[0] for r in ts.select(format_utc(F.col("ts"))).collect()]
    assert got == ["2019-01-10 19:55:45", "2025-03-10 06:02:03", "2025-03-08 08:49:34", None, None, None]


def test_replace_range_bounds(spark):
    df = spark.createDataFrame([("abcdef",), ("abc",), ("ab",), ("αβγδεζ",)], "v string")
    got = [r[0] for r in df.select(replace_range(F.col("v"), 3, 5, "XY")).collect()]
    assert got == ["abcXYf", "abcXY", None, "αβγXYζ"]


def test_only_one_strict_json_object_is_an_object(spark):
    # Made-up message texts.
    texts = ["{'id':1}", '{"id":1} trailing', '{"id":1}{"id":2}', '{"id":1},{"id":2}', "[1]", "3",
             "null", "", ' {"id": {"a": [1]}} ']
    df = spark.createDataFrame(list(enumerate(texts)), "offset long, text string")
    parsed = parse.parse_json_object(df, keep=["offset"])
    assert [(r.offset, r.fields) for r in parsed.rows.collect()] == [(8, {"id": '{"a":[1]}'})]
    assert {r.offset: r.reason for r in parsed.rejects.collect()} == {
        0: "not_json", 1: "not_json", 2: "not_json", 3: "not_json", 4: "not_object",
        5: "not_object", 6: "not_object", 7: "not_json"}


def test_utc_text_where_local_time_skips_an_hour(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        # 2025-03-09 02:30 and 2025-11-02 06:30 UTC; the first doesn't exist as Chicago time
        rows = spark.range(1).selectExpr("explode(array(1741487400L, 1762065000L)) s")
        got = [r[0] for r in rows.select(format_utc(F.timestamp_seconds("s"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == ["2025-03-09 02:30:00", "2025-11-02 06:30:00"]
