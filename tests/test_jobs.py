"""Jobs whose results no SQL states, against their laws and plain versions."""

import datetime as dt
import json
import random
import uuid

import pytest
from pyspark.sql import functions as F
from tripwire.operators import parse
from tripwire.operators.intervals import merge_intervals
from tripwire.plans import json_logins, logins
from tripwire.sources.tables import read_table

T0 = dt.datetime(2024, 1, 1)


def test_json_comes_back_as_written(spark):
    texts = {
        '{"a":1.50,"b":1e3,"c":-0,"d":12345678901.25,"e":0.00001}':
            {"a": "1.50", "b": "1e3", "c": "-0", "d": "12345678901.25", "e": "0.00001"},
        '{"a":{"b":1.50,"c":[1.0,"1.0"]},"s":"x \\" 1.50 {","t":true,"n":null}':
            {"a": '{"b":1.50,"c":[1.0,"1.0"]}', "s": 'x " 1.50 {', "t": "true", "n": None},
        '{"7":1.0}': {"7": "1.0"}, "{}": {}, '{"big":123456789012345678901234567890}':
            {"big": "123456789012345678901234567890"},
    }
    bad = ['{"a":NaN}', '{"a":Infinity}', '{"a":01.50}', '{"a":1.50}"', '{"a":1.5.0}', '[1.50]', "1.50", "", None,
           '{"a":1.50', '{"a":1.50}{}', '{"a":1.}', "null"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, *bad])], "id int, text string")
    parsed = parse.parse_json_object(df, keep=["id"])
    assert {r.id: r.fields for r in parsed.rows.collect()} == dict(enumerate(texts.values()))
    assert sorted(r.id for r in parsed.rejects.collect()) == list(range(len(texts), len(texts) + len(bad)))


def test_each_json_text_is_parsed_once(spark, sf001):
    plan = json_logins.declared_schema_fact(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_merged_intervals_equal_a_sweep(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["a", "b", None]), rng.randrange(0, 40_000, 60), rng.choice([60, 600])) for _ in range(400)]
    df = spark.createDataFrame([(k, T0 + dt.timedelta(seconds=s), T0 + dt.timedelta(seconds=s + n)) for s, (k, s, n)
                                in enumerate(rows) for s in [s]], "k string, s timestamp, e timestamp")
    want = []
    for key in ("a", "b", None):
        runs = []
        for s, e in sorted((s, s + n) for k, s, n in rows if k == key):
            if runs and s <= runs[-1][1]:
                runs[-1] = [runs[-1][0], max(e, runs[-1][1]), runs[-1][2] + 1]
            else:
                runs.append([s, e, 1])
        want += [(key, *r) for r in runs]
    got = merge_intervals(df, ["k"], "s", "e", 600, {"n": F.count("*")}, {"n": F.sum("n")}, chunk_s=3600)
    assert sorted(((r.k, (r.s - T0).total_seconds(), (r.e - T0).total_seconds(), r.n) for r in got.collect()), key=repr) \
        == sorted(want, key=repr)


def test_every_alert_is_in_one_incident(spark, sf001):
    alerts = logins.multi_ip_alert_batch(spark, sf001).collect()
    incidents = {}
    for r in logins.multi_ip_incidents(spark, sf001).collect():
        incidents.setdefault(r.account, []).append(r)
    seen = {}
    for a in alerts:
        home = [i for i in incidents[a.account] if i.incident_start <= a.window_start and a.window_end <= i.incident_end]
        assert len(home) == 1
        seen.setdefault((a.account, home[0].incident_start), []).append(a)
    assert len(seen) == sum(map(len, incidents.values())) > 0
    for account, own in incidents.items():
        own.sort(key=lambda r: r.incident_start)
        assert all(x.incident_end < y.incident_start for x, y in zip(own, own[1:], strict=False))
        for i in own:
            held = seen[account, i.incident_start]
            ips = sorted({ip for a in held for ip in a.ips})
            assert (i.n_windows, i.n_ips, i.ips) == (len(held), len(ips), ips)


def test_login_rejects_are_what_the_parser_leaves(spark, odd):
    position = ["topic", "partition", "offset"]
    rejects = logins.login_rejects(spark, odd)
    assert rejects.columns == [*position, "timestamp", "raw", "reason"]
    every = read_table(spark, odd, "login_feed").select(*position).distinct().count()
    assert rejects.count() + logins.parse_key_list(spark, odd).count() == every
    assert all(r.reason == ("null_value" if r.raw is None else "no_account") and not (r.raw or "").strip(" ")
               and r.raw != "" for r in rejects.collect())
