"""Streams that apply stored rules, re-read every micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tripwire.operators import parse
from tripwire.plans.inputs import POS, json_login_objects
from tripwire.rules.fire import fire, fire_in_force
from tripwire.sources.tables import read_table, read_table_stream
from tripwire.streaming.runner import (StreamRun, once_per_key, read_sink, run_to_end, start,
                                       write_batch)
from tripwire.streaming.snapshots import RuleSnapshots


def _log_rules_run(spark: SparkSession, base_dir: str, rule_set: str, run_id: str | None,
                   trigger: dict | None, source: DataFrame | None,
                   max_files_per_trigger: int | None = None):
    run = StreamRun.new(spark, "log_rules_hot_reload_stream", run_id)
    src = source if source is not None else read_table_stream(
        spark, base_dir, "log_lines", max_files_per_trigger)
    snapshots = RuleSnapshots(spark, lambda: read_table(spark, base_dir, "rule_versions"),
                              run.table("rule_snapshots"), [rule_set])
    out = run.table("alerts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        book = snapshots.for_batch(batch_id)
        facts = batch.select("seq", "received_at", F.col("value").alias("message"))
        write_batch(fire_in_force(facts, book, rule_set, "received_at",
                                  ["seq", "received_at", "message"]), out, batch_id)

    return run, start(src, handle, run, "append", trigger), snapshots


def log_rules_hot_reload_stream(spark: SparkSession, base_dir: str, rule_set: str = "logs",
                                run_id: str | None = None, trigger: dict | None = None,
                                source: DataFrame | None = None,
                                wait: bool = True) -> DataFrame | None:
    """Each log line tested against the rule set's version in force when it
    arrived, with the rule table re-read every micro-batch."""
    run, q, _ = _log_rules_run(spark, base_dir, rule_set, run_id, trigger, source)
    if not wait:
        return None
    run_to_end(q)
    columns = ("seq bigint, received_at timestamp, message string, rule_set string,"
               " version bigint, rule_name string, alert_message string")
    return once_per_key(read_sink(spark, run.table("alerts"), columns), ["seq", "rule_name"]).select(
        "seq", "received_at", "message", "rule_set", "version", "rule_name", "alert_message")


def rule_version_per_batch(spark: SparkSession, base_dir: str, rule_set: str = "logs",
                           run_id: str | None = None, trigger: dict | None = None,
                           source: DataFrame | None = None) -> DataFrame:
    """Run the log rule stream and return its per-batch rule log: which
    version was active, which versions were valid or rejected, and when the
    snapshot was taken."""
    run, q, snapshots = _log_rules_run(spark, base_dir, rule_set, run_id, trigger, source)
    run_to_end(q)
    return snapshots.log()


def dynamic_fact_rules_stream(spark: SparkSession, base_dir: str, rule_set: str = "login_facts",
                              run_id: str | None = None, trigger: dict | None = None,
                              source: DataFrame | None = None,
                              wait: bool = True) -> DataFrame | None:
    """JSON login messages typed by the schema declared in the rule table and
    tested against the version in force at each message's time.

    Versions that declare the same schema share one typed projection; each
    version's rules are guarded by its interval.  Messages that are not
    objects, or lack a declared key, go to a quarantine sink.
    """
    run = StreamRun.new(spark, "dynamic_fact_rules_stream", run_id)
    src = source if source is not None else read_table_stream(spark, base_dir, "json_login_feed")
    snapshots = RuleSnapshots(spark, lambda: read_table(spark, base_dir, "rule_versions"),
                              run.table("rule_snapshots"), [rule_set])
    out = run.table("alerts")
    seen: dict[str, StructField] = {}  # columns of the alerts, which carry the facts' declared fields

    def handle(records: DataFrame, batch_id: int) -> None:
        book = snapshots.for_batch(batch_id)
        parsed = json_login_objects(spark, base_dir, records)
        bad = [parsed.rejects.select(*POS, "reason")]
        by_schema: dict[str, list] = {}
        for v, start_at, until in book.intervals(rule_set):
            guard = F.col("timestamp") >= F.lit(start_at)
            if until is not None:
                guard = guard & (F.col("timestamp") < F.lit(until))
            by_schema.setdefault(v.fact_schema.simpleString(), []).append((v, guard))
        fired = []
        for group in by_schema.values():
            schema = group[0][0].fact_schema
            facts = parse.declared_fact(parsed.rows, schema, [*POS, "timestamp"])
            bad.append(facts.rejects.select(*POS, "reason"))
            names = [f.name for f in schema.fields]
            fired.append(fire(facts.rows, group, [*POS, *names]).drop("rule_set"))
        quarantine = bad[0]
        for b in bad[1:]:
            quarantine = quarantine.unionByName(b)
        write_batch(quarantine.dropDuplicates(POS), run.table("quarantine"), batch_id)
        if fired:
            result = fired[0]
            for f in fired[1:]:
                result = result.unionByName(f, allowMissingColumns=True)
            seen.update((f.name, f) for f in result.schema.fields)
            write_batch(result, out, batch_id)

    q = start(src, handle, run, "append", trigger)
    if not wait:
        return None
    run_to_end(q)
    # Without a batch, or a valid version, there are no declared fields to show.
    columns = StructType(list(seen.values())) if seen else (
        "topic string, partition int, offset bigint, version bigint, rule_name string,"
        " alert_message string")
    return once_per_key(read_sink(spark, out, columns), ["topic", "partition", "offset", "rule_name"]) \
        .drop("topic")
