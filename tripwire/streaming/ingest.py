"""Ingesting topics into tables keyed by record position.

A micro-batch inserts only positions that no other batch stored, then
overwrites its own ``(event_date, batch_id)`` partitions.  Replaying a batch
rewrites the same rows; restarting resumes from the checkpoint's offsets.
The duplicate check reads only the event dates the batch touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tripwire.operators import parse
from tripwire.plans.inputs import POS, json_login_objects, txn_events
from tripwire.rules.book import RuleBook
from tripwire.sources.tables import read_table, read_table_stream
from tripwire.streaming.runner import BATCH, StreamRun, read_sink, run_to_end, start, write_batch


def upsert_by_position(spark: SparkSession, rows: DataFrame, path: str, batch_id: int,
                       time_col: str) -> None:
    rows = rows.dropDuplicates(POS).withColumn("event_date", F.to_date(time_col))
    dates = [r[0] for r in rows.select("event_date").distinct().collect()]
    columns = StructType([rows.schema[c] for c in [*POS, "event_date"]])
    stored = read_sink(spark, path, columns).where(
        F.col("event_date").isin(dates) & (F.col(BATCH) != batch_id)).select(*POS)
    rows = rows.join(stored, POS, "left_anti")
    write_batch(rows, path, batch_id, ("event_date",))


def txn_events_ingest_stream(spark: SparkSession, base_dir: str, run_id: str | None = None,
                             trigger: dict | None = None, source: DataFrame | None = None,
                             wait: bool = True) -> DataFrame | None:
    """Payments topic into an events table partitioned by event date, with
    malformed messages in a quarantine table beside it."""
    run = StreamRun.new(spark, "txn_events_ingest_stream", run_id)
    src = source if source is not None else read_table_stream(spark, base_dir, "txn_feed")
    events, quarantine = run.table("events"), run.table("quarantine")

    def handle(records: DataFrame, batch_id: int) -> None:
        parsed = txn_events(spark, base_dir, records)
        upsert_by_position(spark, parsed.rows, events, batch_id, "ts")
        upsert_by_position(spark, parsed.rejects.join(
            records.select(*POS, "timestamp").dropDuplicates(POS), POS), quarantine, batch_id,
            "timestamp")

    q = start(src, handle, run, "append", trigger)
    if not wait:
        return None
    run_to_end(q)
    columns = ("topic string, partition int, offset bigint, ts timestamp, customer_id bigint,"
               " total_amount double")
    return read_sink(spark, events, columns).select("topic", "partition", "offset", "ts", "customer_id",
                                           "total_amount")


def login_facts_ingest_stream(spark: SparkSession, base_dir: str, rule_set: str = "login_facts",
                              run_id: str | None = None, trigger: dict | None = None,
                              source: DataFrame | None = None,
                              wait: bool = True) -> DataFrame | None:
    """JSON logins into a table of facts typed by the declared schema (the
    rule set's highest version at batch time), rejects kept apart."""
    run = StreamRun.new(spark, "login_facts_ingest_stream", run_id)
    src = source if source is not None else read_table_stream(spark, base_dir, "json_login_feed")
    facts_path, rejects_path = run.table("facts"), run.table("rejects")
    seen: dict[str, StructField] = {}

    def handle(records: DataFrame, batch_id: int) -> None:
        book = RuleBook.load(spark, read_table(spark, base_dir, "rule_versions")
                             .where(F.col("rule_set") == rule_set))
        versions = book.of(rule_set)
        if not versions:
            raise ValueError(f"no rule set {rule_set!r}")
        schema = versions[-1].fact_schema
        parsed = json_login_objects(spark, base_dir, records)
        facts = parse.declared_fact(parsed.rows, schema, [*POS, "timestamp"])
        seen.update((f.name, f) for f in facts.rows.schema.fields)
        upsert_by_position(spark, facts.rows, facts_path, batch_id, "timestamp")
        rejects = parsed.rejects.select(*POS, "reason").unionByName(
            facts.rejects.select(*POS, "reason"))
        upsert_by_position(spark, rejects.join(records.select(*POS, "timestamp")
                                               .dropDuplicates(POS), POS),
                           rejects_path, batch_id, "timestamp")

    q = start(src, handle, run, "append", trigger)
    if not wait:
        return None
    run_to_end(q)
    columns = StructType(list(seen.values())) if seen else \
        spark.read.parquet(facts_path).drop("event_date", BATCH).schema
    return read_sink(spark, facts_path, columns).drop(BATCH, "event_date", "topic")
