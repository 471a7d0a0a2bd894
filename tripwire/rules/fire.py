"""Turning rule versions into Spark columns and firing them on facts.

Per-record rules become one projection: an array with one entry per rule,
``when(condition, struct(rule_name, message))``, compacted and exploded.
All rules of all versions in play are evaluated in the same pass over the
facts, inside whole-stage code generation; nothing joins facts to rules.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwire.operators.windows import sliding_aggregate, trailing_aggregate
from tripwire.rules.book import Rule, RuleBook, RuleVersion


def _hit(rule: Rule, version: RuleVersion, guard: Column | None) -> Column:
    cond = F.expr(rule.condition)
    if guard is not None:
        cond = guard & cond
    msg = F.expr(rule.message).cast("string") if rule.message is not None \
        else F.lit(None).cast("string")
    return F.when(cond, F.struct(
        F.lit(version.rule_set).alias("rule_set"),
        F.lit(version.version).cast("bigint").alias("version"),
        F.lit(rule.rule_name).alias("rule_name"),
        msg.alias("alert_message")))


def fire(facts: DataFrame, versions: list[tuple[RuleVersion, Column | None]],
         keep: list[str]) -> DataFrame:
    """One row per fact and matching rule: ``keep`` + rule_set, version,
    rule_name, alert_message.  Each version comes with an optional guard
    (for example the time interval in which it is in force)."""
    hits = [_hit(r, v, guard) for v, guard in versions for r in v.rules
            if r.window_kind is None]
    if not hits:
        empty = F.array().cast(
            "array<struct<rule_set:string,version:bigint,rule_name:string,alert_message:string>>")
        return facts.select(*keep, F.explode(empty).alias("_hit")).select(*keep, "_hit.*")
    return (facts.select(*keep, F.explode(F.array_compact(F.array(*hits))).alias("_hit"))
            .select(*keep, "_hit.*"))


def fire_active(facts: DataFrame, book: RuleBook, rule_set: str, keep: list[str]) -> DataFrame:
    """Apply the highest valid version of ``rule_set`` (no rows when none)."""
    v = book.active(rule_set)
    return fire(facts, [(v, None)] if v else [], keep)


def fire_in_force(facts: DataFrame, book: RuleBook, rule_set: str, time: str,
                  keep: list[str]) -> DataFrame:
    """Apply to each fact the version in force at its ``time`` column."""
    guarded = []
    for v, start, until in book.intervals(rule_set):
        guard = F.col(time) >= F.lit(start)
        if until is not None:
            guard = guard & (F.col(time) < F.lit(until))
        guarded.append((v, guard))
    return fire(facts, guarded, keep)


def fire_trailing(events: DataFrame, rules: list[Rule], ts: str, tie: list[str],
                  keep: list[str], retention_s: int | None = None) -> DataFrame:
    """Trailing-window rules: each one's prefilter, grouping, window length,
    aggregate and threshold come from its row.  One row per event and firing rule."""
    outs = []
    for r in rules:
        if r.window_kind != "trailing":
            continue
        if retention_s is not None and r.window_seconds > retention_s:
            raise ValueError(f"rule {r.rule_name}: window {r.window_seconds}s is longer "
                             f"than the kept history ({retention_s}s)")
        kept = events.where(F.expr(r.prefilter)) if r.prefilter else events
        agg = trailing_aggregate(kept, ts, tie, list(r.group_keys), r.window_seconds, r.aggregate, "agg_value")
        msg = F.expr(r.message).cast("string") if r.message else F.lit(None).cast("string")
        outs.append(agg.where(F.expr(r.condition)).select(
            *keep, F.lit(r.rule_name).alias("rule_name"),
            F.col("agg_value").cast("double").alias("agg_value"),
            msg.alias("alert_message")))
    return _union(outs, events, keep)


def fire_trailing_in_force(events: DataFrame, book: RuleBook, rule_set: str, ts: str, tie: list[str],
                           keep: list[str], retention_s: int | None = None) -> DataFrame:
    """Each event judged by the trailing rules of the version in force at its
    time; its windows also hold events older than that version."""
    outs = []
    for v, start, until in book.intervals(rule_set):
        longest = max((r.window_seconds for r in v.rules if r.window_kind == "trailing"), default=0)
        seen = events.where(F.col(ts) > F.lit(start - timedelta(seconds=longest)))
        judged = F.col(ts) >= F.lit(start)
        if until is not None:
            seen = seen.where(F.col(ts) < F.lit(until))
        fired = fire_trailing(seen, v.rules, ts, tie, list(dict.fromkeys([*keep, ts])), retention_s)
        outs.append(fired.where(judged).select(*keep, F.lit(v.version).cast("bigint").alias("version"),
                                               "rule_name", "agg_value", "alert_message"))
    if not outs:
        return _union([], events, keep).select(*keep, F.lit(None).cast("bigint").alias("version"),
                                               "rule_name", "agg_value", "alert_message")
    return reduce(DataFrame.unionByName, outs)


def fire_sliding(facts: DataFrame, rules: list[Rule], ts: str) -> DataFrame:
    """Sliding-window rules: one row per window, group and firing rule, with the
    group's keys as a JSON object (those that are null left out)."""
    outs = []
    for r in rules:
        if r.window_kind != "sliding":
            continue
        kept = facts.where(F.expr(r.prefilter)) if r.prefilter else facts
        keys = list(r.group_keys)
        grouped = sliding_aggregate(kept, ts, keys, r.window_seconds, r.slide_seconds, r.aggregate)
        msg = F.expr(r.message).cast("string") if r.message else F.lit(None).cast("string")
        outs.append(grouped.where(F.expr(r.condition)).select(
            "window_start", "window_end", F.lit(r.rule_name).alias("rule_name"),
            (F.to_json(F.struct(*keys)) if keys else F.lit("{}")).alias("group_key"),
            F.col("agg_value").cast("string").alias("agg_value"),
            msg.alias("alert_message")))
    if not outs:
        raise ValueError("version has no sliding rules")
    return reduce(DataFrame.unionByName, outs)


def fire_sliding_in_force(facts_of: Callable[[RuleVersion], DataFrame], book: RuleBook, rule_set: str,
                          ts: str) -> DataFrame | None:
    """Each window judged by the version in force at its end, over all its facts.

    ``facts_of`` gives the facts that a version's rules see, older ones included.
    None when no version with sliding rules is ever in force.
    """
    outs = []
    for v, start, until in book.intervals(rule_set):
        rules = [r for r in v.rules if r.window_kind == "sliding"]
        if not rules:
            continue
        longest = max(r.window_seconds for r in rules)
        facts = facts_of(v).where(F.col(ts) >= F.lit(start - timedelta(seconds=longest)))
        judged = F.col("window_end") >= F.lit(start)
        if until is not None:
            facts = facts.where(F.col(ts) < F.lit(until))
            judged = judged & (F.col("window_end") < F.lit(until))
        outs.append(fire_sliding(facts, rules, ts).where(judged)
                    .withColumn("version", F.lit(v.version).cast("bigint")))
    return reduce(DataFrame.unionByName, outs) if outs else None


def _union(outs: list[DataFrame], events: DataFrame, keep: list[str]) -> DataFrame:
    if not outs:
        return events.select(*keep, F.lit(None).cast("string").alias("rule_name"),
                             F.lit(None).cast("double").alias("agg_value"),
                             F.lit(None).cast("string").alias("alert_message")
                             ).where(F.lit(False))
    return reduce(DataFrame.unionByName, outs)
