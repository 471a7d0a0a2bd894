"""Rule versions: loading, validation and choosing the version in force.

The rule table is configuration, small by nature (a few rows per version),
so its rows are collected once per load and each version is analysed on the
driver against an empty DataFrame of its declared fact schema.  Analysis
never runs a job; it resolves names and types exactly as a real batch would.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, LongType, StringType, StructField,
                               StructType, TimestampType)

from tripwire.rules.table import RULE_FIELDS, distinct_rules

# Largest rule table accepted on one load; a rule table is code, not data.
MAX_RULE_ROWS = 100_000


@dataclass(frozen=True)
class Rule:
    rule_set: str
    version: int
    rule_name: str
    condition: str
    message: str | None = None
    window_kind: str | None = None
    window_seconds: int | None = None
    slide_seconds: int | None = None
    group_keys: tuple[str, ...] = ()
    prefilter: str | None = None
    aggregate: str | None = None


@dataclass
class RuleVersion:
    rule_set: str
    version: int
    published_at: datetime | None
    fact_schema_ddl: str | None
    rules: list[Rule] = field(default_factory=list)
    fact_schema: StructType | None = None
    valid: bool = False
    error: str | None = None


def split_keys(text: str | None) -> tuple[str, ...]:
    if text is None:
        return ()
    return tuple(k.strip() for k in text.split(",") if k.strip())


def parse_schema(ddl: str) -> StructType:
    parsed = StructType.fromDDL(ddl)
    if not isinstance(parsed, StructType) or not parsed.fields:
        raise ValueError(f"not a column list: {ddl!r}")
    return parsed


def _type_of(df: DataFrame, expr: str) -> object:
    # Fact columns beside the expression make an aggregate in a per-row
    # expression fail analysis instead of becoming a global aggregate.
    return df.select("*", F.expr(expr).alias("__e__")).schema.fields[-1].dataType


def empty_facts(spark: SparkSession, schema: StructType) -> DataFrame:
    """An empty DataFrame of the fact schema, built on the JVM side."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name)
                                   for f in schema.fields])


def _check_rule(facts: DataFrame, names: set[str], r: Rule) -> list:
    """Structural checks of one rule; returns (label, expression, seen) entries
    whose expressions still need analysis."""
    seen = facts
    checks = []
    for k in r.group_keys:
        if k not in names:
            raise ValueError(f"{r.rule_name}: group key {k!r} is not a fact column")
    if r.window_kind is not None:
        if r.window_kind == "sliding":
            if not (r.window_seconds and r.window_seconds > 0
                    and r.slide_seconds and r.slide_seconds > 0):
                raise ValueError(f"{r.rule_name}: sliding needs positive window and slide")
        elif r.window_kind == "trailing":
            if not (r.window_seconds and r.window_seconds > 0):
                raise ValueError(f"{r.rule_name}: trailing needs a positive window")
        else:
            raise ValueError(f"{r.rule_name}: unknown window_kind {r.window_kind!r}")
        if r.aggregate is None:
            raise ValueError(f"{r.rule_name}: a window needs an aggregate")
        agg_type = facts.agg(F.expr(r.aggregate).alias("agg_value")).schema[0].dataType
        seen = facts.withColumn("agg_value", F.lit(None).cast(agg_type))
    elif r.aggregate is not None:
        facts.agg(F.expr(r.aggregate))
    if r.prefilter is not None:
        checks.append(("prefilter", r.prefilter, facts, True))
    checks.append(("condition", r.condition, seen, True))
    if r.message is not None:
        checks.append(("message", r.message, seen, False))
    return checks


def check_version(spark: SparkSession, v: RuleVersion) -> RuleVersion:
    """Analyse every expression of a version; sets ``valid`` and ``error``.

    Expressions that see the same columns are analysed together in one
    projection; only when that fails is each one analysed alone, to name it.
    """
    try:
        schema = parse_schema(v.fact_schema_ddl or "")
        v.fact_schema = schema
        facts = empty_facts(spark, schema)
        names = set(schema.fieldNames())
        groups: dict[int, tuple[DataFrame, list]] = {}
        for r in v.rules:
            for label, text, seen, boolean in _check_rule(facts, names, r):
                groups.setdefault(id(seen), (seen, []))[1].append((r, label, text, boolean))
        for seen, items in groups.values():
            try:
                cols = [F.expr(text).alias(f"e{i}") for i, (_, _, text, _) in enumerate(items)]
                types = [f.dataType for f in seen.select("*", *cols).schema.fields[-len(cols):]]
            except Exception:
                types = [_type_of(seen, text) for _, _, text, _ in items]
            for (r, label, _, boolean), t in zip(items, types):
                if boolean and t != BooleanType():
                    raise ValueError(f"{r.rule_name}: {label} is not boolean")
        v.valid, v.error = True, None
    except Exception as exc:  # analysis and parse errors of any kind
        v.valid, v.error = False, f"{type(exc).__name__}: {str(exc).splitlines()[0][:300]}"
    return v


class RuleBook:
    """All versions of a rule table, validated, with lookups by time."""

    def __init__(self, versions: list[RuleVersion]):
        self.versions = sorted(versions, key=lambda v: (v.rule_set, v.version))

    @classmethod
    def load(cls, spark: SparkSession, rules: DataFrame) -> "RuleBook":
        rows = distinct_rules(rules).select(
            "rule_set", "version", "published_at", "fact_schema", *RULE_FIELDS
        ).limit(MAX_RULE_ROWS + 1).collect()
        if len(rows) > MAX_RULE_ROWS:
            raise ValueError(f"rule table exceeds {MAX_RULE_ROWS} rules")
        by_version: dict[tuple[str, int], RuleVersion] = {}
        for row in rows:
            key = (row.rule_set, row.version)
            v = by_version.get(key)
            if v is None:
                v = by_version[key] = RuleVersion(row.rule_set, row.version, row.published_at,
                                                  row.fact_schema)
            elif row.published_at is not None and (
                    v.published_at is None or row.published_at < v.published_at):
                v.published_at = row.published_at
            if v.fact_schema_ddl is None:
                v.fact_schema_ddl = row.fact_schema
            v.rules.append(Rule(
                row.rule_set, row.version, row.rule_name, row.condition, row.message,
                row.window_kind, row.window_seconds, row.slide_seconds,
                split_keys(row.group_keys), row.prefilter, row.aggregate))
        for v in by_version.values():
            v.rules.sort(key=lambda r: r.rule_name)
            check_version(spark, v)
        return cls(list(by_version.values()))

    def of(self, rule_set: str) -> list[RuleVersion]:
        return [v for v in self.versions if v.rule_set == rule_set]

    def active(self, rule_set: str, at: datetime | None = None) -> RuleVersion | None:
        """Highest valid version, optionally among those published by ``at``."""
        best = None
        for v in self.of(rule_set):
            if not v.valid:
                continue
            if at is not None and (v.published_at is None or v.published_at > at):
                continue
            if best is None or v.version > best.version:
                best = v
        return best

    def intervals(self, rule_set: str) -> list[tuple[RuleVersion, datetime, datetime | None]]:
        """(version, active_from, active_until) for versions that ever run."""
        valid = [v for v in self.of(rule_set) if v.valid and v.published_at is not None]
        out = []
        for v in valid:
            later = [h.published_at for h in valid if h.version > v.version]
            nxt = min(later) if later else None
            if nxt is None or nxt > v.published_at:
                out.append((v, v.published_at, nxt))
        return out

    def changed_since(self, earlier: "RuleBook", rule_set: str) -> datetime | None:
        """The time from which on this book has other rules in force than an ``earlier`` one."""
        def times(book: RuleBook) -> set[tuple]:
            return {(start, until, v.version, v.fact_schema_ddl, tuple(v.rules))
                    for v, start, until in book.intervals(rule_set)}

        return min((t[0] for t in times(self) ^ times(earlier)), default=None)

    def latest_with(self, rule_set: str, rule_name: str) -> Rule | None:
        """A rule as the highest valid version that holds it has it, whether that version runs or not."""
        for v in sorted(self.of(rule_set), key=lambda v: -v.version):
            for r in v.rules if v.valid else ():
                if r.rule_name == rule_name:
                    return r
        return None

    def validity_frame(self, spark: SparkSession) -> DataFrame:
        """rule_set, version, published_at, valid, error, active_version."""
        schema = StructType([
            StructField("rule_set", StringType()), StructField("version", LongType()),
            StructField("published_at", TimestampType()), StructField("valid", BooleanType()),
            StructField("error", StringType())])
        df = spark.createDataFrame(
            [(v.rule_set, v.version, v.published_at, v.valid, v.error) for v in self.versions],
            schema)
        spec = Window.partitionBy("rule_set")
        return df.withColumn(
            "active_version",
            F.max(F.when(F.col("valid"), F.col("version"))).over(spec))
