"""Parsing text and JSON records into typed rows, with rejects kept apart.

Every parser returns ``Parsed(rows, rejects)``.  ``rejects`` carries the
input columns plus ``reason``; with ``strict=True`` the first reject raises
instead (one small action).  Malformed input never fails a job by default.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripwire.functions import json as J
from tripwire.functions.tokens import first_token, rest_tokens, split_tokens


class Parsed(NamedTuple):
    rows: DataFrame
    rejects: DataFrame


class MalformedRecord(ValueError):
    """Raised in strict mode for the first record that does not parse."""


def _finish(tagged: DataFrame, good: Column, reason: Column, out: list,
            keep: list[str], strict: bool) -> Parsed:
    rows = tagged.where(good).select(*keep, *out)
    rejects = tagged.where(~good).select(*keep, F.col("_text").alias("raw"),
                                         reason.alias("reason"))
    if strict:
        bad = rejects.first()
        if bad is not None:
            raise MalformedRecord(f"malformed record: {bad.asDict()}")
    return Parsed(rows, rejects)


def parse_key_value(df: DataFrame, text: str = "text", keep: list[str] | None = None,
                    strict: bool = False) -> Parsed:
    """``<key> <value> ...``: first token is the key, second the value.

    The value is empty when two spaces follow the key; later tokens are
    ignored.  Null text and lines of fewer than two tokens are rejected.
    """
    keep = keep or []
    t = df.select(*keep, F.col(text).alias("_text"), split_tokens(text).alias("_tok"))
    good = F.col("_text").isNotNull() & (F.size("_tok") >= 2)
    reason = F.when(F.col("_text").isNull(), "null_value").otherwise("too_few_tokens")
    out = [first_token(F.col("_tok")).alias("key"), F.get(F.col("_tok"), 1).alias("value")]
    return _finish(t, good, reason, out, keep, strict)


def parse_key_list(df: DataFrame, text: str = "text", keep: list[str] | None = None,
                   key_name: str = "account", list_name: str = "ips",
                   strict: bool = False) -> Parsed:
    """``<account> <ip> [<ip> ...]``: the first token and the list after it.

    Empty tokens and repeats stay in the list, which may be empty.  Null text
    and all-space lines (no token at all) are rejected.
    """
    keep = keep or []
    t = df.select(*keep, F.col(text).alias("_text"), split_tokens(text).alias("_tok"))
    good = F.col("_text").isNotNull() & (F.size("_tok") >= 1)
    reason = F.when(F.col("_text").isNull(), "null_value").otherwise("no_account")
    out = [first_token(F.col("_tok")).alias(key_name), rest_tokens(F.col("_tok")).alias(list_name)]
    return _finish(t, good, reason, out, keep, strict)


def parse_name_count(df: DataFrame, text: str = "value", keep: list[str] | None = None,
                     strict: bool = False) -> Parsed:
    """Typed ``(name, count)`` from lines of exactly two tokens.

    The second token must be an optionally signed run of ASCII digits within
    the INT range.
    """
    keep = keep or []
    t = df.select(*keep, F.col(text).alias("_text"), split_tokens(text).alias("_tok"))
    second = F.get(F.col("_tok"), 1)
    count = F.when(second.rlike(r"^[+-]?[0-9]+$"), second.try_cast("int"))
    t = t.withColumn("_count", count)
    two = F.size("_tok") == 2
    good = F.col("_text").isNotNull() & two & F.col("_count").isNotNull()
    reason = (F.when(F.col("_text").isNull(), "null_value")
              .when(~two, "token_count")
              .otherwise("not_an_int"))
    out = [first_token(F.col("_tok")).alias("name"), F.col("_count").alias("count")]
    return _finish(t, good, reason, out, keep, strict)


def parse_json_object(df: DataFrame, text: str = "text", keep: list[str] | None = None,
                      strict: bool = False, as_written: bool = True) -> Parsed:
    """A JSON object as ``fields: map<string,string>`` of its top-level keys.

    Without ``as_written``, numbers may come in another form (``1.50`` as ``1.5``),
    which is cheaper and enough where they are cast anyway.
    """
    keep = keep or []
    source = J.mark_numbers(text) if as_written else F.col(text)
    rows = df.select(*keep, F.explode(J.json_objects(source)).alias("fields"))
    if as_written:
        rows = rows.withColumn("fields", J.unmarked("fields"))
    t = df.select(*keep, F.col(text).alias("_text"), J.json_fields(text).alias("_fields"))
    rejects = t.where(F.col("_fields").isNull()).select(
        *keep, F.col("_text").alias("raw"), J.json_reject_reason(F.col("_text"), F.col("_fields")).alias("reason"))
    if strict:
        bad = rejects.first()
        if bad is not None:
            raise MalformedRecord(f"malformed record: {bad.asDict()}")
    return Parsed(rows, rejects)


def filter_has_keys(objects: DataFrame, names: list[str], fields: str = "fields") -> DataFrame:
    """Objects whose keys include every name (a JSON null value counts)."""
    return objects.where(J.has_keys(fields, names))


def select_fields(objects: DataFrame, names: list[str], keep: list[str],
                  fields: str = "fields") -> DataFrame:
    return objects.select(*keep, *[J.field(fields, n).alias(n) for n in names])


def json_to_transaction(messages: DataFrame, text: str = "text",
                        time: str = "timestamp", keep: list[str] | None = None,
                        strict: bool = False) -> Parsed:
    """Payment JSON ``{"id": .., "amount": ..}`` as transaction events.

    ``customer_id``: a JSON integer or a string holding one, within 64 bits.
    ``total_amount``: a JSON number or a string holding a decimal number.
    Anything else gives null.  ``ts`` is the record's time, else the arrival
    (processing) time.  Non-objects are rejects.
    """
    keep = keep or []
    parsed = parse_json_object(messages.withColumn("_time", F.col(time)), text,
                               keep + ["_time"], strict, as_written=False)
    m = F.col("fields")
    rows = parsed.rows.select(
        *keep,
        F.coalesce(F.col("_time"), F.current_timestamp()).alias("ts"),
        J.integer_from_text(J.field(m, "id")).alias("customer_id"),
        J.double_from_text(J.field(m, "amount")).alias("total_amount"))
    return Parsed(rows, parsed.rejects.drop("_time"))


def declared_fact(objects: DataFrame, schema: StructType, keep: list[str],
                  fields: str = "fields") -> Parsed:
    """Typed facts whose fields and types come from a declared schema.

    Every declared name must be a top-level key (exact case); each value is
    cast to its type, null when it cannot be cast.  Objects lacking a key are
    rejects with reason ``missing_key``.
    """
    names = [f.name for f in schema.fields]
    good = J.has_keys(fields, names)
    cols = []
    for f in schema.fields:
        raw = J.field(fields, f.name)
        cols.append((raw if f.dataType.typeName() == "string"
                     else raw.try_cast(f.dataType)).alias(f.name))
    rows = objects.where(good).select(*keep, *cols)
    rejects = objects.where(~good).select(*keep, F.lit("missing_key").alias("reason"))
    return Parsed(rows, rejects)
