"""Parsing log dates printed by ``java.util.Date.toString``.

The format is ``EEE MMM dd HH:mm:ss zzz yyyy``, e.g.
``Thu Jan 10 13:55:45 CST 2019``.  Zone abbreviations are mapped to region
ids so the offset in force at that local time applies (CST lines after the
March daylight-saving switch are five hours behind UTC, not six).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday abbreviations, Monday first.
WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
# English month abbreviations, January first.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
          "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
# Zone abbreviations and the region they stand for.
ZONES = {
    "CST": "America/Chicago",
    "PST": "America/Los_Angeles",
    "JST": "Asia/Tokyo",
    "UTC": "UTC",
    "GMT": "UTC",
}

DATE_PATTERN = (
    "^(" + "|".join(WEEKDAYS) + ") (" + "|".join(MONTHS) + ") ([0-9]{2}) "
    "([0-9]{2}):([0-9]{2}):([0-9]{2}) (" + "|".join(ZONES) + ") ([0-9]{4})")


def parse_log_timestamp(col: Column, zones: dict[str, str] | None = None) -> Column:
    """The instant a line starts with, or null when it is not a real date.

    The weekday is not checked against the date.  ``zones`` overrides the
    abbreviation mapping (for example to read CST as China time).
    """
    zone_map = {**ZONES, **(zones or {})}

    def part(i: int) -> Column:
        return F.regexp_extract(col, DATE_PATTERN, i)

    matched = col.rlike(DATE_PATTERN)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), part(2)).cast("int")
    zone = F.element_at(F.create_map(*[x for k, v in zone_map.items()
                                       for x in (F.lit(k), F.lit(v))]), part(7))
    second = part(6).cast("int")
    ts = F.try_make_timestamp(
        part(8).cast("int"), month, part(3).cast("int"),
        part(4).cast("int"), part(5).cast("int"), second.cast("decimal(8,6)"), zone)
    return F.when(matched & (second < 60), ts)


def format_utc(ts: Column) -> Column:
    """An instant in UTC to the second (``2025-03-09 02:30:00``), whatever the session time zone.

    Counts from the epoch without a zone: local time would skip or repeat an
    hour where daylight saving changes.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (epoch + F.make_dt_interval(secs=F.unix_seconds(ts).cast("decimal(18,6)"))).cast("string")
