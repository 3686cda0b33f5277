"""Timestamp parsing and calendar fields that do not depend on the session time zone.

Transaction and event times arrive as text in one of two forms,
``YYYY-MM-DD HH:MM:SS`` or ``YYYY-MM-DDTHH:MM:SS``, optionally followed by a
1-6 digit fraction, and always mean UTC. Parsing appends an explicit ``+0000``
offset so the result is the same instant whatever ``spark.sql.session.timeZone``
says, and calendar fields are computed from epoch microseconds for the same
reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted timestamp text: date, a space or 'T', time, optional 1-6 digit fraction.
TIMESTAMP_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_timestamp(text) -> Column:
    """Timestamp text in either accepted form, as a UTC instant; null when not parseable."""
    text = _col(text)
    spaced = F.concat(F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 16))
    return F.when(
        text.rlike(TIMESTAMP_TEXT_PATTERN),
        F.try_to_timestamp(F.concat(spaced, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS] Z")),
    )


def utc_hour(ts) -> Column:
    """Hour of day 0..23 of a timestamp, in UTC, as bigint."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_HOUR), F.lit(24)).cast("bigint")


def utc_epoch_day(ts) -> Column:
    return F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int")


def utc_weekday(ts) -> Column:
    """Weekday of a timestamp in UTC, Monday = 0 .. Sunday = 6, as bigint (1970-01-01 was a Thursday)."""
    return F.pmod(utc_epoch_day(ts) + F.lit(3), F.lit(7)).cast("bigint")


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(utc_epoch_day(ts))


def latency_ms(arrival, event) -> Column:
    """Arrival minus event time in milliseconds, microsecond precision; negative values kept."""
    return (F.unix_micros(_col(arrival)) - F.unix_micros(_col(event))) / F.lit(1000.0)


def utc_text(epoch_seconds) -> Column:
    """Epoch seconds as ``YYYY-MM-DD HH:MM:SS`` text in UTC, whatever the session time zone."""
    secs = _col(epoch_seconds).cast("bigint")
    day = F.floor(secs / 86400).cast("int")
    in_day = F.pmod(secs, F.lit(86400))

    def two(x):
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        F.date_format(F.date_from_unix_date(day), "yyyy-MM-dd"),
        F.lit(" "),
        two(F.floor(in_day / 3600)),
        F.lit(":"),
        two(F.floor(F.pmod(in_day, F.lit(3600)) / 60)),
        F.lit(":"),
        two(F.pmod(in_day, F.lit(60))),
    )
