"""Validation of raw event payloads.

A payload must be one JSON object. Each known key, when present and not
null, must hold the JSON kind of the declared field: text for the text
fields, an integer for ids, flags, hour and weekday, a number for the amount.
A line that breaks either rule is ``corrupt``. Otherwise the first failing
check names the reason: ``bad_timestamp`` (timestamp missing, null or not in
an accepted form), ``missing_category``, ``missing_amount``. Everything else
is valid. Nothing is dropped: valid and rejected rows together are the input.

Parsing uses Spark's VARIANT type (``try_parse_json``), which keeps the JSON
kind of every value, so a number sent where text is declared is caught as
well as text sent where a number is declared. All of it runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscope.functions.time import parse_utc_timestamp
from txnscope.sources.schemas import (
    PAYLOAD_INTEGER_KEYS,
    PAYLOAD_NUMBER_KEYS,
    PAYLOAD_STRING_KEYS,
    VALID_EVENT_COLUMNS,
)

_END = "~end"
_KINDS = (
    dict.fromkeys(PAYLOAD_STRING_KEYS, r"(STRING|VOID)")
    | dict.fromkeys(PAYLOAD_INTEGER_KEYS, r"(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\)|VOID)")
    | dict.fromkeys(PAYLOAD_NUMBER_KEYS, r"(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\)|VOID)")
)
_TYPES = dict.fromkeys(PAYLOAD_STRING_KEYS, "string") | dict.fromkeys(PAYLOAD_INTEGER_KEYS, "bigint") | dict.fromkeys(PAYLOAD_NUMBER_KEYS, "double")


def _known_fields(variant: Column, types: dict[str, str]) -> Column:
    """The known keys of an object as a struct, read in one pass; null for anything but an object."""
    return F.try_variant_get(variant, "$", f"struct<{', '.join(f'{key}: {kind}' for key, kind in types.items())}>")


def _kinds_ok(variant: Column) -> Column:
    """True when every known key is absent, JSON null, or holds an allowed kind (Spark's name for it, VOID for null)."""
    known = F.to_variant_object(_known_fields(variant, dict.fromkeys(_KINDS, "variant")))
    allowed = ", ".join(f"{key}: {_KINDS[key]}" for key in sorted(_KINDS))
    return F.coalesce(F.schema_of_variant(known).rlike(f"^OBJECT<{allowed}>$"), F.lit(False))


def _pinned(df: DataFrame, columns: list[Column]) -> DataFrame:
    """Add columns computed once per row.

    They come out of a one-element generator, whose outputs the optimizer
    treats as plain attributes: later filters and projections refer to the
    values instead of copying (and re-evaluating) the expressions that made them.
    """
    return df.select("*", F.inline(F.array(F.struct(*columns))))


def classify_events(log: DataFrame) -> DataFrame:
    """Every event log row with ``reason`` (null when valid) and the typed payload fields.

    Output columns: the log's own columns, ``event_time`` (parsed timestamp),
    the eleven other payload fields typed as declared, and ``reason``.
    """
    text = F.col("payload")
    # Put in a list before an end mark, a payload is one value exactly if the mark comes second.
    listed = _pinned(log, [F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]'))).alias("_list")])
    second = F.try_variant_get("_list", "$[1]", "string")
    parsed = _pinned(listed, [F.when(second == _END, F.try_variant_get("_list", "$[0]", "variant")).alias("_v")]).drop("_list")
    read = _pinned(parsed, [_kinds_ok(F.col("_v")).alias("_kinds_ok"), _known_fields(F.col("_v"), _TYPES).alias("_event")])
    fields = [F.col(f"_event.{k}").alias(k) for k in _TYPES if k != "timestamp"]
    typed = _pinned(read, [*fields, parse_utc_timestamp("_event.timestamp").alias("event_time")])

    reason = (
        F.when(~F.col("_kinds_ok"), "corrupt")
        .when(F.col("event_time").isNull(), "bad_timestamp")
        .when(F.col("category").isNull(), "missing_category")
        .when(F.col("amount").isNull(), "missing_amount")
    )
    return typed.withColumn("reason", reason).drop("_kinds_ok", "_v", "_event")


def valid_events(classified: DataFrame) -> DataFrame:
    """Valid rows of :func:`classify_events`, typed, in the declared column order."""
    return classified.filter(F.col("reason").isNull()).select(*VALID_EVENT_COLUMNS)


def rejected_events(classified: DataFrame) -> DataFrame:
    """Rejected rows of :func:`classify_events` with their stored payload and reason."""
    return classified.filter(F.col("reason").isNotNull()).select(
        "log_offset", "ingest_file", "arrival_time", "payload", "reason"
    )
