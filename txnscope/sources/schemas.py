"""Declared schemas of the inputs and of the records the jobs produce."""

from __future__ import annotations

from pyspark.sql import types as T

# Card transaction record, in the column order of the source feed.
CARD_TXN_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("merchant_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("is_fraud", T.LongType()),
        T.StructField("hour_of_day", T.LongType()),
        T.StructField("day_of_week", T.LongType()),
        T.StructField("timestamp", T.StringType()),
    ]
)
CARD_TXN_COLUMNS = [f.name for f in CARD_TXN_SCHEMA.fields]

MERCHANT_SCHEMA = T.StructType(
    [
        T.StructField("merchant_id", T.LongType()),
        T.StructField("merchant_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("onboarded_at", T.TimestampType()),
    ]
)

# One delivery of a transaction event: position, arrival file and time, raw JSON text.
EVENT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_offset", T.LongType()),
        T.StructField("ingest_file", T.StringType()),
        T.StructField("arrival_time", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

# Keys of an event payload and the JSON kind each must hold.
PAYLOAD_STRING_KEYS = ["transaction_id", "merchant_name", "category", "currency", "country", "timestamp"]
PAYLOAD_INTEGER_KEYS = ["user_id", "merchant_id", "is_fraud", "hour_of_day", "day_of_week"]
PAYLOAD_NUMBER_KEYS = ["amount"]

# Conformed transaction: the stored columns with the timestamp parsed.
CONFORMED_TXN_SCHEMA = T.StructType(
    [f if f.name != "timestamp" else T.StructField("timestamp", T.TimestampType()) for f in CARD_TXN_SCHEMA.fields]
)

# Valid event row produced by validation.
VALID_EVENT_COLUMNS = [
    "log_offset",
    "ingest_file",
    "arrival_time",
    "event_time",
    "transaction_id",
    "user_id",
    "merchant_id",
    "merchant_name",
    "category",
    "amount",
    "currency",
    "country",
    "is_fraud",
    "hour_of_day",
    "day_of_week",
]

REJECT_REASONS = ["corrupt", "bad_timestamp", "missing_category", "missing_amount"]
