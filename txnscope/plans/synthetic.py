"""Seeded synthetic card transactions, generated as one Spark projection over ``spark.range``.

Distributions follow the transaction feed's documented domains: card
holders 1000..99999, merchants 1..200 with the merchant's own directory name,
ten categories, lognormal(3.5, 1.5) amounts rounded to cents and clipped to
0.01..50000, five currencies, eight countries, 2% fraud labels, and one
event every 3 seconds from the start time, with the stored hour and weekday
taken from that time. Rows are independent of partitioning (see
:mod:`txnscope.functions.random`), so generation needs no shuffle and scales
with the number of tasks.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.functions import random as R
from txnscope.functions.time import utc_hour, utc_text, utc_weekday
from txnscope.operators.group_stats import bounded_for_broadcast
from txnscope.plans.reports import CATEGORIES, COUNTRIES, CURRENCIES
from txnscope.sources.schemas import CARD_TXN_COLUMNS
from txnscope.sources.tables import read_card_txns, read_merchants, table_path

AMOUNT_LOG_MEAN = 3.5
AMOUNT_LOG_SIGMA = 1.5
FRAUD_SHARE = 0.02
USER_RANGE = (1000, 99999)
MERCHANT_RANGE = (1, 200)
STEP_SECONDS = 3
DEFAULT_START = datetime.datetime(2023, 1, 1, tzinfo=datetime.timezone.utc)


def transaction_columns(row_id, seed: int, event_seconds) -> dict:
    """The generated columns for row ids and event times given as columns (merchant name excluded)."""
    amount = F.round(R.lognormal(seed, "amount", row_id, AMOUNT_LOG_MEAN, AMOUNT_LOG_SIGMA), 2)
    event_ts = F.timestamp_seconds(event_seconds)
    return {
        "transaction_id": F.concat(F.lit("TXN"), (F.lit(1_000_000_000) + row_id).cast("string")),
        "user_id": R.integer_between(seed, "user", row_id, *USER_RANGE),
        "merchant_id": R.integer_between(seed, "merchant", row_id, *MERCHANT_RANGE),
        "category": R.choice(seed, "category", row_id, CATEGORIES),
        "amount": F.least(F.greatest(amount, F.lit(0.01)), F.lit(50000.0)),
        "currency": R.choice(seed, "currency", row_id, CURRENCIES),
        "country": R.choice(seed, "country", row_id, COUNTRIES),
        "is_fraud": R.bernoulli(seed, "fraud", row_id, FRAUD_SHARE),
        "hour_of_day": utc_hour(event_ts),
        "day_of_week": utc_weekday(event_ts),
        "timestamp": utc_text(event_seconds),
    }


def synthetic_transactions(
    spark: SparkSession,
    rows: int,
    merchant_names: DataFrame,
    seed: int = 42,
    start: datetime.datetime = DEFAULT_START,
    num_partitions: int | None = None,
) -> DataFrame:
    """``rows`` transactions; ``merchant_names`` maps merchant_id to merchant_name (a bounded directory)."""
    ids = spark.range(0, rows, 1, num_partitions)
    start_seconds = int(start.timestamp())
    generated = ids.select(
        *[
            expr.alias(name)
            for name, expr in transaction_columns(F.col("id"), seed, F.lit(start_seconds) + F.col("id") * STEP_SECONDS).items()
        ]
    )
    names, small = bounded_for_broadcast(
        merchant_names.select(F.col("merchant_id").alias("_mid"), F.col("merchant_name"))
    )
    if small:
        names = F.broadcast(names)
    joined = generated.join(names, generated["merchant_id"] == names["_mid"], "left")
    return joined.select(*CARD_TXN_COLUMNS)


def synthetic_transactions_query(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """As many synthetic rows as the given transaction table holds, named from the given directory."""
    rows = read_card_txns(spark, table_path(tables_dir, "card_txns")).count()
    merchants = read_merchants(spark, table_path(tables_dir, "merchants"))
    return synthetic_transactions(spark, rows, merchants, seed)
