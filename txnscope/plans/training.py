"""Fraud features for training a model: each row knows only what happened before it.

The feature table of :mod:`txnscope.plans.features` describes card holders and
merchants over the whole table, so a row's statistics contain its own label and
later traffic. A model trained on that does well in tests and badly in use. Here
the statistics of a row cover strictly earlier transactions only.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.functions.money import as_cents, mean_of, to_double
from txnscope.operators.earlier import with_earlier
from txnscope.plans.features import FEATURE_COLUMNS, with_scores, write_feature_table
from txnscope.session import fresh_dir
from txnscope.sources.tables import read_conformed_txns, table_path

LOG = logging.getLogger(__name__)


def add_point_in_time_features(txns: DataFrame, shares: int | None = None) -> DataFrame:
    """Append the 14 fraud features, with statistics of card holder and merchant over earlier rows only.

    Other rows of the same instant, re-sent copies among them, don't count;
    earlier copies count each time. Without earlier rows the counts are 0 and
    the other statistics null. See :func:`with_earlier` for ``shares``.
    """
    amount, has_amount = as_cents("amount"), F.col("amount").isNotNull().cast("long")
    named = F.col("transaction_id").isNotNull().cast("long")
    users = {"_user_total": amount, "_user_amounts": has_amount, "user_txn_count": named}
    merchants = {
        "_merchant_total": amount,
        "_merchant_amounts": has_amount,
        "merchant_txn_count": named,
        "_frauds": F.col("is_fraud"),
        "_labels": F.col("is_fraud").isNotNull().cast("long"),
    }
    rows = with_earlier(txns, "user_id", "timestamp", users, {"user_max_spend": F.col("amount")}, shares)
    rows = with_earlier(rows, "merchant_id", "timestamp", merchants, {}, shares)
    rows = rows.withColumns(
        {
            "user_total_spend": F.when(F.col("_user_amounts") > 0, to_double("_user_total")),
            "user_avg_spend": mean_of("_user_total", "_user_amounts"),
            "merchant_avg_amount": mean_of("_merchant_total", "_merchant_amounts"),
            "merchant_fraud_rate": F.try_divide(F.col("_frauds").cast("double"), F.col("_labels").cast("double")),
        }
    )
    return with_scores(rows)


def run_point_in_time_job(spark: SparkSession, input_path: str, output_dir: str) -> int:
    """Batch job: read card transactions, append the features known at each one's time, write them; returns the input row count."""
    rows = write_feature_table(add_point_in_time_features(read_conformed_txns(spark, input_path)), output_dir)
    LOG.info("point-in-time feature job: %d input rows, features written to %s", rows, output_dir)
    return rows


def point_in_time_feature_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the job into a fresh folder and return the written table."""
    out = fresh_dir(spark, "point_in_time_features")
    run_point_in_time_job(spark, table_path(tables_dir, "card_txns"), out)
    return spark.read.parquet(out).select(*FEATURE_COLUMNS)


#: The job's result, each row compared with every earlier instant of its card holder and merchant.
POINT_IN_TIME_FEATURES_SQL = """
WITH t AS (SELECT * REPLACE (TRY_CAST("timestamp" AS TIMESTAMP) AS "timestamp") FROM card_txns),
s AS (
  SELECT t.*,
    CAST(SUM(CAST(amount AS DECIMAL(18,2))) OVER u AS DOUBLE) AS user_total_spend,
    COUNT(amount) OVER u AS un, COUNT(transaction_id) OVER u AS user_txn_count, MAX(amount) OVER u AS user_max_spend,
    CAST(SUM(CAST(amount AS DECIMAL(18,2))) OVER m AS DOUBLE) AS mt, COUNT(amount) OVER m AS mn,
    COUNT(transaction_id) OVER m AS merchant_txn_count, AVG(CAST(is_fraud AS DOUBLE)) OVER m AS merchant_fraud_rate
  FROM t
  WINDOW u AS (PARTITION BY user_id ORDER BY "timestamp" RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
         m AS (PARTITION BY merchant_id ORDER BY "timestamp" RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)),
f AS (
  SELECT *, user_total_spend / NULLIF(un, 0) AS user_avg_spend, mt / NULLIF(mn, 0) AS merchant_avg_amount,
    CASE WHEN day_of_week >= 5 THEN 1 ELSE 0 END AS is_weekend,
    CASE WHEN hour_of_day >= 22 OR hour_of_day <= 6 THEN 1 ELSE 0 END AS is_night
  FROM s),
g AS (
  SELECT *, amount / NULLIF(user_avg_spend + CAST(0.001 AS DOUBLE), 0) AS spend_vs_avg,
    CAST(0.4 * is_night + 0.2 * is_weekend AS DOUBLE) AS time_risk_score
  FROM f)
SELECT transaction_id, user_id, merchant_id, merchant_name, category, amount, currency, country, is_fraud,
  hour_of_day, day_of_week, "timestamp", CASE WHEN amount > -1 THEN ln(1 + amount) END AS amount_log,
  CASE WHEN amount < 10 THEN 'micro' WHEN amount < 100 THEN 'small' WHEN amount < 1000 THEN 'medium' ELSE 'large' END AS amount_bin,
  user_total_spend, user_avg_spend, user_txn_count, user_max_spend, spend_vs_avg,
  merchant_txn_count, merchant_avg_amount, merchant_fraud_rate,
  CAST(is_weekend AS INTEGER) AS is_weekend, CAST(is_night AS INTEGER) AS is_night, time_risk_score,
  CAST(0.3 AS DOUBLE) * spend_vs_avg + CAST(0.4 AS DOUBLE) * merchant_fraud_rate + CAST(0.3 AS DOUBLE) * time_risk_score AS fraud_risk_score
FROM g
"""
