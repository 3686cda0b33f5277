"""The fraud feature table and its parts.

Fourteen features are appended to every transaction row; no row is dropped or
filtered, re-sent copies included. Group features (per card holder, per
merchant) are over the whole table and include the row itself, so
``merchant_fraud_rate`` contains the row's own label: do not use it as a
training feature without removing that leak.

Plan shape at scale: column-pruned passes compute merchant statistics
(materialised and size-checked, then broadcast) and card-holder statistics
(checkpointed); the main pass reads the table once, salts the rows of hot
card holders, shuffles all rows once on (``user_id``, salt) and writes. There
is no whole-row window and no second whole-row shuffle.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.functions import features as ff
from txnscope.functions.time import utc_date
from txnscope.operators.group_stats import (
    ROWS_COL,
    attach,
    attach_splitting_hot_keys,
    bounded_for_broadcast,
    merchant_stats,
    user_stats,
)
from txnscope.session import fresh_dir
from txnscope.sources.schemas import CARD_TXN_COLUMNS
from txnscope.sources.tables import read_card_txns, read_conformed_txns, table_path

LOG = logging.getLogger(__name__)

FEATURE_COLUMNS = CARD_TXN_COLUMNS + [
    "amount_log",
    "amount_bin",
    "user_total_spend",
    "user_avg_spend",
    "user_txn_count",
    "user_max_spend",
    "spend_vs_avg",
    "merchant_txn_count",
    "merchant_avg_amount",
    "merchant_fraud_rate",
    "is_weekend",
    "is_night",
    "time_risk_score",
    "fraud_risk_score",
]


def with_merchant_stats(rows: DataFrame, txns: DataFrame) -> DataFrame:
    stats, small = bounded_for_broadcast(merchant_stats(txns))
    return attach(rows, stats, "merchant_id", broadcast=small)


def add_fraud_features(txns: DataFrame) -> DataFrame:
    """Append the 14 features to conformed transactions; returns the 26 columns in order."""
    rows = attach_splitting_hot_keys(txns, user_stats(txns), "user_id")
    return with_scores(with_merchant_stats(rows, txns))


def with_scores(rows: DataFrame) -> DataFrame:
    """Complete rows that have their group statistics with the features of single rows; returns the 26 columns in order."""
    rows = rows.withColumns(
        {
            "amount_log": ff.amount_log("amount"),
            "amount_bin": ff.amount_bin("amount"),
            "spend_vs_avg": ff.spend_vs_avg("amount", "user_avg_spend"),
            "is_weekend": ff.is_weekend("day_of_week"),
            "is_night": ff.is_night("hour_of_day"),
        }
    )
    rows = rows.withColumn("time_risk_score", ff.time_risk_score("is_night", "is_weekend"))
    rows = rows.withColumn(
        "fraud_risk_score", ff.fraud_risk_score("spend_vs_avg", "merchant_fraud_rate", "time_risk_score")
    )
    return rows.select(*FEATURE_COLUMNS)


def scored_transactions(txns: DataFrame) -> DataFrame:
    """Rows with only what a ranking of fraud risk needs: ids, amount, label, time flags and score."""
    rows = txns.select(
        "transaction_id", "user_id", "merchant_id", "amount", "is_fraud", "hour_of_day", "day_of_week", "timestamp"
    )
    stats = user_stats(txns).select("user_id", "user_avg_spend", ROWS_COL)
    rows = attach_splitting_hot_keys(rows, stats, "user_id")
    mstats, small = bounded_for_broadcast(merchant_stats(txns).select("merchant_id", "merchant_fraud_rate"))
    rows = attach(rows, mstats, "merchant_id", broadcast=small)
    time_risk = ff.time_risk_score(ff.is_night("hour_of_day"), ff.is_weekend("day_of_week"))
    return rows.withColumn(
        "fraud_risk_score",
        ff.fraud_risk_score(ff.spend_vs_avg("amount", "user_avg_spend"), "merchant_fraud_rate", time_risk),
    )


def write_feature_table(features: DataFrame, output_dir: str, partition_by: list[str] | None = None) -> int:
    """Write features as Snappy Parquet, replacing ``output_dir``; returns the number of rows written.

    The count comes from the written files, where Parquet keeps row counts in
    its footers, so the input is not computed a second time. With
    ``partition_by`` every folder holds one value of those columns; rows are
    first brought together by them, in pieces of even size, so that the number
    of files doesn't grow with the number of tasks.
    """
    if partition_by:
        features = features.hint("rebalance", *partition_by)
    writer = features.write.mode("overwrite").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(output_dir)
    return features.sparkSession.read.parquet(output_dir).count()


def run_feature_job(spark: SparkSession, input_path: str, output_dir: str, partitions: int | None = None) -> int:
    """Batch job: read card transactions, append the features, write them; returns the input row count.

    ``partitions`` spreads the input round-robin over that many tasks first
    (one extra shuffle; useful only when the input has too few files to keep
    the cluster busy). By default the scan's own splits are used.
    """
    txns = read_conformed_txns(spark, input_path)
    if partitions:
        txns = txns.repartition(partitions)
    rows = write_feature_table(add_fraud_features(txns), output_dir)
    LOG.info("feature job: %d input rows, features written to %s", rows, output_dir)
    return rows


# ---------------------------------------------------------------------------
# Queries over a folder of tables


def fraud_feature_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the feature job into a fresh folder and return the written table."""
    out = fresh_dir(spark, "feature_table")
    run_feature_job(spark, table_path(tables_dir, "card_txns"), out)
    return spark.read.parquet(out).select(*FEATURE_COLUMNS)


def conformed_transactions_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_conformed_txns(spark, table_path(tables_dir, "card_txns"))


def row_count_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_card_txns(spark, table_path(tables_dir, "card_txns")).agg(F.count(F.lit(1)).alias("row_count"))


def amount_features_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    txns = read_card_txns(spark, table_path(tables_dir, "card_txns"))
    return txns.select(
        "transaction_id", "amount", ff.amount_log("amount").alias("amount_log"), ff.amount_bin("amount").alias("amount_bin")
    )


def user_features_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    txns = read_card_txns(spark, table_path(tables_dir, "card_txns"))
    rows = attach_splitting_hot_keys(txns.select("transaction_id", "user_id", "amount"), user_stats(txns), "user_id")
    return rows.select(
        "transaction_id",
        "user_id",
        "amount",
        "user_total_spend",
        "user_avg_spend",
        "user_txn_count",
        "user_max_spend",
        ff.spend_vs_avg("amount", "user_avg_spend").alias("spend_vs_avg"),
    )


def merchant_features_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    txns = read_card_txns(spark, table_path(tables_dir, "card_txns"))
    rows = with_merchant_stats(txns.select("transaction_id", "merchant_id"), txns)
    return rows.select("transaction_id", "merchant_id", "merchant_txn_count", "merchant_avg_amount", "merchant_fraud_rate")


def time_features_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    txns = read_card_txns(spark, table_path(tables_dir, "card_txns"))
    rows = txns.select(
        "transaction_id",
        "hour_of_day",
        "day_of_week",
        ff.is_weekend("day_of_week").alias("is_weekend"),
        ff.is_night("hour_of_day").alias("is_night"),
    )
    return rows.withColumn("time_risk_score", ff.time_risk_score("is_night", "is_weekend"))


def fraud_risk_score_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    txns = read_card_txns(spark, table_path(tables_dir, "card_txns"))
    return scored_transactions(txns).select("transaction_id", "user_id", "merchant_id", "fraud_risk_score")


def features_by_date_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature table written in one folder per UTC event date, read back."""
    out = fresh_dir(spark, "features_by_date")
    features = add_fraud_features(read_conformed_txns(spark, table_path(tables_dir, "card_txns")))
    write_feature_table(features.withColumn("event_date", utc_date("timestamp")), out, partition_by=["event_date"])
    return spark.read.parquet(out).select(*FEATURE_COLUMNS, "event_date")


def write_bounded_files(df: DataFrame, output_dir: str, max_rows: int = 500_000) -> None:
    """Write ``df`` as Parquet files of at most ``max_rows`` rows each, replacing ``output_dir``.

    Spark rolls to a new file when a task reaches the bound; no shuffle is added.
    """
    df.write.mode("overwrite").option("maxRecordsPerFile", max_rows).parquet(output_dir)


def bounded_file_rewrite_query(spark: SparkSession, tables_dir: str, max_rows: int = 500_000) -> DataFrame:
    out = fresh_dir(spark, "bounded_rewrite")
    write_bounded_files(read_card_txns(spark, table_path(tables_dir, "card_txns")), out, max_rows)
    return read_card_txns(spark, out)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names)

TXN_STATS_CTE_SQL = """
WITH u AS (
  SELECT user_id,
         CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS user_total_spend,
         CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) / NULLIF(COUNT(amount), 0) AS user_avg_spend,
         COUNT(transaction_id) AS user_txn_count,
         MAX(amount) AS user_max_spend
  FROM card_txns GROUP BY user_id),
m AS (
  SELECT merchant_id,
         COUNT(transaction_id) AS merchant_txn_count,
         CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) / NULLIF(COUNT(amount), 0) AS merchant_avg_amount,
         AVG(CAST(is_fraud AS DOUBLE)) AS merchant_fraud_rate
  FROM card_txns GROUP BY merchant_id),
f AS (
  SELECT t.*, u.user_total_spend, u.user_avg_spend, u.user_txn_count, u.user_max_spend,
         m.merchant_txn_count, m.merchant_avg_amount, m.merchant_fraud_rate,
         CASE WHEN t.day_of_week >= 5 THEN 1 ELSE 0 END AS is_weekend,
         CASE WHEN t.hour_of_day >= 22 OR t.hour_of_day <= 6 THEN 1 ELSE 0 END AS is_night,
         t.amount / NULLIF(u.user_avg_spend + CAST(0.001 AS DOUBLE), 0) AS spend_vs_avg
  FROM card_txns t
  JOIN u ON t.user_id IS NOT DISTINCT FROM u.user_id
  JOIN m ON t.merchant_id IS NOT DISTINCT FROM m.merchant_id),
g AS (
  SELECT f.*, CAST(0.4 * is_night + 0.2 * is_weekend AS DOUBLE) AS time_risk_score FROM f)
"""

FRAUD_FEATURES_SQL = TXN_STATS_CTE_SQL + """
SELECT transaction_id, user_id, merchant_id, merchant_name, category, amount, currency, country, is_fraud,
       hour_of_day, day_of_week, TRY_CAST("timestamp" AS TIMESTAMP) AS "timestamp",
       CASE WHEN amount > -1 THEN ln(1 + amount) END AS amount_log,
       CASE WHEN amount < 10 THEN 'micro' WHEN amount < 100 THEN 'small'
            WHEN amount < 1000 THEN 'medium' ELSE 'large' END AS amount_bin,
       user_total_spend, user_avg_spend, user_txn_count, user_max_spend, spend_vs_avg,
       merchant_txn_count, merchant_avg_amount, merchant_fraud_rate,
       CAST(is_weekend AS INTEGER) AS is_weekend, CAST(is_night AS INTEGER) AS is_night, time_risk_score,
       CAST(0.3 AS DOUBLE) * spend_vs_avg + CAST(0.4 AS DOUBLE) * merchant_fraud_rate
         + CAST(0.3 AS DOUBLE) * time_risk_score AS fraud_risk_score
FROM g
"""

CONFORMED_TRANSACTIONS_SQL = """
SELECT transaction_id, user_id, merchant_id, merchant_name, category, amount, currency, country, is_fraud,
       hour_of_day, day_of_week, TRY_CAST("timestamp" AS TIMESTAMP) AS "timestamp"
FROM card_txns
"""

ROW_COUNT_SQL = "SELECT COUNT(*) AS row_count FROM card_txns"

AMOUNT_FEATURES_SQL = """
SELECT transaction_id, amount,
       CASE WHEN amount > -1 THEN ln(1 + amount) END AS amount_log,
       CASE WHEN amount < 10 THEN 'micro' WHEN amount < 100 THEN 'small'
            WHEN amount < 1000 THEN 'medium' ELSE 'large' END AS amount_bin
FROM card_txns
"""

USER_FEATURES_SQL = TXN_STATS_CTE_SQL + """
SELECT transaction_id, user_id, amount, user_total_spend, user_avg_spend, user_txn_count, user_max_spend, spend_vs_avg
FROM g
"""

MERCHANT_FEATURES_SQL = TXN_STATS_CTE_SQL + """
SELECT transaction_id, merchant_id, merchant_txn_count, merchant_avg_amount, merchant_fraud_rate FROM g
"""

TIME_FEATURES_SQL = TXN_STATS_CTE_SQL + """
SELECT transaction_id, hour_of_day, day_of_week, CAST(is_weekend AS INTEGER) AS is_weekend,
       CAST(is_night AS INTEGER) AS is_night, time_risk_score
FROM g
"""

FRAUD_RISK_SCORE_SQL = TXN_STATS_CTE_SQL + """
SELECT transaction_id, user_id, merchant_id,
       CAST(0.3 AS DOUBLE) * spend_vs_avg + CAST(0.4 AS DOUBLE) * merchant_fraud_rate
         + CAST(0.3 AS DOUBLE) * time_risk_score AS fraud_risk_score
FROM g
"""

FEATURES_BY_DATE_SQL = """
SELECT *, CAST("timestamp" AS DATE) AS event_date FROM (""" + FRAUD_FEATURES_SQL + """) x
"""

BOUNDED_FILE_REWRITE_SQL = "SELECT * FROM card_txns"
