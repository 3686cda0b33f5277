"""Watching cards and features over time: compromised merchants, feature drift, and versioned card holder profiles."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnscope.functions.features import amount_bin
from txnscope.functions.money import exact_sum, mean_of, to_double
from txnscope.functions.time import utc_date
from txnscope.plans.events import CLASSIFIED_EVENTS_CTE_SQL
from txnscope.session import fresh_dir
from txnscope.sources.events import classify_events, valid_events
from txnscope.sources.tables import read_card_txns, read_conformed_txns, read_event_log, table_path

DRIFT_FEATURES = ["amount_bin", "category", "currency", "country", "merchant_id", "hour_of_day", "day_of_week", "is_fraud"]

#: Smaller shares count as this much, so that a value seen on one side only has a finite weight.
LEAST_SHARE = 0.0001


def common_point_of_purchase(txns: DataFrame) -> DataFrame:
    """Per merchant, how many of the cards used there before any fraud were defrauded later.

    A visit is clean if it is strictly earlier than the card's first fraud, or if
    the card has none. A card has a clean visit exactly if its first visit is
    clean, so the transactions shrink to a row per card and merchant before
    anything else happens. ``lift`` compares a merchant with all cards.
    """
    visits = txns.groupBy("user_id", "merchant_id").agg(
        F.min("timestamp").alias("first_visit"), F.min(F.when(F.col("is_fraud") == 1, F.col("timestamp"))).alias("fraud")
    )
    known = visits.withColumn("first_fraud", F.min("fraud").over(Window.partitionBy("user_id")))
    clean = known.where("merchant_id is not null and (first_fraud is null or first_visit < first_fraud)")
    cards = clean.groupBy("user_id").agg(F.max("first_fraud").alias("first_fraud"))
    overall = cards.agg(F.count("first_fraud") / F.count(F.lit(1))).scalar()
    per = clean.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("cards"), F.count("first_fraud").alias("defrauded_cards"))
    shares = per.withColumn("defrauded_share", F.col("defrauded_cards") / F.col("cards"))
    return shares.withColumn("lift", F.try_divide("defrauded_share", overall))


def feature_drift(txns: DataFrame, events: DataFrame) -> DataFrame:
    """Population stability index of each feature between transactions and valid events.

    A null is a value like any other. Both sides shrink to a count per feature
    and value in one aggregation. The index is null if a side has no rows.
    """
    spark = txns.sparkSession

    def values(rows: DataFrame, in_table: int) -> DataFrame:
        named = rows.withColumn("amount_bin", amount_bin("amount"))
        pairs = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in DRIFT_FEATURES]
        return named.select(F.inline(F.array(*pairs))).withColumns({"t": F.lit(in_table), "e": F.lit(1 - in_table)})

    counts = values(txns, 1).union(values(events, 0)).groupBy("feature", "value").agg(F.sum("t").alias("t"), F.sum("e").alias("e"))
    of_feature = Window.partitionBy("feature")
    p, q = (F.greatest(F.try_divide(F.col(c), F.sum(c).over(of_feature)), F.lit(LEAST_SHARE)) for c in ("t", "e"))
    both = (F.sum("t").over(of_feature) > 0) & (F.sum("e").over(of_feature) > 0)
    weighed = counts.withColumn("psi", F.when(both, (q - p) * F.log(q / p)))
    found = weighed.groupBy("feature").agg(F.count_if(F.col("t") > 0).alias("t"), F.count_if(F.col("e") > 0).alias("e"), F.sum("psi").alias("psi"))
    features = spark.range(1).select(F.explode(F.array(*map(F.lit, DRIFT_FEATURES))).alias("feature"))
    return features.join(found, "feature", "left").select(
        "feature", F.coalesce("t", F.lit(0)).alias("table_values"), F.coalesce("e", F.lit(0)).alias("event_values"), "psi"
    )


def user_profile_history(txns: DataFrame) -> DataFrame:
    """A version of each card holder's profile for every UTC date with transactions, over all rows up to that date.

    Transactions are first summed per holder and date, so the running totals
    see at most one row per date however busy a card is.
    """
    daily = txns.groupBy("user_id", utc_date("timestamp").alias("valid_from")).agg(
        F.count("transaction_id").alias("txns"), exact_sum("amount").alias("total"), F.count("amount").alias("amounts"), F.max("amount").alias("most")
    )
    by_date = Window.partitionBy("user_id").orderBy("valid_from")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = daily.select(
        "user_id",
        "valid_from",
        F.lead("valid_from").over(by_date).alias("valid_to"),
        F.sum("txns").over(so_far).alias("txn_count"),
        F.sum("total").over(so_far).alias("total"),
        F.sum("amounts").over(so_far).alias("amounts"),
        F.max("most").over(so_far).alias("max_spend"),
    )
    return running.select(
        "user_id", "valid_from", "valid_to", "txn_count", to_double("total").alias("total_spend"), mean_of("total", "amounts").alias("avg_spend"), "max_spend"
    )


def profiles_as_of(history: DataFrame, date: datetime.date) -> DataFrame:
    """The version of each profile that held on a date; holders first seen later have none."""
    return history.where((F.col("valid_from") <= F.lit(date)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(date))))


def common_point_of_purchase_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return common_point_of_purchase(read_conformed_txns(spark, table_path(tables_dir, "card_txns")))


def feature_drift_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = valid_events(classify_events(read_event_log(spark, table_path(tables_dir, "event_log"))))
    return feature_drift(read_card_txns(spark, table_path(tables_dir, "card_txns")), events)


def user_profile_history_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile history, written as a table and read back."""
    path = f"{fresh_dir(spark, 'profile-history')}/table"
    user_profile_history(read_conformed_txns(spark, table_path(tables_dir, "card_txns"))).write.parquet(path)
    return spark.read.parquet(path)


COMMON_POINT_OF_PURCHASE_SQL = """
WITH t AS (SELECT DISTINCT user_id, merchant_id, is_fraud, CAST("timestamp" AS TIMESTAMP) AS ts FROM card_txns),
f AS (SELECT user_id, MIN(ts) AS first_fraud FROM t WHERE is_fraud = 1 GROUP BY user_id),
c AS (
  SELECT DISTINCT t.user_id, merchant_id, first_fraud IS NOT NULL AS defrauded
  FROM t LEFT JOIN f ON t.user_id = f.user_id
  WHERE merchant_id IS NOT NULL AND (first_fraud IS NULL OR ts < first_fraud)),
o AS (SELECT COUNT(DISTINCT user_id) FILTER (WHERE defrauded) / COUNT(DISTINCT user_id) AS share FROM c)
SELECT merchant_id, COUNT(*) AS cards, COUNT(*) FILTER (WHERE defrauded) AS defrauded_cards,
       COUNT(*) FILTER (WHERE defrauded) / COUNT(*) AS defrauded_share,
       COUNT(*) FILTER (WHERE defrauded) / COUNT(*) / NULLIF((SELECT share FROM o), 0) AS lift
FROM c GROUP BY merchant_id
"""

_FEATURE_VALUES = """
SELECT {side} AS side, unnest(['amount_bin', 'category', 'currency', 'country', 'merchant_id', 'hour_of_day', 'day_of_week', 'is_fraud']) AS feature,
       unnest([CASE WHEN amount < 10 THEN 'micro' WHEN amount < 100 THEN 'small' WHEN amount < 1000 THEN 'medium' ELSE 'large' END,
               category, currency, country, CAST(merchant_id AS VARCHAR), CAST(hour_of_day AS VARCHAR), CAST(day_of_week AS VARCHAR),
               CAST(is_fraud AS VARCHAR)]) AS value
FROM {rows}
"""

FEATURE_DRIFT_SQL = CLASSIFIED_EVENTS_CTE_SQL + f""",
x AS ({_FEATURE_VALUES.format(side=0, rows="card_txns")} UNION ALL {_FEATURE_VALUES.format(side=1, rows="v")}),
n AS (SELECT feature, value, COUNT(*) FILTER (WHERE side = 0) AS t, COUNT(*) FILTER (WHERE side = 1) AS e FROM x GROUP BY ALL),
s AS (
  SELECT feature, t, e, GREATEST(t / (SELECT COUNT(*) FROM card_txns), 0.0001) AS p, GREATEST(e / (SELECT COUNT(*) FROM v), 0.0001) AS q
  FROM n)
SELECT feature, COUNT(*) FILTER (WHERE t > 0) AS table_values, COUNT(*) FILTER (WHERE e > 0) AS event_values, SUM((q - p) * ln(q / p)) AS psi
FROM s GROUP BY feature
"""

USER_PROFILE_HISTORY_SQL = """
WITH t AS (SELECT *, CAST(CAST("timestamp" AS TIMESTAMP) AS DATE) AS day FROM card_txns),
d AS (SELECT DISTINCT user_id, day FROM t)
SELECT d.user_id, d.day AS valid_from, (SELECT MIN(day) FROM d AS l WHERE l.user_id = d.user_id AND l.day > d.day) AS valid_to,
       COUNT(transaction_id) AS txn_count, CAST(SUM(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE) AS total_spend,
       CAST(SUM(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE) / NULLIF(COUNT(amount), 0) AS avg_spend, MAX(amount) AS max_spend
FROM d JOIN t ON t.user_id = d.user_id AND t.day <= d.day
GROUP BY d.user_id, d.day
"""
