"""Reports over the card transaction table: rankings, distributions, data quality."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.functions import features as ff
from txnscope.functions.money import exact_sum, half_up_mean_cents, mean_of, to_double
from txnscope.functions.text import loose_key, strip_whitespace
from txnscope.functions.time import parse_utc_timestamp, utc_date, utc_hour, utc_weekday
from txnscope.operators.group_stats import bounded_for_broadcast
from txnscope.operators.ranking import top_k, with_positions, with_tiles
from txnscope.plans.features import TXN_STATS_CTE_SQL, scored_transactions
from txnscope.session import fresh_dir
from txnscope.sources.schemas import CARD_TXN_COLUMNS
from txnscope.sources.tables import read_card_txns, read_conformed_txns, read_merchants, table_path

# Documented domains of the transaction feed, used by the quality checks.
CATEGORIES = [
    "grocery",
    "entertainment",
    "travel",
    "dining",
    "utilities",
    "healthcare",
    "retail",
    "electronics",
    "insurance",
    "transfer",
]
CURRENCIES = ["USD", "EUR", "GBP", "CAD", "AUD"]
COUNTRIES = ["US", "UK", "CA", "DE", "FR", "AU", "JP", "SG"]
TRANSACTION_ID_PATTERN = r"^TXN[0-9]{10}$"
MERCHANT_ID_RANGE = (1, 200)
AMOUNT_RANGE = (0.01, 50000.0)


def _txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_card_txns(spark, table_path(tables_dir, "card_txns"))


# ---------------------------------------------------------------------------
# Rankings by fraud risk


def top_risk_transactions(txns: DataFrame, k: int = 100) -> DataFrame:
    scored = scored_transactions(txns).filter(F.col("fraud_risk_score").isNotNull())
    order = [
        F.col("fraud_risk_score").desc(),
        F.col("transaction_id").asc_nulls_last(),
        F.col("amount").asc_nulls_last(),
    ]
    return top_k(scored, order, k).select(
        "rank", "transaction_id", "user_id", "merchant_id", "amount", "fraud_risk_score"
    )


def riskiest_users(txns: DataFrame, k: int = 50) -> DataFrame:
    per_user = (
        scored_transactions(txns)
        .groupBy("user_id")
        .agg(F.max("fraud_risk_score").alias("max_score"), F.count(F.lit(1)).alias("txn_count"))
        .filter(F.col("max_score").isNotNull())
    )
    return top_k(per_user, [F.col("max_score").desc(), F.col("user_id").asc()], k).select(
        "rank", "user_id", "max_score", "txn_count"
    )


def merchant_fraud_ranking(txns: DataFrame) -> DataFrame:
    """Merchants by fraud rate, ranked without gathering them in one task."""
    per = (
        txns.filter(F.col("merchant_id").isNotNull())
        .groupBy("merchant_id")
        .agg(F.count(F.lit(1)).alias("txn_rows"), F.sum(F.when(F.col("is_fraud") == 1, 1).otherwise(0)).alias("fraud_rows"))
        .withColumn("fraud_rows", F.col("fraud_rows").cast("bigint"))
        .withColumn("fraud_rate", F.col("fraud_rows") / F.col("txn_rows"))
    )
    placed = with_positions(per, [F.col("fraud_rate").desc(), F.col("fraud_rows").desc(), F.col("merchant_id").asc()])
    return placed.select((F.col("position") + 1).cast("int").alias("rank"), "merchant_id", "txn_rows", "fraud_rows", "fraud_rate")


# ---------------------------------------------------------------------------
# Distributions


def amount_bin_distribution(txns: DataFrame) -> DataFrame:
    return txns.groupBy(ff.amount_bin("amount").alias("amount_bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        to_double(exact_sum("amount")).alias("total_amount"),
        F.sum("is_fraud").cast("bigint").alias("fraud_rows"),
    )


def fraud_rate_by_hour(txns: DataFrame) -> DataFrame:
    return (
        txns.groupBy("hour_of_day")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("is_fraud").cast("bigint").alias("fraud_rows"))
        .withColumn("fraud_rate", F.col("fraud_rows") / F.col("rows"))
    )


def fraud_rate_by_time_flags(txns: DataFrame) -> DataFrame:
    """Every (night, weekend) combination, each flag's subtotals and the grand total (a cube)."""
    flags = txns.select(
        ff.is_night("hour_of_day").alias("is_night"), ff.is_weekend("day_of_week").alias("is_weekend"), "is_fraud", "amount"
    )
    return (
        flags.cube("is_night", "is_weekend")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("is_fraud").cast("bigint").alias("fraud_rows"),
            to_double(exact_sum("amount")).alias("total_amount"),
        )
        .select("is_night", "is_weekend", "rows", "fraud_rows", (F.col("fraud_rows") / F.col("rows")).alias("fraud_rate"), "total_amount")
    )


def country_currency_spend(txns: DataFrame) -> DataFrame:
    return txns.groupBy("country", "currency").agg(
        F.count(F.lit(1)).alias("rows"),
        exact_sum("amount").alias("_total"),
        F.count("amount").alias("_n"),
        F.count_distinct("user_id").alias("distinct_users"),
    ).select(
        "country",
        "currency",
        "rows",
        to_double("_total").alias("total_amount"),
        mean_of("_total", "_n").alias("avg_amount"),
        "distinct_users",
    )


def category_daily_spend(conformed: DataFrame) -> DataFrame:
    return conformed.groupBy(utc_date("timestamp").alias("event_date"), "category").agg(
        F.count(F.lit(1)).alias("rows"),
        exact_sum("amount").alias("_total"),
        F.count("amount").alias("_n"),
        F.sum("is_fraud").cast("bigint").alias("fraud_rows"),
    ).select(
        "event_date",
        "category",
        "rows",
        to_double("_total").alias("total_amount"),
        half_up_mean_cents("_total", "_n").alias("avg_amount"),
        "fraud_rows",
    )


# ---------------------------------------------------------------------------
# Duplicates and data quality


def duplicate_transaction_ids(txns: DataFrame) -> DataFrame:
    """Ids in two or more rows; versions are distinct whole rows (nulls equal, text exact).

    Ids are counted first, so whole rows are compared only where an id repeats.
    """
    counted = txns.filter(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(F.count(F.lit(1)).alias("_rows"))
    repeated = txns.join(counted.filter(F.col("_rows") >= 2), "transaction_id", "left_semi")
    versions = repeated.groupBy(*CARD_TXN_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = versions.groupBy("transaction_id").agg(
        F.sum("_copies").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("distinct_versions")
    )
    return per_id.filter(F.col("occurrences") >= 2).withColumn("exact_repeat", F.col("distinct_versions") == 1)


def deduplicated_transactions(txns: DataFrame) -> DataFrame:
    """Each distinct stored row once. Map-side partial aggregation removes most copies before the shuffle."""
    return txns.dropDuplicates()


def write_deduplicated(txns: DataFrame, output_dir: str) -> None:
    deduplicated_transactions(txns).write.mode("overwrite").parquet(output_dir)


def merchant_name_variants(txns: DataFrame, merchants: DataFrame) -> DataFrame:
    pairs = (
        txns.filter(F.col("merchant_id").isNotNull())
        .groupBy("merchant_id", "merchant_name")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    directory, small = bounded_for_broadcast(
        merchants.select(F.col("merchant_id").alias("_dir_id"), F.col("merchant_name").alias("directory_name"))
    )
    if small:
        directory = F.broadcast(directory)
    joined = pairs.join(directory, pairs["merchant_id"] == directory["_dir_id"], "left")
    exact = F.coalesce(F.col("merchant_name") == F.col("directory_name"), F.lit(False))
    loose = F.coalesce(loose_key("merchant_name") == loose_key("directory_name"), F.lit(False))
    return joined.select(
        "merchant_id", "merchant_name", "rows", "directory_name", exact.alias("matches_exactly"), loose.alias("matches_loosely")
    )


def time_column_mismatches(conformed: DataFrame) -> DataFrame:
    rows = conformed.select(
        "transaction_id",
        "timestamp",
        "hour_of_day",
        utc_hour("timestamp").alias("derived_hour"),
        "day_of_week",
        utc_weekday("timestamp").alias("derived_day"),
    )
    return rows.filter(
        ~F.col("hour_of_day").eqNullSafe(F.col("derived_hour")) | ~F.col("day_of_week").eqNullSafe(F.col("derived_day"))
    )


def domain_checks() -> dict:
    """Column name -> predicate that is true for a non-null value inside the documented domain."""
    c = F.col
    return {
        "transaction_id": c("transaction_id").rlike(TRANSACTION_ID_PATTERN),
        "user_id": c("user_id") > 0,
        "merchant_id": c("merchant_id").between(*MERCHANT_ID_RANGE),
        "merchant_name": F.length(strip_whitespace("merchant_name")) > 0,
        "category": c("category").isin(CATEGORIES),
        "amount": c("amount").between(*AMOUNT_RANGE) & ~F.isnan("amount"),
        "currency": c("currency").isin(CURRENCIES),
        "country": c("country").isin(COUNTRIES),
        "is_fraud": c("is_fraud").isin(0, 1),
        "hour_of_day": c("hour_of_day").between(0, 23),
        "day_of_week": c("day_of_week").between(0, 6),
        "timestamp": parse_utc_timestamp("timestamp").isNotNull(),
    }


def transaction_quality_checks(txns: DataFrame) -> DataFrame:
    """One pass: null and out-of-domain counts for all 12 columns, then one row per column."""
    checks = domain_checks()
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for name in CARD_TXN_COLUMNS:
        aggs.append(F.sum(F.when(F.col(name).isNull(), 1).otherwise(0)).alias(f"null__{name}"))
        aggs.append(F.sum(F.when(F.col(name).isNotNull() & ~checks[name], 1).otherwise(0)).alias(f"bad__{name}"))
    wide = txns.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"null__{name}").cast("bigint").alias("null_rows"),
                F.col(f"bad__{name}").cast("bigint").alias("out_of_domain"),
            )
            for name in CARD_TXN_COLUMNS
        ]
    )
    return wide.select("total_rows", F.inline(entries)).select("column_name", "total_rows", "null_rows", "out_of_domain")


def unknown_merchant_rows(txns: DataFrame, merchants: DataFrame) -> DataFrame:
    directory, small = bounded_for_broadcast(merchants.select(F.col("merchant_id").alias("_dir_id")))
    if small:
        directory = F.broadcast(directory)
    return txns.join(directory, txns["merchant_id"] == directory["_dir_id"], "left_anti")


# ---------------------------------------------------------------------------
# Score quality


def fraud_score_auc(txns: DataFrame) -> DataFrame:
    """Area under the ROC curve of the fraud risk score, ties counting one half.

    Spark ML's evaluator with ``numBins=0`` groups rows by distinct score,
    sorts those groups across the cluster and integrates the ROC curve
    exactly with trapezoids, which is the rank statistic with ties halved.
    """
    spark = txns.sparkSession
    scored = scored_transactions(txns).filter(F.col("fraud_risk_score").isNotNull())
    labelled = scored.select(
        F.col("fraud_risk_score").alias("score"), F.col("is_fraud").cast("double").alias("label")
    ).persist()
    counts = labelled.agg(
        F.sum(F.when(F.col("label") == 1.0, 1).otherwise(0)).cast("bigint").alias("positives"),
        F.sum(F.when(F.col("label") == 0.0, 1).otherwise(0)).cast("bigint").alias("negatives"),
    ).first()
    positives = counts["positives"] or 0
    negatives = counts["negatives"] or 0
    auc = None
    if positives and negatives:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="score", labelCol="label", metricName="areaUnderROC", numBins=0
        )
        auc = float(evaluator.evaluate(labelled))
    labelled.unpersist()
    return spark.createDataFrame([(auc, positives, negatives)], "auc double, positives bigint, negatives bigint")


def risk_score_calibration(txns: DataFrame, buckets: int = 10) -> DataFrame:
    """Fraud rate per tenth of the score distribution, cut by exact row position."""
    scored = scored_transactions(txns).filter(F.col("fraud_risk_score").isNotNull())
    ties = [F.col("transaction_id").asc_nulls_first(), F.col("amount").asc_nulls_first()]
    narrow = scored.select("fraud_risk_score", "transaction_id", "amount", "is_fraud")
    placed = with_tiles(narrow, "fraud_risk_score", ties, buckets, "decile")
    return (
        placed.groupBy("decile")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("fraud_risk_score").alias("min_score"),
            F.max("fraud_risk_score").alias("max_score"),
            F.sum("is_fraud").cast("bigint").alias("fraud_rows"),
        )
        .withColumn("fraud_rate", F.col("fraud_rows") / F.col("rows"))
    )


def approx_merchant_amount_quantiles(txns: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 99th percentile amount per merchant from a mergeable quantile sketch.

    Each returned value is an amount of that merchant with rank error at most
    n / accuracy; the marketplace merchant's rows are summarised per task, not
    gathered in one place.
    """
    q = (
        txns.filter(F.col("amount").isNotNull())
        .groupBy("merchant_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.percentile_approx("amount", [0.5, 0.99], accuracy).alias("_q"))
    )
    return q.select("merchant_id", "rows", F.col("_q")[0].alias("median_amount"), F.col("_q")[1].alias("p99_amount"))


# ---------------------------------------------------------------------------
# Queries over a folder of tables


def top_risk_transactions_query(spark, tables_dir):
    return top_risk_transactions(_txns(spark, tables_dir))


def riskiest_users_query(spark, tables_dir):
    return riskiest_users(_txns(spark, tables_dir))


def merchant_fraud_ranking_query(spark, tables_dir):
    return merchant_fraud_ranking(_txns(spark, tables_dir))


def amount_bin_distribution_query(spark, tables_dir):
    return amount_bin_distribution(_txns(spark, tables_dir))


def fraud_rate_by_hour_query(spark, tables_dir):
    return fraud_rate_by_hour(_txns(spark, tables_dir))


def fraud_rate_by_time_flags_query(spark, tables_dir):
    return fraud_rate_by_time_flags(_txns(spark, tables_dir))


def country_currency_spend_query(spark, tables_dir):
    return country_currency_spend(_txns(spark, tables_dir))


def category_daily_spend_query(spark, tables_dir):
    return category_daily_spend(read_conformed_txns(spark, table_path(tables_dir, "card_txns")))


def duplicate_transaction_ids_query(spark, tables_dir):
    return duplicate_transaction_ids(_txns(spark, tables_dir))


def deduplicated_transactions_query(spark, tables_dir):
    out = fresh_dir(spark, "deduplicated_txns")
    write_deduplicated(_txns(spark, tables_dir), out)
    return read_card_txns(spark, out)


def merchant_name_variants_query(spark, tables_dir):
    return merchant_name_variants(_txns(spark, tables_dir), read_merchants(spark, table_path(tables_dir, "merchants")))


def time_column_mismatches_query(spark, tables_dir):
    return time_column_mismatches(read_conformed_txns(spark, table_path(tables_dir, "card_txns")))


def transaction_quality_checks_query(spark, tables_dir):
    return transaction_quality_checks(_txns(spark, tables_dir))


def unknown_merchant_rows_query(spark, tables_dir):
    return unknown_merchant_rows(_txns(spark, tables_dir), read_merchants(spark, table_path(tables_dir, "merchants")))


def fraud_score_auc_query(spark, tables_dir):
    return fraud_score_auc(_txns(spark, tables_dir))


def risk_score_calibration_query(spark, tables_dir):
    return risk_score_calibration(_txns(spark, tables_dir))


def approx_merchant_amount_quantiles_query(spark, tables_dir):
    return approx_merchant_amount_quantiles(_txns(spark, tables_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names)


SCORED_CTE_SQL = TXN_STATS_CTE_SQL + """,
s AS (
  SELECT transaction_id, user_id, merchant_id, amount, is_fraud,
         CAST(0.3 AS DOUBLE) * spend_vs_avg + CAST(0.4 AS DOUBLE) * merchant_fraud_rate
           + CAST(0.3 AS DOUBLE) * time_risk_score AS fraud_risk_score
  FROM g)
"""

TOP_RISK_TRANSACTIONS_SQL = SCORED_CTE_SQL + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY fraud_risk_score DESC, transaction_id ASC NULLS LAST, amount ASC NULLS LAST) AS INTEGER) AS rank,
       transaction_id, user_id, merchant_id, amount, fraud_risk_score
FROM s WHERE fraud_risk_score IS NOT NULL
ORDER BY fraud_risk_score DESC, transaction_id ASC NULLS LAST, amount ASC NULLS LAST
LIMIT 100
"""

RISKIEST_USERS_SQL = SCORED_CTE_SQL + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY max_score DESC, user_id) AS INTEGER) AS rank, user_id, max_score, txn_count
FROM (SELECT user_id, MAX(fraud_risk_score) AS max_score, COUNT(*) AS txn_count FROM s GROUP BY user_id) x
WHERE max_score IS NOT NULL
ORDER BY max_score DESC, user_id LIMIT 50
"""

MERCHANT_FRAUD_RANKING_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY fraud_rate DESC, fraud_rows DESC, merchant_id) AS INTEGER) AS rank,
       merchant_id, txn_rows, fraud_rows, fraud_rate
FROM (SELECT merchant_id, COUNT(*) AS txn_rows, CAST(SUM(CASE WHEN is_fraud = 1 THEN 1 ELSE 0 END) AS BIGINT) AS fraud_rows,
             SUM(CASE WHEN is_fraud = 1 THEN 1 ELSE 0 END) / COUNT(*) AS fraud_rate
      FROM card_txns WHERE merchant_id IS NOT NULL GROUP BY merchant_id) x
"""

AMOUNT_BIN_DISTRIBUTION_SQL = """
SELECT CASE WHEN amount < 10 THEN 'micro' WHEN amount < 100 THEN 'small'
            WHEN amount < 1000 THEN 'medium' ELSE 'large' END AS amount_bin,
       COUNT(*) AS rows, CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount,
       CAST(SUM(is_fraud) AS BIGINT) AS fraud_rows
FROM card_txns GROUP BY 1
"""

FRAUD_RATE_BY_HOUR_SQL = """
SELECT hour_of_day, COUNT(*) AS rows, CAST(SUM(is_fraud) AS BIGINT) AS fraud_rows, SUM(is_fraud) / COUNT(*) AS fraud_rate
FROM card_txns GROUP BY hour_of_day
"""

FRAUD_RATE_BY_TIME_FLAGS_SQL = """
WITH f AS (
  SELECT CAST(CASE WHEN hour_of_day >= 22 OR hour_of_day <= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_night,
         CAST(CASE WHEN day_of_week >= 5 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend, is_fraud, amount
  FROM card_txns)
SELECT is_night, is_weekend, COUNT(*) AS rows, CAST(SUM(is_fraud) AS BIGINT) AS fraud_rows,
       SUM(is_fraud) / COUNT(*) AS fraud_rate, CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount
FROM f GROUP BY CUBE (is_night, is_weekend)
"""

COUNTRY_CURRENCY_SPEND_SQL = """
SELECT country, currency, COUNT(*) AS rows,
       CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount,
       CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) / NULLIF(COUNT(amount), 0) AS avg_amount,
       COUNT(DISTINCT user_id) AS distinct_users
FROM card_txns GROUP BY country, currency
"""

CATEGORY_DAILY_SPEND_SQL = """
SELECT CAST(TRY_CAST("timestamp" AS TIMESTAMP) AS DATE) AS event_date, category, COUNT(*) AS rows,
       CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount,
       CASE WHEN COUNT(amount) > 0 THEN CAST(sign(SUM(CAST(amount AS DECIMAL(18,2))))
            * ((2 * abs(CAST(SUM(CAST(amount AS DECIMAL(18,2))) * 100 AS BIGINT)) + COUNT(amount))
               // (2 * COUNT(amount))) / 100.0 AS DOUBLE) END AS avg_amount,
       CAST(SUM(is_fraud) AS BIGINT) AS fraud_rows
FROM card_txns GROUP BY 1, 2
"""

DUPLICATE_TRANSACTION_IDS_SQL = """
WITH v AS (
  SELECT transaction_id, COUNT(*) AS copies FROM card_txns WHERE transaction_id IS NOT NULL
  GROUP BY transaction_id, user_id, merchant_id, merchant_name, category, amount, currency, country, is_fraud,
           hour_of_day, day_of_week, "timestamp")
SELECT transaction_id, CAST(SUM(copies) AS BIGINT) AS occurrences, COUNT(*) AS distinct_versions,
       COUNT(*) = 1 AS exact_repeat
FROM v GROUP BY transaction_id HAVING SUM(copies) >= 2
"""

DEDUPLICATED_TRANSACTIONS_SQL = "SELECT DISTINCT * FROM card_txns"

MERCHANT_NAME_VARIANTS_SQL = r"""
WITH p AS (SELECT merchant_id, merchant_name, COUNT(*) AS rows FROM card_txns WHERE merchant_id IS NOT NULL GROUP BY 1, 2)
SELECT p.merchant_id, p.merchant_name, p.rows, m.merchant_name AS directory_name,
       COALESCE(p.merchant_name = m.merchant_name, false) AS matches_exactly,
       COALESCE(upper(replace(regexp_replace(p.merchant_name, '^\s+|\s+$', '', 'g'), 'ß', 'ss'))
                = upper(replace(regexp_replace(m.merchant_name, '^\s+|\s+$', '', 'g'), 'ß', 'ss')), false) AS matches_loosely
FROM p LEFT JOIN merchants m ON p.merchant_id = m.merchant_id
"""

TIME_COLUMN_MISMATCHES_SQL = """
WITH t AS (SELECT transaction_id, TRY_CAST("timestamp" AS TIMESTAMP) AS ts, hour_of_day, day_of_week FROM card_txns)
SELECT transaction_id, ts AS "timestamp", hour_of_day, CAST(hour(ts) AS BIGINT) AS derived_hour,
       day_of_week, CAST(isodow(ts) - 1 AS BIGINT) AS derived_day
FROM t
WHERE hour_of_day IS DISTINCT FROM CAST(hour(ts) AS BIGINT) OR day_of_week IS DISTINCT FROM CAST(isodow(ts) - 1 AS BIGINT)
"""

UNKNOWN_MERCHANT_ROWS_SQL = """
SELECT t.* FROM card_txns t WHERE t.merchant_id IS NULL OR t.merchant_id NOT IN (SELECT merchant_id FROM merchants)
"""

RISK_SCORE_CALIBRATION_SQL = SCORED_CTE_SQL + """,
r AS (
  SELECT fraud_risk_score, is_fraud,
         ROW_NUMBER() OVER (ORDER BY fraud_risk_score, transaction_id NULLS FIRST, amount NULLS FIRST) AS i,
         COUNT(*) OVER () AS n
  FROM s WHERE fraud_risk_score IS NOT NULL)
SELECT CAST(CEIL(10.0 * i / n) AS INTEGER) AS decile, COUNT(*) AS rows, MIN(fraud_risk_score) AS min_score,
       MAX(fraud_risk_score) AS max_score, CAST(SUM(is_fraud) AS BIGINT) AS fraud_rows, SUM(is_fraud) / COUNT(*) AS fraud_rate
FROM r GROUP BY 1
"""

FRAUD_SCORE_AUC_SQL = SCORED_CTE_SQL + """,
r AS (SELECT fraud_risk_score AS sc, is_fraud, RANK() OVER (ORDER BY fraud_risk_score) AS lo,
             COUNT(*) OVER (PARTITION BY fraud_risk_score) AS ties
      FROM s WHERE fraud_risk_score IS NOT NULL),
a AS (SELECT SUM(CASE WHEN is_fraud = 1 THEN 1 ELSE 0 END) AS pos, SUM(CASE WHEN is_fraud = 0 THEN 1 ELSE 0 END) AS neg,
             SUM(CASE WHEN is_fraud = 1 THEN lo + (ties - 1) / 2.0 ELSE 0 END) AS rank_sum FROM r)
SELECT CASE WHEN pos > 0 AND neg > 0 THEN CAST((rank_sum - pos * (pos + 1) / 2.0) / (pos * neg) AS DOUBLE) END AS auc,
       CAST(pos AS BIGINT) AS positives, CAST(neg AS BIGINT) AS negatives
FROM a
"""

QUALITY_DOMAINS_SQL = {
    "transaction_id": "regexp_full_match(transaction_id, 'TXN[0-9]{10}')",
    "user_id": "user_id > 0",
    "merchant_id": "merchant_id BETWEEN 1 AND 200",
    "merchant_name": r"length(regexp_replace(merchant_name, '^\s+|\s+$', '', 'g')) > 0",
    "category": "category IN ('grocery', 'entertainment', 'travel', 'dining', 'utilities', 'healthcare', "
    "'retail', 'electronics', 'insurance', 'transfer')",
    "amount": "amount BETWEEN 0.01 AND 50000 AND NOT isnan(amount)",
    "currency": "currency IN ('USD', 'EUR', 'GBP', 'CAD', 'AUD')",
    "country": "country IN ('US', 'UK', 'CA', 'DE', 'FR', 'AU', 'JP', 'SG')",
    "is_fraud": "is_fraud IN (0, 1)",
    "hour_of_day": "hour_of_day BETWEEN 0 AND 23",
    "day_of_week": "day_of_week BETWEEN 0 AND 6",
    "timestamp": r"""regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                  AND TRY_CAST("timestamp" AS TIMESTAMP) IS NOT NULL""",
}

TRANSACTION_QUALITY_CHECKS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE "{name}" IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE "{name}" IS NOT NULL AND NOT COALESCE({check}, false)) AS out_of_domain
FROM card_txns"""
    for name, check in QUALITY_DOMAINS_SQL.items()
)
