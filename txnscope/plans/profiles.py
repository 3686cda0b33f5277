"""Per-card-holder and per-merchant profiles, and the incremental profile merge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnscope.functions.money import exact_sum, mean_of, to_double
from txnscope.functions.text import strip_whitespace
from txnscope.operators.group_stats import bounded_for_broadcast
from txnscope.session import fresh_dir, list_names, path_exists
from txnscope.sources.tables import read_card_txns, read_conformed_txns, read_merchants, table_path


def user_spend_profile(txns: DataFrame) -> DataFrame:
    """One row per card holder over conformed transactions."""
    return txns.groupBy("user_id").agg(
        F.count("transaction_id").alias("txn_count"),
        exact_sum("amount").alias("_total"),
        F.count("amount").alias("_n"),
        F.max("amount").alias("max_spend"),
        F.sum("is_fraud").alias("fraud_count"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    ).select(
        "user_id",
        "txn_count",
        to_double("_total").alias("total_spend"),
        mean_of("_total", "_n").alias("avg_spend"),
        "max_spend",
        F.col("fraud_count").cast("bigint"),
        "first_seen",
        "last_seen",
    )


def merchant_profile(txns: DataFrame, merchants: DataFrame) -> DataFrame:
    """One row per merchant id seen in traffic (null id included), labelled from the directory."""
    stats = txns.groupBy("merchant_id").agg(
        F.count("transaction_id").alias("txn_count"),
        exact_sum("amount").alias("_total"),
        F.count("amount").alias("_n"),
        F.avg(F.col("is_fraud").cast("double")).alias("fraud_rate"),
    )
    directory, small = bounded_for_broadcast(
        merchants.select(
            F.col("merchant_id").alias("_dir_id"),
            strip_whitespace("merchant_name").alias("directory_name"),
            F.col("category").alias("directory_category"),
        )
    )
    if small:
        directory = F.broadcast(directory)
    joined = stats.join(directory, stats["merchant_id"] == directory["_dir_id"], "left")
    return joined.select(
        "merchant_id",
        "directory_name",
        "directory_category",
        "txn_count",
        mean_of("_total", "_n").alias("avg_amount"),
        "fraud_rate",
    )


def user_category_spend(txns: DataFrame) -> DataFrame:
    """Per (card holder, category): rows, exact total, and the category's share of the holder's spend.

    The share window runs over the aggregated rows, a handful per holder, so
    even the busiest card holder's group stays small.
    """
    per = txns.groupBy("user_id", "category").agg(
        F.count(F.lit(1)).alias("rows"), exact_sum("amount").alias("_total")
    )
    user_total = F.sum("_total").over(Window.partitionBy("user_id"))
    return per.select(
        "user_id",
        "category",
        "rows",
        to_double("_total").alias("total_amount"),
        F.when(user_total != 0, to_double("_total") / to_double(user_total)).alias("share"),
    )


# ---------------------------------------------------------------------------
# Incremental profile merge


_KEY_SCHEMA = "user_id long, transaction_id string, amount double, timestamp timestamp, bucket int"
_PROFILE_SCHEMA = "user_id long, txn_count long, total_spend double, max_spend double, last_seen timestamp"

#: Hash buckets of card holders in a new profile table; an existing one keeps its own number.
BUCKETS = 64


def _bucket_of(user_id: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(user_id), F.lit(buckets)).cast("int")


def _ledger_keys(batch: DataFrame, buckets: int) -> DataFrame:
    keys = batch.filter(F.col("transaction_id").isNotNull()).select("user_id", "transaction_id", "amount", "timestamp").dropDuplicates()
    return keys.withColumn("bucket", _bucket_of("user_id", buckets))


def _latest_version(spark: SparkSession, target_dir: str) -> int:
    """Number of the last complete version, or 0."""
    names = [n for n in list_names(spark, f"{target_dir}/versions") if path_exists(spark, f"{target_dir}/versions/{n}/_SUCCESS")]
    return max(map(int, names), default=0)


def _bucket_versions(spark: SparkSession, target_dir: str) -> dict[int, int]:
    """For each bucket the version that last wrote its profiles."""
    if not (latest := _latest_version(spark, target_dir)):
        return {}
    return {r.bucket: r.version for r in spark.read.schema("bucket int, version int").parquet(f"{target_dir}/versions/{latest}").collect()}


def _profiles_of(spark: SparkSession, target_dir: str, versions: dict[int, int]) -> DataFrame:
    paths = [f"{target_dir}/profiles/{version}/bucket={bucket}" for bucket, version in versions.items()]
    return spark.read.schema(_PROFILE_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], _PROFILE_SCHEMA)


def current_profiles(spark: SparkSession, target_dir: str) -> DataFrame:
    """The profile table as the last complete merge left it."""
    return _profiles_of(spark, target_dir, _bucket_versions(spark, target_dir))


def merge_user_profiles(spark: SparkSession, batch: DataFrame, target_dir: str, buckets: int = BUCKETS) -> DataFrame:
    """Merge a batch of conformed transactions into the keyed profile table at ``target_dir``.

    The target holds a ledger of distinct (user_id, transaction_id, amount,
    timestamp) keys already merged, the profiles, and numbered versions that
    say which files are current. All are laid out in hash buckets of card
    holders, and a merge reads and writes only the buckets of its batch. It
    appends the keys that the ledger lacks, recomputes the profiles of the card
    holders in the batch from the ledger, and rewrites their buckets.

    Re-merging a batch adds nothing, any split of a table into batches ends in
    the same profiles, and a run that fails before its version is complete
    leaves the previous one current; the rerun finds the keys it already
    appended and does not count them twice.
    """
    ledgers = [name for name in list_names(spark, target_dir) if name.startswith("ledger_of_")]
    ledger_dir = f"{target_dir}/{ledgers[0] if ledgers else f'ledger_of_{buckets}'}"
    buckets = int(ledger_dir.rpartition("_")[2])
    keys = _ledger_keys(batch, buckets).checkpoint(eager=True)
    touched = [r.bucket for r in keys.select("bucket").distinct().collect()]

    def ledger() -> DataFrame:
        # A run that died while writing may have left a folder without any finished file.
        return spark.read.schema(_KEY_SCHEMA).parquet(ledger_dir).where(F.col("bucket").isin(touched))

    new_keys = keys
    if ledgers:
        known = ledger()
        same = [keys[c].eqNullSafe(known[c]) for c in ["user_id", "transaction_id", "amount", "timestamp"]]
        new_keys = keys.join(known, (keys["bucket"] == known["bucket"]) & same[0] & same[1] & same[2] & same[3], "left_anti")
    new_keys.hint("rebalance", "bucket").write.mode("append").partitionBy("bucket").parquet(ledger_dir)

    holders = keys.select("user_id").distinct()
    merged = ledger()
    fresh = (
        merged.join(holders, merged["user_id"].eqNullSafe(holders["user_id"]), "left_semi")
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            to_double(exact_sum("amount")).alias("total_spend"),
            F.max("amount").alias("max_spend"),
            F.max("timestamp").alias("last_seen"),
        )
    )
    versions, version = _bucket_versions(spark, target_dir), _latest_version(spark, target_dir) + 1
    previous = _profiles_of(spark, target_dir, {b: v for b, v in versions.items() if b in touched})
    kept = previous.join(holders, previous["user_id"].eqNullSafe(holders["user_id"]), "left_anti")
    placed = kept.unionByName(fresh).withColumn("bucket", _bucket_of("user_id", buckets))
    placed.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{target_dir}/profiles/{version}")
    now = versions | dict.fromkeys(touched, version)
    spark.createDataFrame([*now.items()], "bucket int, version int").coalesce(1).write.mode("overwrite").parquet(f"{target_dir}/versions/{version}")
    return current_profiles(spark, target_dir)


# ---------------------------------------------------------------------------
# Queries over a folder of tables


def user_spend_profile_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_spend_profile(read_conformed_txns(spark, table_path(tables_dir, "card_txns")))


def merchant_profile_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merchant_profile(
        read_card_txns(spark, table_path(tables_dir, "card_txns")), read_merchants(spark, table_path(tables_dir, "merchants"))
    )


def user_category_spend_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_category_spend(read_card_txns(spark, table_path(tables_dir, "card_txns")))


def user_profile_upsert_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the whole transaction table into a new profile table, then merge it again.

    The second merge shows the idempotence: the profiles it leaves equal those of the first.
    """
    target = fresh_dir(spark, "user_profiles")
    txns = read_conformed_txns(spark, table_path(tables_dir, "card_txns"))
    merge_user_profiles(spark, txns, target)
    return merge_user_profiles(spark, txns, target).select(
        "user_id", "txn_count", "total_spend", "max_spend", "last_seen"
    )


USER_SPEND_PROFILE_SQL = """
SELECT user_id,
       COUNT(transaction_id) AS txn_count,
       CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_spend,
       CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) / NULLIF(COUNT(amount), 0) AS avg_spend,
       MAX(amount) AS max_spend,
       CAST(SUM(is_fraud) AS BIGINT) AS fraud_count,
       MIN(TRY_CAST("timestamp" AS TIMESTAMP)) AS first_seen,
       MAX(TRY_CAST("timestamp" AS TIMESTAMP)) AS last_seen
FROM card_txns
GROUP BY user_id
"""

MERCHANT_PROFILE_SQL = r"""
WITH s AS (
  SELECT merchant_id,
         COUNT(transaction_id) AS txn_count,
         CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) / NULLIF(COUNT(amount), 0) AS avg_amount,
         AVG(CAST(is_fraud AS DOUBLE)) AS fraud_rate
  FROM card_txns GROUP BY merchant_id)
SELECT s.merchant_id,
       regexp_replace(m.merchant_name, '^\s+|\s+$', '', 'g') AS directory_name,
       m.category AS directory_category,
       s.txn_count, s.avg_amount, s.fraud_rate
FROM s LEFT JOIN merchants m ON s.merchant_id = m.merchant_id
"""

USER_CATEGORY_SPEND_SQL = """
WITH per AS (
  SELECT user_id, category, COUNT(*) AS rows, SUM(CAST(amount AS DECIMAL(18,2))) AS total
  FROM card_txns GROUP BY user_id, category),
u AS (SELECT user_id, SUM(total) AS utotal FROM per GROUP BY user_id)
SELECT per.user_id, per.category, per.rows, CAST(per.total AS DOUBLE) AS total_amount,
       CASE WHEN u.utotal <> 0 THEN CAST(per.total AS DOUBLE) / CAST(u.utotal AS DOUBLE) END AS share
FROM per JOIN u ON per.user_id IS NOT DISTINCT FROM u.user_id
"""

USER_PROFILE_UPSERT_SQL = """
WITH k AS (
  SELECT DISTINCT user_id, transaction_id, amount, TRY_CAST("timestamp" AS TIMESTAMP) AS ts
  FROM card_txns WHERE transaction_id IS NOT NULL)
SELECT user_id, COUNT(*) AS txn_count,
       CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_spend,
       MAX(amount) AS max_spend, MAX(ts) AS last_seen
FROM k GROUP BY user_id
"""
