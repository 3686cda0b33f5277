"""Per-key statistics attached back to every row.

Group statistics are computed with ``groupBy`` (partial aggregation before
the shuffle, so a card holder or merchant that owns a third of all rows costs
one small partial row per task) and then joined back to the rows with a
null-safe equality, so rows with a null key form one group of their own.

How the join runs depends on the size of the statistics:

- merchant statistics are bounded by the merchant directory; their size in
  bytes is checked on the materialised aggregate and they are broadcast only
  when below a limit, so the big side is never shuffled for them;
- card holder statistics grow with the data, so they are joined with a
  shuffle on ``user_id``. Hot card holders (shared corporate cards that may
  own a third of all rows) are salted: :func:`attach_splitting_hot_keys`
  finds keys whose row count exceeds a share of the table (a set bounded by
  construction), spreads their rows over several salt values and repeats
  their statistics per salt, so one shuffle carries them over many tasks.
  AQE's skew-join splitting remains as a second line for moderate skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.functions.money import exact_sum, mean_of, to_double

DEFAULT_BROADCAST_LIMIT_BYTES = 64 << 20
ROWS_COL = "_key_rows"


def user_stats(txns: DataFrame, key: str = "user_id") -> DataFrame:
    """One row per card holder: total, mean, id count and max of spend, plus row and fraud counts."""
    return txns.groupBy(key).agg(
        exact_sum("amount").alias("_total"),
        F.count("amount").alias("_n_amount"),
        F.count("transaction_id").alias("user_txn_count"),
        F.max("amount").alias("user_max_spend"),
        F.count(F.lit(1)).alias(ROWS_COL),
    ).select(
        key,
        to_double("_total").alias("user_total_spend"),
        mean_of("_total", "_n_amount").alias("user_avg_spend"),
        "user_txn_count",
        "user_max_spend",
        ROWS_COL,
    )


def merchant_stats(txns: DataFrame, key: str = "merchant_id") -> DataFrame:
    """One row per merchant id (null ids together): id count, mean amount, mean fraud label."""
    return txns.groupBy(key).agg(
        F.count("transaction_id").alias("merchant_txn_count"),
        exact_sum("amount").alias("_total"),
        F.count("amount").alias("_n_amount"),
        F.avg(F.col("is_fraud").cast("double")).alias("merchant_fraud_rate"),
    ).select(
        key,
        "merchant_txn_count",
        mean_of("_total", "_n_amount").alias("merchant_avg_amount"),
        "merchant_fraud_rate",
    )


def attach(rows: DataFrame, stats: DataFrame, key: str, broadcast: bool = False) -> DataFrame:
    """Left-join ``stats`` to ``rows`` on ``key`` with null-safe equality; keeps every row once."""
    renamed = stats.withColumnRenamed(key, "_stats_key")
    if broadcast:
        renamed = F.broadcast(renamed)
    joined = rows.join(renamed, rows[key].eqNullSafe(renamed["_stats_key"]), "left")
    return joined.drop("_stats_key")


def bounded_for_broadcast(stats: DataFrame, limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES) -> tuple[DataFrame, bool]:
    """Materialise a small aggregate and report whether it may be broadcast.

    The aggregate is cached (one column-pruned pass over the source); it may
    be broadcast only when the cached data take at most ``limit_bytes``.
    Beyond that the caller joins it with a shuffle instead.
    """
    cached = stats.persist()
    cached.count()
    size = cached.select("*")._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return cached, size <= limit_bytes


def attach_splitting_hot_keys(
    rows: DataFrame, stats: DataFrame, key: str, rows_col: str = ROWS_COL, hot_share_divisor: int | None = None
) -> DataFrame:
    """Left-join per-key ``stats`` (with a row count per key in ``rows_col``) to ``rows``, salting hot keys.

    A key is hot when it owns more than total / ``hot_share_divisor`` rows
    (default: twice the shuffle partitions), so at most that many keys are
    hot and their list can be broadcast. A hot key's rows get a salt in
    0..s-1, s being the key's row count over that share (rounded up), from a
    hash of the row; its statistics row is repeated once per salt. Joining on
    (key, salt) spreads each hot key over s tasks in a single shuffle, and the
    big table is read once. Every row is kept once. The statistics are
    checkpointed to the shared folder first, since they are read twice.
    """
    spark = rows.sparkSession
    divisor = hot_share_divisor or 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    pinned = stats.checkpoint(eager=True)
    total = pinned.agg(F.sum(rows_col)).first()[0] or 0
    share = max(total / divisor, 1.0)
    # at most `divisor` keys can each own more than total / divisor rows
    hot = F.broadcast(
        pinned.filter(F.col(rows_col) > F.lit(share)).select(
            F.col(key).alias("_hot_key"), F.ceil(F.col(rows_col) / F.lit(share)).cast("int").alias("_salts")
        )
    )

    def with_salts(df: DataFrame) -> DataFrame:
        return df.join(hot, df[key].eqNullSafe(hot["_hot_key"]), "left").drop("_hot_key")

    salted_rows = with_salts(rows)
    salted_rows = salted_rows.withColumn(
        "_salt",
        F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(
            F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.col("_salts")).cast("int")
        ),
    ).drop("_salts")
    salted_stats = with_salts(pinned).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1))
    ).drop("_salts", rows_col)
    renamed = salted_stats.withColumnRenamed(key, "_stats_key").withColumnRenamed("_salt", "_stats_salt")
    cond = salted_rows[key].eqNullSafe(renamed["_stats_key"]) & (salted_rows["_salt"] == renamed["_stats_salt"])
    return salted_rows.join(renamed, cond, "left").drop("_stats_key", "_stats_salt", "_salt")
