"""Batch jobs over the raw event delivery log.

Every query starts from :func:`txnscope.sources.events.classify_events`:
payloads that are not one JSON object, or hold a wrong JSON kind, are
corrupt; the rest are checked for timestamp, category and amount in that
order. Redeliveries count again. Windows are on event time unless stated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.functions import features as ff
from txnscope.functions.time import latency_ms
from txnscope.operators.group_stats import ROWS_COL, attach, attach_splitting_hot_keys, bounded_for_broadcast
from txnscope.operators.ranking import exact_percentiles
from txnscope.operators.windows import (
    window_category_stats,
    window_key_aggregates,
    window_records_from_stats,
    window_totals,
)
from txnscope.functions.money import exact_sum, mean_of
from txnscope.session import fresh_dir
from txnscope.sources.events import classify_events, rejected_events, valid_events
from txnscope.sources.tables import read_event_log, table_path

LATENCY_PERCENTS = {"p50": 50, "p95": 95, "p99": 99}
RECENT_SAMPLE = 10_000
APPROX_ACCURACY = 10_000


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify_events(read_event_log(spark, table_path(tables_dir, "event_log")))


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_events(_classified(spark, tables_dir))


def with_latency(valid: DataFrame) -> DataFrame:
    return valid.withColumn("latency_ms", latency_ms("arrival_time", "event_time"))


def write_validated(classified: DataFrame, valid_dir: str, quarantine_dir: str) -> None:
    """Write valid events and the quarantine of rejected lines as two Parquet tables.

    The log is parsed once: the classified rows are checkpointed to the shared
    folder, then split, so neither table re-reads or re-parses the raw log.
    """
    staged = classified.checkpoint(eager=True)
    valid_events(staged).write.mode("overwrite").parquet(valid_dir)
    rejected_events(staged).select("log_offset", "payload", "reason", "ingest_file", "arrival_time").write.mode(
        "overwrite"
    ).parquet(quarantine_dir)


def recent_sample(valid: DataFrame, n_max: int = RECENT_SAMPLE, per_second: DataFrame | None = None) -> DataFrame:
    """The ``n_max`` valid events with the greatest (arrival_time, log_offset).

    Events are first counted per second of arrival (``per_second``, with columns
    second and events, if that is known already). The latest ``n_max`` such
    seconds tell from when on events can belong to the sample, so older rows are
    never sorted or merged, and the scan may skip them.
    """
    if per_second is None:
        per_second = valid.groupBy(F.unix_seconds("arrival_time").alias("second")).agg(F.count(F.lit(1)).alias("events"))
    found = 0
    for row in per_second.orderBy(F.desc("second")).limit(n_max).collect():
        found += row["events"]
        if found >= n_max:
            valid = valid.filter(F.col("arrival_time") >= F.timestamp_seconds(F.lit(row["second"])))
            break
    return valid.orderBy(F.col("arrival_time").desc(), F.col("log_offset").desc()).limit(n_max)


def latency_percentiles(valid: DataFrame) -> DataFrame:
    return exact_percentiles(with_latency(valid), "latency_ms", LATENCY_PERCENTS)


def recent_latency_percentiles(valid: DataFrame, n_max: int = RECENT_SAMPLE) -> DataFrame:
    return exact_percentiles(with_latency(recent_sample(valid, n_max)), "latency_ms", LATENCY_PERCENTS)


def run_summary(classified: DataFrame, n_max: int = RECENT_SAMPLE) -> DataFrame:
    """Consumer run summary: counts, throughput over the arrival span, recent latency, window count.

    One pass parses every payload and leaves a few figures per arrival second
    and event window. They give all counts, and from which second on events belong to the
    latency sample; only those last seconds are parsed again.
    """
    valid = F.col("reason").isNull()
    figures = (
        classified.groupBy(
            F.unix_seconds("arrival_time").alias("second"),
            F.when(valid, F.floor(F.unix_micros("event_time") / F.lit(10_000_000))).alias("window"),
        )
        .agg(
            F.count_if(valid).alias("events"),
            F.count_if(~valid).alias("rejected"),
            F.min(F.when(valid, F.col("arrival_time"))).alias("first"),
            F.max(F.when(valid, F.col("arrival_time"))).alias("last"),
        )
        .checkpoint(eager=True)
    )
    span = (F.unix_micros(F.max("last")) - F.unix_micros(F.min("first"))) / F.lit(1e6)
    counts = figures.agg(
        F.coalesce(F.sum("events"), F.lit(0)).alias("total_processed"),
        F.coalesce(F.sum("rejected"), F.lit(0)).alias("total_rejected"),
        F.when(span > 0, F.sum("events") / span).otherwise(F.lit(0.0)).alias("throughput"),
        F.count_distinct("window").alias("windows"),
    )
    per_second = figures.where("events > 0").groupBy("second").agg(F.sum("events").alias("events"))
    recent = recent_sample(valid_events(classified), n_max, per_second)
    pct = exact_percentiles(with_latency(recent), "latency_ms", LATENCY_PERCENTS)
    # both sides are single-row aggregates; joining on a constant key pairs them
    joined = counts.withColumn("_one", F.lit(1)).join(pct.withColumn("_one", F.lit(1)), "_one")
    return joined.select(
        "total_processed", "total_rejected", "throughput", "p50", "p95", "p99", "sample_count", "windows"
    )


def event_feature_table(valid: DataFrame) -> DataFrame:
    """Fraud features over validated events, statistics over all valid events."""
    ustats = valid.groupBy("user_id").agg(
        exact_sum("amount").alias("_t"), F.count("amount").alias("_n"), F.count(F.lit(1)).alias(ROWS_COL)
    ).select("user_id", mean_of("_t", "_n").alias("user_avg_spend"), ROWS_COL)
    mstats = valid.groupBy("merchant_id").agg(F.avg(F.col("is_fraud").cast("double")).alias("merchant_fraud_rate"))
    mstats, small = bounded_for_broadcast(mstats)
    rows = valid.select(
        "log_offset", "transaction_id", "user_id", "merchant_id", "amount", "hour_of_day", "day_of_week"
    )
    rows = attach_splitting_hot_keys(rows, ustats, "user_id")
    rows = attach(rows, mstats, "merchant_id", broadcast=small)
    rows = rows.withColumns(
        {
            "amount_bin": ff.amount_bin("amount"),
            "spend_vs_avg": ff.spend_vs_avg("amount", "user_avg_spend"),
            "time_risk_score": ff.time_risk_score(ff.is_night("hour_of_day"), ff.is_weekend("day_of_week")),
        }
    )
    rows = rows.withColumn(
        "fraud_risk_score", ff.fraud_risk_score("spend_vs_avg", "merchant_fraud_rate", "time_risk_score")
    )
    return rows.select(
        "log_offset",
        "transaction_id",
        "user_id",
        "merchant_id",
        "amount",
        "amount_bin",
        "user_avg_spend",
        "merchant_fraud_rate",
        "spend_vs_avg",
        "time_risk_score",
        "fraud_risk_score",
    )


# ---------------------------------------------------------------------------
# Queries over a folder of tables


def validated_events_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the valid-event table and the quarantine; return the valid table."""
    valid_dir = fresh_dir(spark, "valid_events")
    quarantine_dir = fresh_dir(spark, "event_quarantine")
    write_validated(_classified(spark, tables_dir), valid_dir, quarantine_dir)
    return spark.read.parquet(valid_dir)


def malformed_event_rejects_query(spark, tables_dir):
    return rejected_events(_classified(spark, tables_dir)).select("log_offset", "ingest_file", "payload", "reason")


def window_category_stats_query(spark, tables_dir):
    return window_category_stats(_valid(spark, tables_dir))


def hourly_category_stats_query(spark, tables_dir):
    return window_category_stats(_valid(spark, tables_dir), size="1 hour")


def arrival_window_category_stats_query(spark, tables_dir):
    return window_category_stats(_valid(spark, tables_dir), time_col="arrival_time")


def window_summary_query(spark, tables_dir):
    return window_totals(_valid(spark, tables_dir))


def window_result_records_query(spark, tables_dir):
    return window_records_from_stats(window_key_aggregates(_valid(spark, tables_dir)), 10)


def event_latency_query(spark, tables_dir):
    return with_latency(_valid(spark, tables_dir)).select("log_offset", "category", "event_time", "arrival_time", "latency_ms")


def latency_percentiles_query(spark, tables_dir):
    return latency_percentiles(_valid(spark, tables_dir))


def recent_latency_percentiles_query(spark, tables_dir):
    return recent_latency_percentiles(_valid(spark, tables_dir))


def latency_percentiles_by_category_query(spark, tables_dir):
    return exact_percentiles(with_latency(_valid(spark, tables_dir)), "latency_ms", LATENCY_PERCENTS, ["category"])


def run_summary_query(spark, tables_dir):
    return run_summary(_classified(spark, tables_dir))


def approx_latency_percentiles_query(spark, tables_dir, accuracy: int = APPROX_ACCURACY):
    """Sketch-based percentiles: each value is a latency from the data, rank error at most n / accuracy."""
    lat = with_latency(_valid(spark, tables_dir))
    q = lat.agg(
        F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy).alias("_q"), F.count(F.lit(1)).alias("sample_count")
    )
    return q.select(
        F.coalesce(F.col("_q")[0], F.lit(0.0)).alias("p50"),
        F.coalesce(F.col("_q")[1], F.lit(0.0)).alias("p95"),
        F.coalesce(F.col("_q")[2], F.lit(0.0)).alias("p99"),
        F.col("sample_count").cast("bigint"),
    )


def approx_distinct_users_per_window_query(spark, tables_dir, rsd: float = 0.01):
    """HyperLogLog++ distinct card holders per hour; capped by the window's event count."""
    valid = _valid(spark, tables_dir)
    per = valid.groupBy(F.window("event_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("events"), F.approx_count_distinct("user_id", rsd).alias("_users")
    )
    return per.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "events",
        F.least(F.col("_users"), F.col("events")).cast("bigint").alias("approx_users"),
    )


def event_feature_table_query(spark, tables_dir):
    return event_feature_table(_valid(spark, tables_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names)

CLASSIFIED_EVENTS_CTE_SQL = r"""
WITH raw AS (
  SELECT log_offset, ingest_file, arrival_time, payload, COALESCE(json_valid(payload), false) AS ok_json
  FROM event_log),
k AS (
  SELECT *,
    CASE WHEN ok_json AND json_type(payload) = 'OBJECT' AND rtrim(payload) LIKE '%}' THEN
      COALESCE(json_type(payload, '$.transaction_id'), 'NULL') IN ('VARCHAR', 'NULL')
      AND COALESCE(json_type(payload, '$.merchant_name'), 'NULL') IN ('VARCHAR', 'NULL')
      AND COALESCE(json_type(payload, '$.category'), 'NULL') IN ('VARCHAR', 'NULL')
      AND COALESCE(json_type(payload, '$.currency'), 'NULL') IN ('VARCHAR', 'NULL')
      AND COALESCE(json_type(payload, '$.country'), 'NULL') IN ('VARCHAR', 'NULL')
      AND COALESCE(json_type(payload, '$.timestamp'), 'NULL') IN ('VARCHAR', 'NULL')
      AND COALESCE(json_type(payload, '$.user_id'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
      AND COALESCE(json_type(payload, '$.merchant_id'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
      AND COALESCE(json_type(payload, '$.is_fraud'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
      AND COALESCE(json_type(payload, '$.hour_of_day'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
      AND COALESCE(json_type(payload, '$.day_of_week'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
      AND COALESCE(json_type(payload, '$.amount'), 'NULL') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
    ELSE false END AS kinds_ok
  FROM raw),
p AS (
  SELECT log_offset, ingest_file, arrival_time, payload, kinds_ok,
    CASE WHEN kinds_ok THEN json_extract_string(payload, '$.timestamp') END AS ts_text,
    CASE WHEN kinds_ok THEN json_extract_string(payload, '$.transaction_id') END AS transaction_id,
    CASE WHEN kinds_ok THEN CAST(json_extract(payload, '$.user_id') AS BIGINT) END AS user_id,
    CASE WHEN kinds_ok THEN CAST(json_extract(payload, '$.merchant_id') AS BIGINT) END AS merchant_id,
    CASE WHEN kinds_ok THEN json_extract_string(payload, '$.merchant_name') END AS merchant_name,
    CASE WHEN kinds_ok THEN json_extract_string(payload, '$.category') END AS category,
    CASE WHEN kinds_ok THEN CAST(json_extract(payload, '$.amount') AS DOUBLE) END AS amount,
    CASE WHEN kinds_ok THEN json_extract_string(payload, '$.currency') END AS currency,
    CASE WHEN kinds_ok THEN json_extract_string(payload, '$.country') END AS country,
    CASE WHEN kinds_ok THEN CAST(json_extract(payload, '$.is_fraud') AS BIGINT) END AS is_fraud,
    CASE WHEN kinds_ok THEN CAST(json_extract(payload, '$.hour_of_day') AS BIGINT) END AS hour_of_day,
    CASE WHEN kinds_ok THEN CAST(json_extract(payload, '$.day_of_week') AS BIGINT) END AS day_of_week
  FROM k),
c AS (
  SELECT *,
    CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
         THEN TRY_CAST(ts_text AS TIMESTAMP) END AS event_time
  FROM p),
cls AS (
  SELECT *,
    CASE WHEN NOT kinds_ok THEN 'corrupt' WHEN event_time IS NULL THEN 'bad_timestamp'
         WHEN category IS NULL THEN 'missing_category' WHEN amount IS NULL THEN 'missing_amount' END AS reason
  FROM c),
v AS (
  SELECT *, (epoch_us(arrival_time) - epoch_us(event_time)) / 1000.0 AS latency_ms,
         make_timestamp(CAST(floor(epoch_us(event_time) / 10000000) AS BIGINT) * 10000000) AS w10,
         make_timestamp(CAST(floor(epoch_us(event_time) / 3600000000) AS BIGINT) * 3600000000) AS w3600,
         make_timestamp(CAST(floor(epoch_us(arrival_time) / 10000000) AS BIGINT) * 10000000) AS a10
  FROM cls WHERE reason IS NULL)
"""

VALIDATED_EVENTS_SQL = CLASSIFIED_EVENTS_CTE_SQL + """
SELECT log_offset, ingest_file, arrival_time, event_time, transaction_id, user_id, merchant_id, merchant_name,
       category, amount, currency, country, is_fraud, hour_of_day, day_of_week
FROM v
"""

MALFORMED_EVENT_REJECTS_SQL = CLASSIFIED_EVENTS_CTE_SQL + """
SELECT log_offset, ingest_file, payload, reason FROM cls WHERE reason IS NOT NULL
"""

_WINDOW_STATS = """
SELECT {w} AS window_start, {w} + INTERVAL {size} AS window_end, category, COUNT(*) AS count,
       CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total,
       CAST(sign(SUM(CAST(amount AS DECIMAL(18,2))))
            * ((2 * abs(CAST(SUM(CAST(amount AS DECIMAL(18,2))) * 100 AS BIGINT)) + COUNT(*))
               // (2 * COUNT(*))) / 100.0 AS DOUBLE) AS avg,
       MAX(amount) AS max
FROM v GROUP BY 1, 2, 3
"""

WINDOW_CATEGORY_STATS_SQL = CLASSIFIED_EVENTS_CTE_SQL + _WINDOW_STATS.format(w="w10", size="10 SECOND")
HOURLY_CATEGORY_STATS_SQL = CLASSIFIED_EVENTS_CTE_SQL + _WINDOW_STATS.format(w="w3600", size="1 HOUR")
ARRIVAL_WINDOW_CATEGORY_STATS_SQL = CLASSIFIED_EVENTS_CTE_SQL + _WINDOW_STATS.format(w="a10", size="10 SECOND")

WINDOW_SUMMARY_SQL = CLASSIFIED_EVENTS_CTE_SQL + """
SELECT w10 AS window_start, w10 + INTERVAL 10 SECOND AS window_end, COUNT(*) AS total_txns,
       CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount,
       CAST(SUM(COALESCE(is_fraud, 0)) AS BIGINT) AS fraud_count
FROM v GROUP BY 1, 2
"""

EVENT_LATENCY_SQL = CLASSIFIED_EVENTS_CTE_SQL + """
SELECT log_offset, category, event_time, arrival_time, latency_ms FROM v
"""

_PERCENTILES_OVER = """
SELECT {keys}
       COALESCE(ROUND(list_sort(list(latency_ms))[CAST(floor(COUNT(*) * 50 / 100) AS BIGINT) + 1], 3), 0) AS p50,
       COALESCE(ROUND(list_sort(list(latency_ms))[CAST(floor(COUNT(*) * 95 / 100) AS BIGINT) + 1], 3), 0) AS p95,
       COALESCE(ROUND(list_sort(list(latency_ms))[CAST(floor(COUNT(*) * 99 / 100) AS BIGINT) + 1], 3), 0) AS p99,
       COUNT(*) AS sample_count
FROM {source} {group}
"""

LATENCY_PERCENTILES_SQL = CLASSIFIED_EVENTS_CTE_SQL + _PERCENTILES_OVER.format(keys="", source="v", group="")

LATENCY_PERCENTILES_BY_CATEGORY_SQL = CLASSIFIED_EVENTS_CTE_SQL + _PERCENTILES_OVER.format(
    keys="category,", source="v", group="GROUP BY category"
)

RECENT_LATENCY_PERCENTILES_SQL = CLASSIFIED_EVENTS_CTE_SQL + _PERCENTILES_OVER.format(
    keys="", source="(SELECT * FROM v ORDER BY arrival_time DESC, log_offset DESC LIMIT 10000) r", group=""
)

RUN_SUMMARY_SQL = CLASSIFIED_EVENTS_CTE_SQL + """,
cnt AS (
  SELECT COUNT(*) FILTER (WHERE reason IS NULL) AS total_processed,
         COUNT(*) FILTER (WHERE reason IS NOT NULL) AS total_rejected,
         (epoch_us(MAX(arrival_time) FILTER (WHERE reason IS NULL))
           - epoch_us(MIN(arrival_time) FILTER (WHERE reason IS NULL))) / 1e6 AS span
  FROM cls),
pct AS (""" + _PERCENTILES_OVER.format(
    keys="", source="(SELECT * FROM v ORDER BY arrival_time DESC, log_offset DESC LIMIT 10000) r", group=""
) + """),
win AS (SELECT COUNT(DISTINCT w10) AS windows FROM v)
SELECT total_processed, total_rejected,
       CASE WHEN span > 0 THEN total_processed / span ELSE 0.0 END AS throughput,
       p50, p95, p99, sample_count, windows
FROM cnt, pct, win
"""

EVENT_FEATURE_TABLE_SQL = CLASSIFIED_EVENTS_CTE_SQL + """,
u AS (SELECT user_id, CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) / COUNT(amount) AS user_avg_spend
      FROM v GROUP BY user_id),
m AS (SELECT merchant_id, AVG(CAST(is_fraud AS DOUBLE)) AS merchant_fraud_rate FROM v GROUP BY merchant_id),
f AS (
  SELECT v.log_offset, v.transaction_id, v.user_id, v.merchant_id, v.amount,
         CASE WHEN amount < 10 THEN 'micro' WHEN amount < 100 THEN 'small'
              WHEN amount < 1000 THEN 'medium' ELSE 'large' END AS amount_bin,
         u.user_avg_spend, m.merchant_fraud_rate,
         v.amount / NULLIF(u.user_avg_spend + CAST(0.001 AS DOUBLE), 0) AS spend_vs_avg,
         CAST(0.4 * CASE WHEN hour_of_day >= 22 OR hour_of_day <= 6 THEN 1 ELSE 0 END
              + 0.2 * CASE WHEN day_of_week >= 5 THEN 1 ELSE 0 END AS DOUBLE) AS time_risk_score
  FROM v JOIN u ON v.user_id IS NOT DISTINCT FROM u.user_id
         JOIN m ON v.merchant_id IS NOT DISTINCT FROM m.merchant_id)
SELECT *, CAST(0.3 AS DOUBLE) * spend_vs_avg + CAST(0.4 AS DOUBLE) * merchant_fraud_rate
          + CAST(0.3 AS DOUBLE) * time_risk_score AS fraud_risk_score
FROM f
"""

WINDOW_RECORDS_FROM_SQL = """,
per AS (
  SELECT w10, category, COUNT(*) AS c, SUM(CAST(amount AS DECIMAL(18,2))) AS t, MAX(amount) AS mx,
         SUM(COALESCE(is_fraud, 0)) AS f
  FROM {source} GROUP BY 1, 2)
SELECT w10 AS window_start, w10 + INTERVAL 10 SECOND AS window_end, CAST(10 AS INTEGER) AS window_size_s,
       MAP(list(category), list(struct_pack(
           count := c, total := CAST(t AS DOUBLE),
           avg := CAST(sign(t) * ((2 * abs(CAST(t * 100 AS BIGINT)) + c) // (2 * c)) / 100.0 AS DOUBLE),
           max := mx))) AS categories,
       CAST(SUM(c) AS BIGINT) AS total_txns, CAST(SUM(t) AS DOUBLE) AS total_amount, CAST(SUM(f) AS BIGINT) AS fraud_count
FROM per GROUP BY 1
"""

WINDOW_RESULT_RECORDS_SQL = CLASSIFIED_EVENTS_CTE_SQL + WINDOW_RECORDS_FROM_SQL.format(source="v")
