"""Streaming jobs. Each ``start_*`` function starts its queries and returns them.

Common parameters: ``landing_dir`` (the event files), ``checkpoint_dir``
(state and progress; reuse it to resume after a stop), output folders, and
``trigger`` (keyword arguments for ``DataStreamWriter.trigger``; the default
processes what has landed and stops, ``{"processingTime": "10 seconds"}``
keeps running). Wrap starts in :func:`state_partitions` to size the state
store for the stream's volume rather than for the session's batch jobs. Sinks are Parquet folders written exactly once per row: the
file sink through its own commit log, ``foreachBatch`` sinks by overwriting a
folder named after the micro-batch id, so a replayed batch replaces itself.
"""

from __future__ import annotations

import json
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnscope.functions import features as ff
from txnscope.functions.money import exact_sum, mean_of, to_double
from txnscope.functions.time import latency_ms
from txnscope.operators.group_stats import bounded_for_broadcast
from txnscope.operators.windows import (
    window_category_stats,
    window_key_aggregates,
    window_records_from_stats,
    window_totals,
)
from txnscope.session import hadoop_path, list_names, path_exists
from txnscope.sources.events import rejected_events, valid_events
from txnscope.streaming.latency import percentile_values, rolling_latency_percentiles
from txnscope.streaming.source import classified_event_stream

DEFAULT_TRIGGER = {"availableNow": True}
WINDOW = "10 seconds"
DELAY = "5 seconds"
CHECKPOINT_FILE_MANAGER = "spark.sql.streaming.checkpointFileManagerClass"
ROCKSDB_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
LOCAL_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def _trigger(trigger: dict | None) -> dict:
    return trigger or DEFAULT_TRIGGER


def _unique(name: str) -> str:
    """Query names must be unique among a session's active queries; several runs may share a session."""
    return f"{name}_{uuid.uuid4().hex[:8]}"


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None):
    """Queries started inside ``with state_partitions(spark, n):`` get ``n`` state partitions.

    Spark fixes a streaming query's shuffle and state-store partition count
    from ``spark.sql.shuffle.partitions`` when the query first starts; this
    sets it only while starting, then restores the session's value.
    """
    if not partitions:
        yield
        return
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


@contextmanager
def _conf(spark: SparkSession, settings: dict[str, str]):
    """Queries started inside get these settings; the session has its own again afterwards."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def _checkpoint_files(spark: SparkSession, checkpoint_dir: str):
    """Queries started inside write a local checkpoint without starting processes.

    Each trigger writes a checkpoint file for every state partition and
    several of its own. On a local or mounted disk Spark's usual file manager
    starts processes such as ``readlink`` for each of them; this one renames
    files directly. Other file systems and a session's own choice are left alone.
    """
    fs, _ = hadoop_path(spark, checkpoint_dir)
    if fs.getUri().getScheme() != "file" or spark.conf.get(CHECKPOINT_FILE_MANAGER, None):
        yield
        return
    spark.conf.set(CHECKPOINT_FILE_MANAGER, LOCAL_FILE_MANAGER)
    try:
        yield
    finally:
        spark.conf.unset(CHECKPOINT_FILE_MANAGER)


def _to_parquet(df: DataFrame, path: str, checkpoint: str, trigger: dict | None, name: str) -> StreamingQuery:
    writer = (
        df.writeStream.queryName(_unique(name))
        .outputMode("append")
        .format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**_trigger(trigger))
    )
    with _checkpoint_files(df.sparkSession, checkpoint):
        return writer.start()


def _per_batch(df: DataFrame, handler, checkpoint: str, trigger: dict | None, name: str, mode: str = "append"):
    writer = (
        df.writeStream.queryName(_unique(name))
        .outputMode(mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(**_trigger(trigger))
    )
    with _checkpoint_files(df.sparkSession, checkpoint):
        return writer.start()


def _valid_with_watermark(spark: SparkSession, landing_dir: str, files_per_trigger: int, delay: str) -> DataFrame:
    classified = classified_event_stream(spark, landing_dir, files_per_trigger)
    return valid_events(classified).withWatermark("event_time", delay)


# ---------------------------------------------------------------------------
# Windowed aggregates


def start_category_windows(
    spark: SparkSession,
    landing_dir: str,
    windows_dir: str,
    checkpoint_dir: str,
    size: str = WINDOW,
    delay: str = DELAY,
    files_per_trigger: int = 1,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append closed per-category event-time windows (count, exact total, half-up average, max).

    A window is written once, when the watermark (greatest valid event time
    minus ``delay``) passes its end; events arriving for a window already
    closed are dropped by the watermark.
    """
    valid = _valid_with_watermark(spark, landing_dir, files_per_trigger, delay)
    return _to_parquet(window_category_stats(valid, size=size), windows_dir, checkpoint_dir, trigger, "category_windows")


def start_window_job(
    spark: SparkSession,
    landing_dir: str,
    windows_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    size: str = WINDOW,
    delay: str = DELAY,
    files_per_trigger: int = 1,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """The consumer job: closed per-category windows, plus the quarantine of rejected lines."""
    windows = start_category_windows(
        spark, landing_dir, windows_dir, f"{checkpoint_dir}/windows", size, delay, files_per_trigger, trigger
    )
    quarantine = start_quarantine(spark, landing_dir, quarantine_dir, f"{checkpoint_dir}/quarantine", files_per_trigger, trigger)
    return [windows, quarantine]


def start_window_summary(
    spark, landing_dir, output_dir, checkpoint_dir, size=WINDOW, delay=DELAY, files_per_trigger=1, trigger=None
) -> StreamingQuery:
    """Append per-window totals across categories when each window closes."""
    valid = _valid_with_watermark(spark, landing_dir, files_per_trigger, delay)
    return _to_parquet(window_totals(valid, size=size), output_dir, checkpoint_dir, trigger, "window_totals")


def start_sliding_category_stats(
    spark, landing_dir, output_dir, checkpoint_dir, size=WINDOW, slide="5 seconds", delay=DELAY, files_per_trigger=1, trigger=None
) -> StreamingQuery:
    """Per-category stats over sliding windows; the watermark drops an event from a closed window only."""
    valid = _valid_with_watermark(spark, landing_dir, files_per_trigger, delay)
    stats = window_category_stats(valid, size=size, slide=slide)
    return _to_parquet(stats, output_dir, checkpoint_dir, trigger, "sliding_category_windows")


def start_merchant_minute_stats(
    spark, landing_dir, output_dir, checkpoint_dir, size="60 seconds", delay=DELAY, files_per_trigger=1, trigger=None
) -> StreamingQuery:
    """Per-merchant volume per minute (null merchant ids as one group), partially aggregated per task."""
    valid = _valid_with_watermark(spark, landing_dir, files_per_trigger, delay)
    raw = window_key_aggregates(valid, key="merchant_id", size=size)
    out = raw.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "merchant_id",
        "count",
        to_double("_total").alias("total"),
        F.col("_fraud").cast("bigint").alias("fraud_count"),
    )
    return _to_parquet(out, output_dir, checkpoint_dir, trigger, "merchant_minute_windows")


def start_window_records(
    spark, landing_dir, output_dir, checkpoint_dir, size_seconds: int = 10, delay=DELAY, files_per_trigger=1, trigger=None
) -> StreamingQuery:
    """Nested window records: closed per-category windows are gathered into one record per window.

    All categories of a window close in the same micro-batch, so each batch's
    closed rows hold complete windows; the batch folder is overwritten on replay.
    """
    valid = _valid_with_watermark(spark, landing_dir, files_per_trigger, delay)
    raw = window_key_aggregates(valid, size=f"{size_seconds} seconds")

    def write(batch: DataFrame, batch_id: int) -> None:
        window_records_from_stats(batch, size_seconds).write.mode("overwrite").parquet(
            f"{output_dir}/batch_id={batch_id}"
        )

    return _per_batch(raw, write, checkpoint_dir, trigger, "window_records")


def start_card_sessions(
    spark, landing_dir, output_dir, checkpoint_dir, pause: str = "5 minutes", delay=DELAY, files_per_trigger=1, trigger=None
) -> StreamingQuery:
    """Append each card holder's sessions as they close: bursts of events no more than ``pause`` apart.

    An open session is one row of state: its bounds, count, exact total and
    maximum. An event that lies within ``pause`` of two open sessions links
    them. A session ends ``pause`` after its last event and closes when the
    watermark passes its end. Events whose own session would have closed by then
    are dropped. Events without a card holder form one group.
    """
    valid = _valid_with_watermark(spark, landing_dir, files_per_trigger, delay)
    # Sessions aren't merged before the shuffle: a late event would then hide in a session that is still open.
    sessions = valid.groupBy("user_id", F.session_window("event_time", pause).alias("session")).agg(
        F.count(F.lit(1)).alias("txn_count"), exact_sum("amount").alias("_total"), F.max("amount").alias("max_amount")
    )
    out = sessions.select(
        "user_id",
        F.col("session.start").alias("session_start"),
        F.col("session.end").alias("session_end"),
        "txn_count",
        to_double("_total").alias("total_amount"),
        "max_amount",
    )
    return _to_parquet(out, output_dir, checkpoint_dir, trigger, "card_sessions")


# ---------------------------------------------------------------------------
# Counters, quarantine, deduplication, scoring


def start_running_count(spark, landing_dir, output_dir, checkpoint_dir, files_per_trigger=1, trigger=None) -> StreamingQuery:
    """Running count of valid events; each trigger writes the count so far under its batch id."""
    valid = valid_events(classified_event_stream(spark, landing_dir, files_per_trigger))
    counted = valid.groupBy().agg(F.count(F.lit(1)).alias("total_processed"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{output_dir}/batch_id={batch_id}"
        )

    return _per_batch(counted, write, checkpoint_dir, trigger, "running_count", mode="complete")


def start_quarantine(spark, landing_dir, output_dir, checkpoint_dir, files_per_trigger=1, trigger=None) -> StreamingQuery:
    classified = classified_event_stream(spark, landing_dir, files_per_trigger)
    return _to_parquet(rejected_events(classified), output_dir, checkpoint_dir, trigger, "event_quarantine")


def start_dedup(
    spark, landing_dir, output_dir, checkpoint_dir, horizon: str | None = None, files_per_trigger=1, trigger=None
) -> StreamingQuery:
    """Keep the first delivery of each transaction id; events without an id are all kept.

    Of several deliveries in one trigger the one with the least offset is the
    first. The state of an id holds the trigger that wrote it, so later deliveries
    are known as such whatever their offsets, also after a restart.

    Without ``horizon`` every id seen stays in the state store (exact over the
    whole stream). The ids are kept in RocksDB, so a trigger costs what it adds;
    the in-memory store copies all ids for every trigger.
    With ``horizon`` (for example ``"10 minutes"``) ids are forgotten once the
    arrival-time watermark passes them, bounding state by traffic per horizon.
    """
    valid = valid_events(classified_event_stream(spark, landing_dir, files_per_trigger))
    columns = ["log_offset", "arrival_time", "event_time", "transaction_id", "category", "amount"]
    if horizon:
        keyed = valid.withColumn(
            "_dedup_key", F.coalesce(F.col("transaction_id"), F.concat(F.lit("\u0000offset:"), F.col("log_offset").cast("string")))
        )
        kept = keyed.withWatermark("arrival_time", horizon).dropDuplicatesWithinWatermark(["_dedup_key"])
        return _to_parquet(kept.select(*columns), output_dir, checkpoint_dir, trigger, "dedup_events")

    # Spark records the time of a trigger before it runs it, so a repeated trigger has the same one.
    named = valid.where("transaction_id is not null").withColumn("_now", F.current_timestamp())
    seen = named.groupBy("transaction_id").agg(F.min(F.struct(*columns)).alias("first"), F.min("_now").alias("written"))
    new = seen.where(F.col("written") == F.current_timestamp()).select("first.*")
    kept = new.unionByName(valid.where("transaction_id is null").select(*columns))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.hint("rebalance").write.mode("overwrite").parquet(f"{output_dir}/batch_id={batch_id}")

    with _conf(spark, ROCKSDB_STATE):
        return _per_batch(kept, write, checkpoint_dir, trigger, "dedup_events", mode="update")


def write_risk_profiles(txns: DataFrame, profiles_dir: str) -> None:
    """Card-holder mean spend and merchant fraud rate from the transaction table, written once.

    Micro-batches join these small tables instead of re-aggregating the
    transaction table on every trigger.
    """
    txns.groupBy("user_id").agg(exact_sum("amount").alias("_t"), F.count("amount").alias("_n")).select(
        F.col("user_id").alias("profile_user_id"), mean_of("_t", "_n").alias("user_avg")
    ).write.mode("overwrite").parquet(f"{profiles_dir}/users")
    txns.groupBy("merchant_id").agg(F.avg(F.col("is_fraud").cast("double")).alias("merchant_rate")).select(
        F.col("merchant_id").alias("profile_merchant_id"), "merchant_rate"
    ).write.mode("overwrite").parquet(f"{profiles_dir}/merchants")


def start_risk_scoring(
    spark, landing_dir, profiles_dir, output_dir, checkpoint_dir, files_per_trigger=1, trigger=None
) -> StreamingQuery:
    """Score each valid event against the profiles of :func:`write_risk_profiles`; late events are scored too.

    Card-holder profiles are dealt out and sorted by card holder once and stay
    cached, so a trigger is one job that moves only its own events. Results are
    written per batch id.
    """
    valid = valid_events(classified_event_stream(spark, landing_dir, files_per_trigger))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    users = spark.read.parquet(f"{profiles_dir}/users").repartition(parts, "profile_user_id")
    users = users.sortWithinPartitions("profile_user_id").persist()
    merchants, small = bounded_for_broadcast(spark.read.parquet(f"{profiles_dir}/merchants"))
    if small:
        merchants = F.broadcast(merchants)

    def write(batch: DataFrame, batch_id: int) -> None:
        joined = batch.join(users.hint("merge"), batch["user_id"] == users["profile_user_id"], "left")
        joined = joined.join(merchants, joined["merchant_id"].eqNullSafe(merchants["profile_merchant_id"]), "left")
        scored = joined.select(
            "log_offset",
            "user_id",
            "merchant_id",
            "amount",
            ff.spend_vs_avg("amount", "user_avg").alias("spend_vs_avg"),
            "merchant_rate",
            ff.time_risk_score(ff.is_night("hour_of_day"), ff.is_weekend("day_of_week")).alias("time_risk_score"),
        )
        scored = scored.withColumn("risk_score", ff.fraud_risk_score("spend_vs_avg", "merchant_rate", "time_risk_score"))
        scored.hint("rebalance").write.mode("overwrite").parquet(f"{output_dir}/batch_id={batch_id}")

    return _per_batch(valid, write, checkpoint_dir, trigger, "risk_scoring")


# ---------------------------------------------------------------------------
# Latency


def start_latency_percentiles(
    spark, landing_dir, output_dir, checkpoint_dir, by_category: bool = True, n_max: int = 10_000, files_per_trigger=1, trigger=None
) -> StreamingQuery:
    """Rolling p50/p95/p99 over the latest ``n_max`` events per category (or overall); a row per key update."""
    valid = valid_events(classified_event_stream(spark, landing_dir, files_per_trigger))
    emitted = rolling_latency_percentiles(valid, "category" if by_category else None, n_max)
    return _to_parquet(emitted, output_dir, checkpoint_dir, trigger, "latency_percentiles")


# ---------------------------------------------------------------------------
# Per-trigger health and late events


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hpath = hadoop_path(spark, path)
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def _read_text(spark: SparkSession, path: str) -> str | None:
    if not path_exists(spark, path):
        return None
    fs, hpath = hadoop_path(spark, path)
    stream = fs.open(hpath)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(spark.sparkContext._jvm.java.io.InputStreamReader(stream))
    text = reader.readLine()
    reader.close()
    return text


def start_batch_health(
    spark: SparkSession,
    landing_dir: str,
    health_dir: str,
    late_dir: str,
    checkpoint_dir: str,
    size_seconds: int = 10,
    delay_seconds: int = 5,
    files_per_trigger: int = 1,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Per trigger: rows read, valid, rejected and late; and every late valid event.

    An event of micro-batch k is late when its window ends at or before the
    greatest valid event time of batches up to k - 2, minus the delay: the
    same rule by which Spark's watermark drops rows in the windowed jobs,
    whose late-row filter uses the watermark of the previous batch. The
    running greatest event time is kept per batch id next to the checkpoint
    (one small text file per batch), so a replayed batch sees the same value.
    """
    classified = classified_event_stream(spark, landing_dir, files_per_trigger)
    ledger = f"{checkpoint_dir}/event_time_ledger"
    size_us = size_seconds * 1_000_000
    delay_us = delay_seconds * 1_000_000

    def ledger_max(batch_id: int) -> int | None:
        if batch_id < 0:
            return None
        text = _read_text(spark, f"{ledger}/{batch_id}")
        value = json.loads(text) if text else None
        return value.get("max_event_us") if value else None

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        valid = F.col("reason").isNull()
        event_us = F.unix_micros("event_time")
        window_start_us = F.floor(event_us / F.lit(size_us)) * F.lit(size_us)
        horizon = ledger_max(batch_id - 2)
        if horizon is None:
            late = F.lit(False)
        else:
            late = valid & (window_start_us + F.lit(size_us) <= F.lit(horizon - delay_us))
        flagged = rows.withColumn("_late", late)
        health = flagged.groupBy("ingest_file").agg(
            F.count(F.lit(1)).alias("input_rows"),
            F.sum(F.when(valid, 1).otherwise(0)).cast("bigint").alias("valid_rows"),
            F.sum(F.when(valid, 0).otherwise(1)).cast("bigint").alias("rejected_rows"),
            F.sum(F.when(F.col("_late"), 1).otherwise(0)).cast("bigint").alias("late_rows"),
            F.max(F.when(valid, F.col("event_time"))).alias("max_event_time"),
            F.min(F.when(valid, F.col("arrival_time"))).alias("first_valid_arrival"),
            F.max(F.when(valid, F.col("arrival_time"))).alias("last_valid_arrival"),
        )
        health.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{health_dir}/batch_id={batch_id}"
        )
        flagged.filter(F.col("_late")).select(
            "log_offset",
            "ingest_file",
            "category",
            "event_time",
            F.timestamp_micros(window_start_us.cast("bigint")).alias("window_start"),
            "arrival_time",
        ).write.mode("overwrite").parquet(f"{late_dir}/batch_id={batch_id}")
        batch_max = rows.filter(valid).agg(F.max(event_us).alias("m")).first()["m"]
        previous = ledger_max(batch_id - 1)
        known = [v for v in (batch_max, previous) if v is not None]
        running = max(known) if known else None
        _write_text(spark, f"{ledger}/{batch_id}", json.dumps({"max_event_us": running}))
        rows.unpersist()

    return _per_batch(classified, process, f"{checkpoint_dir}/health", trigger, "batch_health")


# ---------------------------------------------------------------------------
# Run summary


def start_run_summary(
    spark: SparkSession,
    landing_dir: str,
    summary_dir: str,
    checkpoint_dir: str,
    size_seconds: int = 10,
    delay_seconds: int = 5,
    n_max: int = 10_000,
    files_per_trigger: int = 1,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the totals of a run up to date: counts, windows, arrival span and the latest ``n_max`` latencies.

    Each trigger adds its own figures to those of the one before and writes
    them under its batch id, so a replayed trigger counts once. Events are
    late by the rule of :func:`start_batch_health`. Of windows only those that
    can still admit events are remembered one by one. Read the result with
    :func:`read_run_summary`.
    """
    classified = classified_event_stream(spark, landing_dir, files_per_trigger)
    size, delay = size_seconds * 1_000_000, delay_seconds * 1_000_000

    def state(batch_id: int) -> dict:
        text = _read_text(spark, f"{summary_dir}/state/{batch_id}") if batch_id >= 0 else None
        return json.loads(text) if text else {"processed": 0, "rejected": 0, "late": 0, "closed": 0, "open": [], "latest": None, "first": None, "last": None}

    def process(batch: DataFrame, batch_id: int) -> None:
        before, horizon = state(batch_id - 1), state(batch_id - 2)["latest"]
        valid, event, arrival = F.col("reason").isNull(), F.unix_micros("event_time"), F.unix_micros("arrival_time")
        start = (F.floor(event / F.lit(size)) * F.lit(size)).cast("bigint")
        late = valid & (start + F.lit(size) <= F.lit(horizon - delay)) if horizon is not None else F.lit(False)
        rows = batch.select(valid.alias("valid"), late.alias("late"), start.alias("start"), event.alias("event"), arrival.alias("arrival"), "log_offset", latency_ms("arrival_time", "event_time").alias("latency_ms")).persist()
        found = rows.agg(
            F.count_if("valid").alias("processed"),
            F.count_if(~F.col("valid")).alias("rejected"),
            F.count_if("late").alias("late"),
            F.max(F.when(F.col("valid"), F.col("event"))).alias("latest"),
            F.min(F.when(F.col("valid"), F.col("arrival"))).alias("first"),
            F.max(F.when(F.col("valid"), F.col("arrival"))).alias("last"),
            F.collect_set(F.when(F.col("valid") & ~F.col("late"), F.col("start"))).alias("open"),
        ).first()
        newest = rows.where("valid").select("arrival", "log_offset", "latency_ms").orderBy(F.desc("arrival"), F.desc("log_offset")).limit(n_max)
        newest.write.mode("overwrite").parquet(f"{summary_dir}/samples/batch_id={batch_id}")
        rows.unpersist()
        after = {k: before[k] + found[k] for k in ("processed", "rejected", "late")}
        for k, pick in (("latest", max), ("first", min), ("last", max)):
            after[k] = pick((x for x in (before[k], found[k]) if x is not None), default=None)
        windows = set(before["open"]) | set(found["open"])
        # The next trigger judges lateness by the greatest event time before this one.
        done = {w for w in windows if before["latest"] is not None and w + size <= before["latest"] - delay}
        after |= {"closed": before["closed"] + len(done), "open": sorted(windows - done)}
        _write_text(spark, f"{summary_dir}/state/{batch_id}", json.dumps(after))

    return _per_batch(classified, process, checkpoint_dir, trigger, "run_summary")


def read_run_summary(spark: SparkSession, summary_dir: str, size_seconds: int = 10, delay_seconds: int = 5, n_max: int = 10_000) -> DataFrame:
    """One row of totals after the last finished trigger; a run that has seen nothing gives zeros."""
    schema = "total_processed long, total_rejected long, late_dropped long, windows_emitted long, throughput double, p50 double, p95 double, p99 double, sample_count long"
    done = [int(name) for name in list_names(spark, f"{summary_dir}/state") if name.isdigit()]
    if not done:
        return spark.createDataFrame([(0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0, 0)], schema)
    now = json.loads(_read_text(spark, f"{summary_dir}/state/{max(done)}"))
    samples = spark.read.schema("arrival long, log_offset long, latency_ms double, batch_id long").parquet(f"{summary_dir}/samples")
    newest = samples.where(F.col("batch_id") <= max(done)).orderBy(F.desc("arrival"), F.desc("log_offset")).limit(n_max).select("latency_ms").toPandas()["latency_ms"].to_numpy()
    points = percentile_values(newest)
    emitted = now["closed"] + sum(w + size_seconds * 1_000_000 <= now["latest"] - delay_seconds * 1_000_000 for w in now["open"])
    span = (now["last"] - now["first"]) / 1e6 if now["processed"] else 0.0
    row = (now["processed"], now["rejected"], now["late"], emitted, now["processed"] / span if span else 0.0, points["p50"], points["p95"], points["p99"], len(newest))
    return spark.createDataFrame([row], schema)
