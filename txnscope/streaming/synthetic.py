"""An endless synthetic transaction event stream for load tests of the stream jobs.

Spark's ``rate`` source emits ``rows_per_second`` rows stamped with the
generation clock; each row becomes one delivery with the event log's
columns: ``log_offset`` is the rate counter, ``arrival_time`` and the
payload's ``timestamp`` come from the generation clock, and the payload is
a JSON object with the 12 transaction keys drawn as in
:mod:`txnscope.plans.synthetic`. Written with ``partitionBy("ingest_file")``
into a folder, the output is a landing folder the other stream jobs read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnscope.operators.group_stats import bounded_for_broadcast
from txnscope.functions.time import utc_text
from txnscope.plans.synthetic import transaction_columns
from txnscope.sources.schemas import CARD_TXN_COLUMNS


def synthetic_event_stream(
    spark: SparkSession, merchant_names: DataFrame, rows_per_second: int = 1000, seed: int = 42, num_partitions: int | None = None
) -> DataFrame:
    """Streaming DataFrame of synthetic deliveries: log_offset, ingest_file, arrival_time, payload."""
    reader = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second)
    if num_partitions:
        reader = reader.option("numPartitions", num_partitions)
    ticks = reader.load().withColumnRenamed("timestamp", "generated_at")
    event_seconds = F.unix_micros("generated_at") / F.lit(1_000_000)
    cols = transaction_columns(F.col("value"), seed, F.floor(event_seconds))
    # the payload carries the generation time to the microsecond, in UTC
    micros = F.lpad(F.pmod(F.unix_micros("generated_at"), F.lit(1_000_000)).cast("string"), 6, "0")
    cols["timestamp"] = F.concat(F.regexp_replace(cols["timestamp"], " ", "T"), F.lit("."), micros)
    drawn = ticks.select("value", "generated_at", *[expr.alias(name) for name, expr in cols.items()])
    names, small = bounded_for_broadcast(merchant_names.select(F.col("merchant_id").alias("_mid"), "merchant_name"))
    if small:
        names = F.broadcast(names)
    joined = drawn.join(names, drawn["merchant_id"] == names["_mid"], "left")
    return joined.select(
        F.col("value").alias("log_offset"),
        F.concat(
            F.lit("events-"), F.regexp_replace(F.regexp_replace(F.substring(utc_text(F.floor(event_seconds)), 1, 16), " ", "T"), "[-:]", ""), F.lit(".jsonl")
        ).alias("ingest_file"),
        F.col("generated_at").alias("arrival_time"),
        F.to_json(F.struct(*CARD_TXN_COLUMNS)).alias("payload"),
    )


def start_synthetic_landing(
    spark: SparkSession,
    merchant_names: DataFrame,
    landing_dir: str,
    checkpoint_dir: str,
    rows_per_second: int = 1000,
    seed: int = 42,
    trigger_seconds: int = 1,
) -> StreamingQuery:
    """Generate deliveries continuously into a landing folder, one sub-folder per arrival minute."""
    events = synthetic_event_stream(spark, merchant_names, rows_per_second, seed)
    return (
        events.writeStream.queryName(f"synthetic_landing_{uuid.uuid4().hex[:8]}")
        .format("parquet")
        .partitionBy("ingest_file")
        .option("path", landing_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(processingTime=f"{trigger_seconds} seconds")
        .start()
    )


def generate_landing(
    spark: SparkSession,
    merchant_names: DataFrame,
    landing_dir: str,
    checkpoint_dir: str,
    total_rows: int,
    rows_per_second: int = 1000,
    seed: int = 42,
    poll_seconds: float = 0.5,
) -> int:
    """Run the synthetic stream until at least ``total_rows`` deliveries have landed; returns the count landed."""
    import time

    query = start_synthetic_landing(spark, merchant_names, landing_dir, checkpoint_dir, rows_per_second, seed)
    # Progress reports are kept for a while only, so each batch is noted as it comes.
    landed: dict[int, int] = {}

    def note() -> None:
        landed.update((p["batchId"], p["numInputRows"]) for p in query.recentProgress)

    try:
        while sum(landed.values()) < total_rows:
            if query.exception() is not None:
                raise RuntimeError(str(query.exception()))
            time.sleep(poll_seconds)
            note()
    finally:
        query.stop()
    note()
    return sum(landed.values())


def landing_rate(total_rows: int, least: int = 2000, seconds: int = 120) -> int:
    """Rows per second that land ``total_rows`` in about ``seconds``, and ``least`` for a small total."""
    return max(least, -(-total_rows // seconds))


def synthetic_stream_query(spark: SparkSession, tables_dir: str, rows_per_second: int = 2000) -> DataFrame:
    """Land as many synthetic deliveries as the given event log holds, at a set rate.

    The rate is ``rows_per_second``, or for a large log the one that lands it in two minutes.

    Merchant names come from the given directory; the landed folder is read back.
    """
    from txnscope.session import fresh_dir
    from txnscope.sources.tables import read_event_log, read_merchants, table_path

    target = read_event_log(spark, table_path(tables_dir, "event_log")).count()
    merchants = read_merchants(spark, table_path(tables_dir, "merchants"))
    run = fresh_dir(spark, "synthetic_stream")
    generate_landing(spark, merchants, f"{run}/landing", f"{run}/checkpoint", target, landing_rate(target, rows_per_second))
    return spark.read.parquet(f"{run}/landing").select("log_offset", "ingest_file", "arrival_time", "payload")
