"""The event stream source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnscope.sources.events import classify_events
from txnscope.sources.schemas import EVENT_LOG_SCHEMA


def read_event_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Stream the landing folder, oldest file first, ``files_per_trigger`` files per micro-batch.

    Spark's file source orders files by modification time, so files must be
    landed in arrival order. Partition folders such as ``ingest_file=<name>``
    are discovered and fill the column of that name.
    """
    return (
        spark.readStream.schema(EVENT_LOG_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing_dir)
    )


def classified_event_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """The stream with each row's validation reason (null when valid) and typed payload fields.

    A landed file is often too small for Spark to split, so its rows are dealt
    out first: parsing payloads is most of a large trigger's work.
    """
    landed = read_event_stream(spark, landing_dir, files_per_trigger)
    return classify_events(landed.repartition(spark.sparkContext.defaultParallelism, "log_offset"))
