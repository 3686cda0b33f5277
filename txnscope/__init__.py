"""txnscope: card-transaction analytics on Spark.

Batch: conform the card transaction table, append fraud-risk features, build
profiles and reports. Events: validate the raw delivery log, aggregate
event-time windows, measure delivery latency. Streaming: the same window and
latency logic as Structured Streaming jobs with watermarks and checkpoints.

Every public function takes and returns DataFrames (or starts streaming
queries); nothing collects table-sized data to the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
