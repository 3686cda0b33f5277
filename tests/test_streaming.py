"""Streaming jobs on small landing folders built by the tests (one file per trigger)."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from streamkit import land, payload
from txnscope.streaming import jobs

# Window fixture: 10 s windows, 5 s watermark delay; event times are seconds after the epoch.
FILES = [
    [(payload(0, "grocery", 10.00), 1), (payload(4, "grocery", 20.50), 5), (payload(9.999, "travel", 100.00), 11)],
    [(payload(10, "grocery", 5.00), 12), (payload(8, "travel", 50.00), 13), (payload(31, "dining", 7.25), 32)],
    [(payload(35, "dining", 2.75), 36)],
    [(payload(3, "grocery", 999.00), 61), (payload(60, "retail", 1.00), 62)],
]
EXPECTED_WINDOWS = {
    (0, "grocery"): (2, 30.50, 15.25, 20.50),
    (0, "travel"): (2, 150.00, 75.00, 100.00),
    (10, "grocery"): (1, 5.00, 5.00, 5.00),
    (30, "dining"): (2, 10.00, 5.00, 7.25),
}


def _secs(ts: datetime.datetime) -> int:
    return int(ts.replace(tzinfo=datetime.timezone.utc).timestamp())


def _wait(queries):
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        assert q.exception() is None


def _window_rows(df):
    return {
        (_secs(r["window_start"]), r["category"]): (r["count"], r["total"], r["avg"], r["max"]) for r in df.collect()
    }


def test_window_job_drops_late_event_and_holds_open_window(spark, scratch):
    landing = os.path.join(scratch, "landing")
    land(landing, FILES)
    _wait(jobs.start_window_job(spark, landing, f"{scratch}/w", f"{scratch}/q", f"{scratch}/ck"))
    assert _window_rows(spark.read.parquet(f"{scratch}/w")) == EXPECTED_WINDOWS
    assert spark.read.parquet(f"{scratch}/q").count() == 0


def test_late_filter_lags_one_batch(spark, scratch):
    landing = os.path.join(scratch, "landing")
    land(landing, [FILES[0], FILES[1], FILES[3]])
    _wait(jobs.start_window_job(spark, landing, f"{scratch}/w", f"{scratch}/q", f"{scratch}/ck"))
    rows = _window_rows(spark.read.parquet(f"{scratch}/w"))
    assert rows[(0, "grocery")] == (3, 1029.50, 343.17, 999.00)


def test_restart_from_checkpoint_writes_each_row_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    nxt = land(landing, FILES[:2])
    _wait(jobs.start_window_job(spark, landing, f"{scratch}/w", f"{scratch}/q", f"{scratch}/ck"))
    land(landing, FILES[2:], first_index=2, offset_start=nxt)
    _wait(jobs.start_window_job(spark, landing, f"{scratch}/w", f"{scratch}/q", f"{scratch}/ck"))
    out = spark.read.parquet(f"{scratch}/w")
    assert out.count() == len(EXPECTED_WINDOWS)
    assert _window_rows(out) == EXPECTED_WINDOWS


def test_summary_and_records_agree_with_category_windows(spark, scratch):
    landing = os.path.join(scratch, "landing")
    land(landing, FILES)
    _wait(jobs.start_window_summary(spark, landing, f"{scratch}/s", f"{scratch}/ck_s"))
    _wait(jobs.start_window_records(spark, landing, f"{scratch}/r", f"{scratch}/ck_r"))
    summary = {_secs(r["window_start"]): (r["total_txns"], r["total_amount"], r["fraud_count"]) for r in spark.read.parquet(f"{scratch}/s").collect()}
    assert summary == {0: (4, 180.50, 0), 10: (1, 5.00, 0), 30: (2, 10.00, 0)}
    records = {_secs(r["window_start"]): r for r in spark.read.parquet(f"{scratch}/r").collect()}
    assert set(records) == {0, 10, 30}
    first = records[0]
    assert first["window_size_s"] == 10
    assert sum(v["count"] for v in first["categories"].values()) == first["total_txns"] == 4
    assert first["categories"]["travel"]["avg"] == 75.00


def test_quarantine_health_and_late_events(spark, scratch):
    # made-up malformed lines, each one of the reject kinds
    bad = [
        ("{oops", 2),
        ('{"timestamp": "junk", "category": "grocery", "amount": 1.0}', 2),
        ('{"timestamp": "1970-01-01 00:00:01", "amount": 1.0}', 2),
        ('{"timestamp": "1970-01-01 00:00:01", "category": "grocery", "amount": "z"}', 2),
    ]
    files = [FILES[0] + bad, FILES[1], FILES[2], FILES[3]]
    landing = os.path.join(scratch, "landing")
    land(landing, files)
    _wait(jobs.start_quarantine(spark, landing, f"{scratch}/q", f"{scratch}/ck_q"))
    reasons = sorted(r["reason"] for r in spark.read.parquet(f"{scratch}/q").collect())
    assert reasons == ["bad_timestamp", "corrupt", "corrupt", "missing_category"]
    _wait(jobs.start_batch_health(spark, landing, f"{scratch}/h", f"{scratch}/l", f"{scratch}/ck_h"))
    health = {r["ingest_file"]: r for r in spark.read.parquet(f"{scratch}/h").collect()}
    assert [health[f"events-{i:04d}.jsonl"]["input_rows"] for i in range(4)] == [7, 3, 1, 2]
    assert health["events-0000.jsonl"]["rejected_rows"] == 4
    assert health["events-0003.jsonl"]["late_rows"] == 1
    late = spark.read.parquet(f"{scratch}/l").collect()
    assert len(late) == 1 and late[0]["category"] == "grocery" and _secs(late[0]["window_start"]) == 0


def test_dedup_keeps_first_delivery_and_all_idless_events(spark, scratch):
    one = payload(1, "grocery", 5.0, transaction_id="TXN1")
    files = [
        [(one, 1), (payload(2, "travel", 1.0), 2), (one, 3)],
        [(one, 10), (payload(2, "travel", 1.0), 11), (payload(4, "retail", 2.0, transaction_id="TXN2"), 12)],
    ]
    landing = os.path.join(scratch, "landing")
    land(landing, files)
    _wait(jobs.start_dedup(spark, landing, f"{scratch}/d", f"{scratch}/ck"))
    kept = sorted((r["log_offset"], r["transaction_id"]) for r in spark.read.parquet(f"{scratch}/d").collect())
    assert kept == [(0, "TXN1"), (1, None), (4, None), (5, "TXN2")]


def test_running_count_reports_each_trigger(spark, scratch):
    landing = os.path.join(scratch, "landing")
    land(landing, FILES)
    _wait(jobs.start_running_count(spark, landing, f"{scratch}/c", f"{scratch}/ck"))
    counts = sorted((r["batch_id"], r["total_processed"]) for r in spark.read.parquet(f"{scratch}/c").collect())
    assert [c for _, c in counts] == [3, 6, 7, 9]


def test_state_partitions_apply_only_while_starting(spark, scratch):
    landing = os.path.join(scratch, "landing")
    land(landing, FILES[:1])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with jobs.state_partitions(spark, 3):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        query = jobs.start_window_summary(spark, landing, f"{scratch}/s", f"{scratch}/ck")
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    _wait(query)


def test_synthetic_stream_lands_valid_events(spark, scratch):
    from tablecheck import data_dir
    from txnscope.sources.events import classify_events
    from txnscope.sources.tables import read_merchants, table_path
    from txnscope.streaming.synthetic import generate_landing

    merchants = read_merchants(spark, table_path(data_dir("sf0.001"), "merchants"))
    landed = generate_landing(spark, merchants, f"{scratch}/landing", f"{scratch}/ck", total_rows=300, rows_per_second=300)
    out = spark.read.parquet(f"{scratch}/landing")
    assert out.count() == landed >= 300
    reasons = {r["reason"] for r in classify_events(out).select("reason").distinct().collect()}
    assert reasons == {None}
    assert out.filter(~F.col("ingest_file").rlike(r"^events-\d{8}T\d{4}\.jsonl$")).count() == 0


def test_run_summary_after_a_restart(spark, scratch):
    landing = os.path.join(scratch, "landing")
    bad = [("{oops", 2)]  # made up: not a JSON object
    nxt = land(landing, [FILES[0] + bad, FILES[1]])
    _wait(jobs.start_run_summary(spark, landing, f"{scratch}/s", f"{scratch}/ck"))
    land(landing, FILES[2:], first_index=2, offset_start=nxt)
    _wait(jobs.start_run_summary(spark, landing, f"{scratch}/s", f"{scratch}/ck"))
    row = jobs.read_run_summary(spark, f"{scratch}/s").first()
    # Windows 0, 10 and 30 are over by 60 s - 5 s; the last delivery came 61 s after the first one.
    assert row[:4] == (9, 1, 1, 3)
    assert row["throughput"] == pytest.approx(9 / 61)
    # Latencies in order: 1, 1, 1, 1, 1.001, 2, 2, 5, 58 s.
    assert (row["p50"], row["p95"], row["p99"], row["sample_count"]) == (1001.0, 58000.0, 58000.0, 9)


def test_dedup_keeps_the_least_offset_across_files_and_restarts(spark, scratch):
    landing = os.path.join(scratch, "landing")

    def event(name, at):
        return (payload(at, "grocery", 1.0, transaction_id=name), at + 1)

    nxt = land(landing, [[event("a", 1), event("a", 1), event("b", 2)], [event("b", 2), event("c", 3)]])
    _wait(jobs.start_dedup(spark, landing, f"{scratch}/d", f"{scratch}/ck"))
    land(landing, [[event("a", 1), event("d", 4), event("c", 3)]], first_index=2, offset_start=nxt)
    _wait(jobs.start_dedup(spark, landing, f"{scratch}/d", f"{scratch}/ck"))
    kept = sorted((r["transaction_id"], r["log_offset"]) for r in spark.read.parquet(f"{scratch}/d").collect())
    assert kept == [("a", 0), ("b", 2), ("c", 4), ("d", 6)]


def test_risk_scores_use_stored_profiles_also_after_a_restart(spark, scratch):
    landing = os.path.join(scratch, "landing")
    txns = spark.createDataFrame([(1, 5, 4.0, 0), (1, 5, 6.0, 1), (2, 5, 9.0, 0)], "user_id long, merchant_id long, amount double, is_fraud long")
    jobs.write_risk_profiles(txns, f"{scratch}/profiles")

    def event(at, user, merchant):
        return (payload(at, "grocery", 10.0, user_id=user, merchant_id=merchant, hour_of_day=12, day_of_week=2), at + 1)

    nxt = land(landing, [[event(1, 1, 5), event(2, 3, 5)]])
    _wait(jobs.start_risk_scoring(spark, landing, f"{scratch}/profiles", f"{scratch}/r", f"{scratch}/ck"))
    land(landing, [[event(3, 2, 6)]], first_index=1, offset_start=nxt)
    _wait(jobs.start_risk_scoring(spark, landing, f"{scratch}/profiles", f"{scratch}/r", f"{scratch}/ck"))
    got = {r["log_offset"]: (r["spend_vs_avg"], r["merchant_rate"]) for r in spark.read.parquet(f"{scratch}/r").collect()}
    assert got == {0: (10 / 5.001, pytest.approx(1 / 3)), 1: (None, pytest.approx(1 / 3)), 2: (10 / 9.001, None)}


def test_dedup_does_not_need_rising_offsets(spark, scratch):
    landing = os.path.join(scratch, "landing")
    event = lambda name, second: (payload(second, "grocery", 1.0, **({"transaction_id": name} if name else {})), second)
    land(landing, [[event("a", 1), event("a", 2), event(None, 3)]], offset_start=100)
    _wait(jobs.start_dedup(spark, landing, f"{scratch}/out", f"{scratch}/ck"))
    # After a restart, files with lower offsets bring a new id, an event without one, and one more delivery of the first id.
    land(landing, [[event("b", 5), event("a", 6), event(None, 7)], [event("b", 8), event("c", 9)]], first_index=1, offset_start=10)
    _wait(jobs.start_dedup(spark, landing, f"{scratch}/out", f"{scratch}/ck"))
    rows = spark.read.parquet(f"{scratch}/out").select("log_offset", "transaction_id").collect()
    assert sorted(map(tuple, rows)) == [(10, "b"), (12, None), (14, "c"), (100, "a"), (102, None)]


def test_rows_of_one_landed_file_are_parsed_by_several_tasks(spark, scratch):
    from txnscope.streaming.source import classified_event_stream

    landing = os.path.join(scratch, "landing")
    land(landing, [[(payload(i, "grocery", 1.0), i) for i in range(200)]])
    with jobs.state_partitions(spark, 4):
        parsed = classified_event_stream(spark, landing).groupBy(F.spark_partition_id().alias("task")).count()
        _wait(jobs._per_batch(parsed, lambda batch, i: batch.write.parquet(f"{scratch}/out/{i}"), f"{scratch}/ck", None, "tasks", "complete"))
    assert spark.read.parquet(f"{scratch}/out/0").count() == 4
    assert spark.conf.get(jobs.CHECKPOINT_FILE_MANAGER, None) is None


def test_dedup_does_not_copy_its_ids_for_every_trigger(spark, scratch):
    landing = os.path.join(scratch, "landing")
    land(landing, [[(payload(1, "grocery", 1.0, transaction_id="a"), 2)]])
    query = jobs.start_dedup(spark, landing, f"{scratch}/out", f"{scratch}/ck")
    _wait(query)
    assert any("rocksdb" in name for name in query.lastProgress["stateOperators"][0]["customMetrics"])


def test_risk_scoring_takes_few_jobs_a_trigger(spark, scratch):
    landing = os.path.join(scratch, "landing")
    txns = spark.createDataFrame([(1, 5, 4.0, 0)], "user_id long, merchant_id long, amount double, is_fraud long")
    jobs.write_risk_profiles(txns, f"{scratch}/profiles")
    land(landing, [[(payload(i, "grocery", 10.0, user_id=1, merchant_id=5), i)] for i in range(4)])
    query = jobs.start_risk_scoring(spark, landing, f"{scratch}/profiles", f"{scratch}/out", f"{scratch}/ck")
    _wait(query)
    assert spark.read.parquet(f"{scratch}/out").count() == 4
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId))) <= 2 + 4 * 5


def test_a_large_synthetic_log_lands_in_minutes():
    from txnscope.streaming.synthetic import landing_rate

    assert landing_rate(60_000) == 2000
    assert landing_rate(36_000_000) * 120 >= 36_000_000
