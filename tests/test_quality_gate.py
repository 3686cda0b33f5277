"""The gate before the feature job, on the test tables and on rows made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablecheck import assert_same_rows, data_dir, duck_query
from txnscope.plans import quality_gate
from txnscope.sources.schemas import CARD_TXN_COLUMNS, CARD_TXN_SCHEMA
from txnscope.sources.tables import table_path

GOOD = ("TXN0000000001", 1, 5, "Shop", "retail", 9.5, "USD", "US", 0, 12, 3, "2026-02-01 10:00:00")


def changed(**values):
    return tuple(values.get(c, v) for c, v in zip(CARD_TXN_COLUMNS, GOOD))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, scratch, scale):
    tables = data_dir(scale)
    counts = quality_gate.run_quality_gated_job(spark, table_path(tables, "card_txns"), scratch)
    assert min(counts.kept, counts.quarantined, counts.copies) > 0
    assert_same_rows(spark.read.parquet(f"{scratch}/features"), duck_query(quality_gate.QUALITY_GATED_FEATURES_SQL, tables))
    assert_same_rows(quality_gate.read_quarantine(spark, scratch), duck_query(quality_gate.QUARANTINE_SQL, tables))
    # The kept rows pass a second time unchanged.
    again = quality_gate.run_quality_gated_job(spark, f"{scratch}/kept", f"{scratch}/again")
    assert again == quality_gate.GateCounts(counts.kept, counts.kept, 0, 0)
    assert_same_rows(spark.read.parquet(f"{scratch}/again/features"), [tuple(r) for r in spark.read.parquet(f"{scratch}/features").collect()])


def test_faults_are_named_and_copies_counted(spark, scratch):
    bad = [
        changed(amount=None), changed(amount=float("nan")), changed(merchant_name=" \t"), changed(category="Retail"), changed(transaction_id="TXN1"),
        changed(merchant_id=201, timestamp="2026-02-30 10:00:00"), tuple(None for _ in GOOD),
    ]
    good = [GOOD] * 50 + [changed(user_id=2), changed(timestamp="2026-02-01T10:00:00")]
    spark.createDataFrame([*bad, *bad[:1], *good], CARD_TXN_SCHEMA).repartition(4).write.parquet(f"{scratch}/in")
    counts = quality_gate.run_quality_gated_job(spark, f"{scratch}/in", f"{scratch}/out")
    assert counts == quality_gate.GateCounts(read=60, kept=3, quarantined=8, copies=49)
    faults = sorted(r.faults for r in quality_gate.read_quarantine(spark, f"{scratch}/out").collect())
    assert faults == sorted([["amount"]] * 3 + [["merchant_name"], ["category"], ["transaction_id"], ["merchant_id", "timestamp"], CARD_TXN_COLUMNS])


def test_nothing_passes_or_nothing_comes(spark, scratch):
    for name, rows in (("bad", [changed(country="XX")]), ("none", [])):
        spark.createDataFrame(rows, CARD_TXN_SCHEMA).write.parquet(f"{scratch}/{name}")
        counts = quality_gate.run_quality_gated_job(spark, f"{scratch}/{name}", f"{scratch}/{name}-out")
        assert counts == quality_gate.GateCounts(len(rows), 0, len(rows), 0)
        assert spark.read.parquet(f"{scratch}/{name}-out/features").agg(F.count("*")).first()[0] == 0
