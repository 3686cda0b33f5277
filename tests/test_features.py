"""Golden rows for the per-row fraud features, including edges, nulls and odd values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from txnscope.functions.money import exact_sum, half_up_mean_cents
from txnscope.plans.features import FEATURE_COLUMNS, add_fraud_features
from txnscope.sources.schemas import CARD_TXN_SCHEMA
from txnscope.sources.tables import SchemaMismatch, conform_to_schema, conform_transactions


def txn(tid, user, merchant, amount, fraud, hour, day, ts="2024-01-01 00:00:00"):
    return (tid, user, merchant, f"M{merchant}", "grocery", amount, "USD", "US", fraud, hour, day, ts)


EDGE_ROWS = [
    txn("tx1", 1, 10, 9.99, 0, 6, 4),
    txn("tx2", 1, 10, 10.00, 0, 7, 5),
    txn("tx3", 1, 20, 100.00, 1, 22, 6),
    txn("tx4", 2, 20, 99.99, 0, 21, 0),
    txn("tx5", 2, 10, 1000.00, 1, 0, 5),
    txn("tx6", 3, 30, 0.01, 0, 23, 2),
    txn("tx7", 4, 20, 999.99, 0, 12, 3),
    txn("tx8", 4, 30, 50000.00, 0, 12, 6, "2024-01-01T00:00:00.5"),
]

EXPECTED = {
    "tx1": ("micro", 1, 0, 0.249765, 0.328263),
    "tx2": ("small", 0, 1, 0.250015, 0.268338),
    "tx3": ("medium", 1, 1, 2.500146, 1.063377),
    "tx4": ("small", 0, 0, 0.181801, 0.187874),
    "tx5": ("large", 1, 1, 1.818195, 0.858792),
    "tx6": ("micro", 1, 0, 0.909091, 0.392727),
    "tx7": ("medium", 0, 0, 0.039215, 0.145098),
    "tx8": ("large", 0, 1, 1.960785, 0.648235),
}


def features_of(spark, rows):
    raw = spark.createDataFrame(rows, CARD_TXN_SCHEMA)
    return add_fraud_features(conform_transactions(raw))


def test_edge_rows(spark):
    out = {r["transaction_id"]: r for r in features_of(spark, EDGE_ROWS).collect()}
    assert len(out) == 8
    for tid, (band, night, weekend, ratio, score) in EXPECTED.items():
        r = out[tid]
        assert r["amount_bin"] == band
        assert (r["is_night"], r["is_weekend"]) == (night, weekend)
        assert math.isclose(r["spend_vs_avg"], ratio, abs_tol=1e-6)
        assert math.isclose(r["fraud_risk_score"], score, abs_tol=1e-6)
    assert out["tx1"]["user_total_spend"] == 119.99 and out["tx1"]["user_txn_count"] == 3
    assert math.isclose(out["tx4"]["user_avg_spend"], 549.995)
    assert out["tx8"]["user_max_spend"] == 50000.00
    assert math.isclose(out["tx1"]["merchant_avg_amount"], 339.996667, abs_tol=1e-6)
    assert math.isclose(out["tx6"]["merchant_avg_amount"], 25000.005)
    assert out["tx6"]["merchant_fraud_rate"] == 0.0
    assert {r["time_risk_score"] for r in out.values()} <= {0.0, 0.2, 0.4, 0.6}


def test_nulls_and_odd_values(spark):
    rows = [
        txn("n1", 5, 40, None, 0, 12, 1),
        txn("n2", 5, 40, -1.0, 0, 12, 1),
        txn("n3", 5, None, 3.0, 1, 12, 1),
        txn("n4", 5, None, 4.0, 0, 12, 1),
        txn(None, 5, 40, 2.0, 0, 12, 1),
        txn("dup", 6, 41, 0.0, 0, 12, 1),
        txn("dup", 6, 41, 0.0, 0, 12, 1),
    ] + [txn(f"z{i}", 7, 42, 0.0, 0, 12, 1) for i in range(9)] + [txn("zneg", 7, 42, -0.01, 0, 12, 1)]
    out = features_of(spark, rows).collect()
    assert len(out) == len(rows)
    by = {}
    for r in out:
        by.setdefault(r["transaction_id"], []).append(r)
    n1 = by["n1"][0]
    assert n1["amount_bin"] == "large" and n1["amount_log"] is None and n1["spend_vs_avg"] is None
    assert n1["fraud_risk_score"] is None
    assert n1["user_txn_count"] == 4  # the null id row is not counted
    assert by["n2"][0]["amount_bin"] == "micro" and by["n2"][0]["amount_log"] is None
    assert math.isclose(n1["user_avg_spend"], (-1.0 + 3.0 + 4.0 + 2.0) / 4)
    assert by["n3"][0]["merchant_txn_count"] == 2 and by["n3"][0]["merchant_fraud_rate"] == 0.5
    assert len(by["dup"]) == 2 and by["dup"][0]["user_txn_count"] == 2
    # mean of nine zeros and -0.01 plus 0.001 is exactly zero: the ratio is null, not an error
    assert by["zneg"][0]["spend_vs_avg"] is None


def test_no_rows_gives_all_columns(spark):
    out = features_of(spark, [])
    assert out.columns == FEATURE_COLUMNS and out.count() == 0


def test_declared_schema_is_enforced(spark):
    raw = spark.createDataFrame(EDGE_ROWS, CARD_TXN_SCHEMA)
    with pytest.raises(SchemaMismatch):
        conform_to_schema(raw.drop("amount"), CARD_TXN_SCHEMA, "card_txns")
    with pytest.raises(SchemaMismatch):
        conform_to_schema(raw.withColumn("user_id", F.col("user_id").cast("string")), CARD_TXN_SCHEMA, "card_txns")
    widened = conform_to_schema(raw.withColumn("user_id", F.col("user_id").cast("int")), CARD_TXN_SCHEMA, "card_txns")
    assert dict(widened.dtypes)["user_id"] == "bigint"


def test_half_up_cents(spark):
    df = spark.createDataFrame([(1, 0.12), (1, 0.13), (2, 2.67), (2, 2.68), (3, -0.12), (3, -0.13), (4, 1.0)], "k int, amount double")
    got = {
        r["k"]: r["avg"]
        for r in df.groupBy("k").agg(exact_sum("amount").alias("t"), F.count("amount").alias("n"))
        .select("k", half_up_mean_cents("t", "n").alias("avg")).collect()
    }
    assert got == {1: 0.13, 2: 2.68, 3: -0.13, 4: 1.0}
