"""Features of the fraud classifier on a few rows."""

from __future__ import annotations

from txnscope.plans.model import training_features


def test_features_come_from_other_training_rows(spark):
    schema = "transaction_id string, user_id long, merchant_id long, timestamp string, split string, is_fraud long, amount double, hour_of_day long, day_of_week long"
    rows = [
        ("a", 1, 5, "2026-02-01", "train", 1, 10.0, 12, 2),
        ("b", 1, 5, "2026-02-02", "train", 0, 30.0, 12, 2),
        ("c", 1, 5, "2026-02-09", "test", 1, 500.0, 12, 2),
        ("d", 2, 6, "2026-02-02", "train", 1, 7.0, 12, 2),
    ]
    got = {r["transaction_id"]: r for r in training_features(spark.createDataFrame(rows, schema)).collect()}
    assert {k: r["merchant_train_fraud_rate"] for k, r in got.items()} == {"a": 0.0, "b": 1.0, "c": 0.5, "d": None}
    assert (got["c"]["user_txn_count"], got["c"]["spend_vs_avg"]) == (2, 500 / 20.001)
