"""Compromised merchants, feature drift and profile versions: small made-up tables with worked-out results, and reference SQL."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tablecheck import assert_same_rows, data_dir, duck_query
from txnscope.plans import monitoring
from txnscope.sources.schemas import CARD_TXN_SCHEMA
from txnscope.sources.tables import conform_transactions


def _txns(spark, rows):
    """Made-up transactions from (user, merchant, amount, is_fraud, timestamp)."""
    full = [("TXN0000000001", u, m, "Shop", "retail", a, "USD", "US", f, 12, 0, t) for u, m, a, f, t in rows]
    return spark.createDataFrame(full, CARD_TXN_SCHEMA)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "query,sql",
    [
        (monitoring.common_point_of_purchase_query, monitoring.COMMON_POINT_OF_PURCHASE_SQL),
        (monitoring.feature_drift_query, monitoring.FEATURE_DRIFT_SQL),
        (monitoring.user_profile_history_query, monitoring.USER_PROFILE_HISTORY_SQL),
    ],
)
def test_matches_reference_sql(spark, query, sql, scale):
    tables = data_dir(scale)
    assert_same_rows(query(spark, tables), duck_query(sql, tables))


def test_only_visits_before_the_first_fraud_count(spark):
    rows = [
        (1, 5, 1.0, 0, "2026-02-01 10:00:00"),
        (1, 5, 1.0, 0, "2026-02-01 10:00:00"),
        (1, 6, 1.0, 0, "2026-02-02 10:00:00"),
        (1, None, 1.0, 1, "2026-02-02T10:00:00"),
        (2, 5, 1.0, 0, "2026-02-03 10:00:00"),
        (2, 6, 1.0, 0, "2026-02-03 10:00:00"),
    ]
    found = monitoring.common_point_of_purchase(conform_transactions(_txns(spark, rows)))
    assert_same_rows(found, [(5, 2, 1, 0.5, 1.0), (6, 1, 0, 0.0, 0.0)])


def test_drift_of_equal_and_of_empty_sides(spark):
    txns = _txns(spark, [(1, 5, None, 0, "2026-02-01 10:00:00"), (1, None, 5.0, 1, "2026-02-01 10:00:00")])
    same = {r.feature: (r.table_values, r.event_values, r.psi) for r in monitoring.feature_drift(txns, txns).collect()}
    assert same["merchant_id"] == (2, 2, 0.0) and same["category"] == (1, 1, 0.0) and len(same) == 8
    none = monitoring.feature_drift(txns, txns.where(F.lit(False))).collect()
    assert len(none) == 8 and all(r.psi is None and r.event_values == 0 for r in none)
    assert monitoring.feature_drift(txns.limit(0), txns.limit(0)).count() == 8


def test_profiles_as_of_a_date(spark):
    rows = [(1, 5, 2.5, 0, "2026-02-03 00:00:00"), (1, 5, None, 0, "2026-02-01 23:59:59"), (2, 5, 1.0, 0, "2026-02-04 10:00:00")]
    history = monitoring.user_profile_history(conform_transactions(_txns(spark, rows)))
    day = lambda n: datetime.date(2026, 2, n)
    assert_same_rows(monitoring.profiles_as_of(history, day(2)), [(1, day(1), day(3), 1, None, None, None)])
    assert_same_rows(monitoring.profiles_as_of(history, day(4)), [(1, day(3), None, 2, 2.5, 2.5, 2.5), (2, day(4), None, 1, 1.0, 1.0, 1.0)])
