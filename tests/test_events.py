"""Payload validation on lines the tests build (malformed ones on purpose)."""

from __future__ import annotations

import datetime

import pytest

from txnscope.sources.events import classify_events

GOOD = (
    '{"transaction_id": "TXN1", "user_id": 1, "merchant_id": 2, "merchant_name": "Café Üml", '
    '"category": "dining", "amount": 12.5, "currency": "EUR", "country": "DE", "is_fraud": 0, '
    '"hour_of_day": 3, "day_of_week": 1, "timestamp": "%s"}'
)

# Each line below is made up for the test; several are deliberately broken.
CASES = [
    (GOOD % "2026-03-02T00:00:01.123456", None),
    (GOOD % "2026-03-02 00:00:01", None),
    ('{"timestamp": "2026-03-02T00:00:01.5", "category": "travel", "amount": 3}', None),
    ("{oops", "corrupt"),
    ("", "corrupt"),
    ("null", "corrupt"),
    ("[1, 2, 3]", "corrupt"),
    ('{"timestamp": "2026-03-02 00:00:01", "category": "travel", "amount": "z"}', "corrupt"),
    ('{"timestamp": "2026-03-02 00:00:01", "category": "travel", "amount": ""}', "corrupt"),
    ('{"timestamp": "2026-03-02 00:00:01", "category": 7, "amount": 1.0}', "corrupt"),
    ('{"timestamp": "2026-03-02 00:00:01", "category": "travel", "amount": 1.0, "user_id": 1.5}', "corrupt"),
    ('{"timestamp": "2026-03-02 00:00:01", "category": "travel", "amount": 1.0} trailing', "corrupt"),
    (GOOD % "2026-03-02 00:00:01" + "\t\n ", None),
    (GOOD % "2026-03-02 00:00:01" + " " + GOOD % "2026-03-02 00:00:01", "corrupt"),
    (GOOD % "2026-03-02 00:00:01" + "," + GOOD % "2026-03-02 00:00:01", "corrupt"),
    (GOOD % "2026-03-02 00:00:01" + "}", "corrupt"),
    (GOOD % "2026-03-02 00:00:01" + " junk}", "corrupt"),
    ("{}", "bad_timestamp"),
    ('{"timestamp": "junk", "category": "travel", "amount": 1.0}', "bad_timestamp"),
    ('{"timestamp": null, "category": "travel", "amount": 1.0}', "bad_timestamp"),
    ('{"timestamp": "2026-02-30 00:00:01", "category": "travel", "amount": 1.0}', "bad_timestamp"),
    ('{"timestamp": "2026-03-02T00:00:01.1234567", "category": "travel", "amount": 1.0}', "bad_timestamp"),
    ('{"timestamp": "2026-03-02 00:00:01", "amount": 1.0}', "missing_category"),
    ('{"timestamp": "2026-03-02 00:00:01", "category": null, "amount": 1.0}', "missing_category"),
    ('{"timestamp": "2026-03-02 00:00:01", "category": "travel"}', "missing_amount"),
    ('{"timestamp": "2026-03-02 00:00:01", "category": "travel", "amount": null}', "missing_amount"),
]


@pytest.fixture(scope="module")
def classified(spark):
    arrival = datetime.datetime(2026, 3, 2, 0, 0, 2)
    rows = [(i, "events-0.jsonl", arrival, text) for i, (text, _) in enumerate(CASES)]
    log = spark.createDataFrame(rows, "log_offset bigint, ingest_file string, arrival_time timestamp, payload string")
    return {r["log_offset"]: r for r in classify_events(log).collect()}


def test_reasons(classified):
    assert len(classified) == len(CASES)
    for i, (_, reason) in enumerate(CASES):
        assert classified[i]["reason"] == reason, CASES[i][0]


def test_typed_fields_and_utc_time(classified):
    good = classified[0]
    assert good["merchant_name"] == "Café Üml" and good["amount"] == 12.5 and good["user_id"] == 1
    assert good["event_time"] == datetime.datetime(2026, 3, 2, 0, 0, 1, 123456)
    partial = classified[2]
    assert partial["is_fraud"] is None and partial["amount"] == 3.0


def test_known_fields_are_read_together(spark):
    """Reading each field by itself takes longer than parsing the payload."""
    log = spark.createDataFrame([], "log_offset bigint, ingest_file string, arrival_time timestamp, payload string")
    plan = classify_events(log)._jdf.queryExecution().analyzed().toString()
    assert 0 < plan.count("variant_get(") <= 4
