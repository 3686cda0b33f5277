"""Features that know only earlier transactions, on small made-up rows and on the test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablecheck import assert_same_rows, data_dir, duck_query
from txnscope.operators import earlier
from txnscope.plans import training
from txnscope.plans.features import FEATURE_COLUMNS
from txnscope.sources.tables import read_conformed_txns, table_path

#: Key, second and amount: a busy key, ties, a null key, rows without time or amount, and repeated rows.
ROWS = [(1, i // 3, float(i % 11)) for i in range(600)]
ROWS += [(2, 5, 1.5), (2, 5, 1.5), (2, 5, 2.5), (2, 6, None), (2, 9, 4.0), (None, 3, 1.0), (None, 3, 1.0), (None, 8, 2.0)]
ROWS += [(1, None, 7.0), (1, None, 7.0), (3, None, None)]


@pytest.mark.parametrize("shares", [1, 4, 50])
def test_earlier_rows_equal_brute_force(spark, shares):
    rows = spark.createDataFrame(ROWS, "key long, second long, amount double").withColumn("at", F.timestamp_seconds("second")).repartition(5)
    got = earlier.with_earlier(rows, "key", "at", {"total": F.col("amount").cast("decimal(18,2)"), "n": F.lit(1)}, {"most": F.col("amount")}, shares)
    expected = []
    for key, second, amount in ROWS:
        before = [a for k, s, a in ROWS if k == key and None not in (s, second) and s < second]
        amounts = [a for a in before if a is not None]
        expected.append((key, second, amount, float(sum(amounts)), len(before), max(amounts, default=None)))
    assert_same_rows(got.select("key", "second", "amount", F.col("total").cast("double"), "n", "most"), expected)


def test_busy_keys_are_cut_into_even_ranges(spark):
    rows = spark.range(10_000).select((F.col("id") % 2 * F.col("id")).alias("key"), (F.col("id") * 1_000_000).alias("_at"))
    busy = earlier.busy_keys(rows, "key", 10)
    assert [r[0] for r in busy.collect()] == [0]
    largest = earlier._in_ranges(rows, "key", busy).where("key = 0").groupBy("_range").count().agg(F.max("count")).first()[0]
    assert largest <= 10_000 / 10 / earlier.RANGES_PER_SHARE + 1
    assert earlier.busy_keys(rows.where("key > 0"), "key", 10) is None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_point_in_time_job_matches_reference_sql(spark, scale):
    result = training.point_in_time_feature_job_query(spark, data_dir(scale))
    assert result.columns == FEATURE_COLUMNS
    assert_same_rows(result, duck_query(training.POINT_IN_TIME_FEATURES_SQL, data_dir(scale)))


def test_later_rows_and_the_own_label_change_nothing(spark, small_dir):
    txns = read_conformed_txns(spark, table_path(small_dir, "card_txns"))
    instant = F.lit("2026-02-15 00:00:00").cast("timestamp")
    whole = training.add_point_in_time_features(txns).where(F.col("timestamp") < instant)
    past = training.add_point_in_time_features(txns.where(F.col("timestamp") < instant))
    assert_same_rows(past, [tuple(r) for r in whole.collect()])
    last = txns.agg(F.max("timestamp")).first()[0]
    flipped = txns.withColumn("is_fraud", F.when(F.col("timestamp") == last, 1 - F.col("is_fraud")).otherwise(F.col("is_fraud")))
    assert_same_rows(training.add_point_in_time_features(flipped).drop("is_fraud"), [tuple(r) for r in training.add_point_in_time_features(txns).drop("is_fraud").collect()])
