"""Operators checked against brute force on rows the tests build."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from txnscope.operators.ranking import exact_percentiles, top_k, with_positions, with_tiles
from txnscope.plans.reports import fraud_score_auc


def brute_pick(values, pct):
    ordered = sorted(values)
    return ordered[len(ordered) * pct // 100]


@pytest.mark.parametrize(
    "values,expected",
    [
        ([], (0.0, 0.0, 0.0, 0)),
        ([7.0], (7.0, 7.0, 7.0, 1)),
        ([1.0, 2.0], (2.0, 2.0, 2.0, 2)),
        ([float(i) for i in range(1, 101)], (51.0, 96.0, 100.0, 100)),
    ],
)
def test_percentile_indexes(spark, values, expected):
    df = spark.createDataFrame([(v,) for v in values], "latency_ms double")
    row = exact_percentiles(df, "latency_ms", {"p50": 50, "p95": 95, "p99": 99}).collect()
    assert len(row) == 1
    assert tuple(row[0]) == expected


def test_grouped_percentiles_with_a_dominant_group_and_ties(spark):
    rng = random.Random(7)
    rows = [("hot", float(rng.randint(0, 50))) for _ in range(3000)]
    rows += [("cold", float(rng.randint(0, 1000))) for _ in range(97)] + [(None, 5.0), (None, 1.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in exact_percentiles(df, "v", {"p50": 50, "p95": 95, "p99": 99}, ["g"]).collect()}
    for g in ("hot", "cold", None):
        vals = [v for k, v in rows if k == g]
        assert got[g]["sample_count"] == len(vals)
        assert (got[g]["p50"], got[g]["p95"], got[g]["p99"]) == tuple(brute_pick(vals, p) for p in (50, 95, 99))


def test_positions_are_a_permutation_in_order(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", "c"]), rng.randint(0, 20)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "g string, v int")
    placed = with_positions(df, [F.col("v").asc()], ["g"], num_partitions=7).collect()
    for g in "abc":
        mine = sorted((r["position"], r["v"]) for r in placed if r["g"] == g)
        assert [p for p, _ in mine] == list(range(len(mine)))
        assert [v for _, v in mine] == sorted(v for k, v in rows if k == g)


def test_top_k_ranks(spark):
    df = spark.createDataFrame([(i, float(i % 10)) for i in range(100)], "id int, score double")
    out = top_k(df, [F.col("score").desc(), F.col("id").asc()], 5).collect()
    assert [r["rank"] for r in out] == [1, 2, 3, 4, 5]
    assert [r["id"] for r in out] == [9, 19, 29, 39, 49]


def test_auc_against_pair_counting(spark):
    rng = random.Random(11)
    rows = []
    for i in range(300):
        amount = round(rng.choice([5.0, 10.0, 50.0, 80.0, 400.0]), 2)
        rows.append((f"t{i}", i % 13, i % 4, "m", "grocery", amount, "USD", "US", int(rng.random() < 0.2), rng.randint(0, 23), rng.randint(0, 6), "2024-01-01 00:00:00"))
    from txnscope.plans.features import scored_transactions
    from txnscope.sources.schemas import CARD_TXN_SCHEMA

    txns = spark.createDataFrame(rows, CARD_TXN_SCHEMA)
    scored = [(r["fraud_risk_score"], r["is_fraud"]) for r in scored_transactions(txns).collect()]
    pos = [s for s, y in scored if y == 1]
    neg = [s for s, y in scored if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    got = fraud_score_auc(txns).collect()[0]
    assert (got["positives"], got["negatives"]) == (len(pos), len(neg))
    assert abs(got["auc"] - wins / (len(pos) * len(neg))) < 1e-9


def test_hot_key_split_join_equals_plain_join(spark):
    from txnscope.operators.group_stats import ROWS_COL, attach, attach_splitting_hot_keys

    # one key owns a third of the rows; null keys form a group of their own
    rows = [(i, 1 if i % 3 == 0 else (None if i % 50 == 1 else i % 40)) for i in range(3000)]
    df = spark.createDataFrame(rows, "rid int, k int")
    stats = df.groupBy("k").agg(F.count(F.lit(1)).alias(ROWS_COL), F.min("rid").alias("first_rid"))
    split = attach_splitting_hot_keys(df, stats, "k", hot_share_divisor=8)
    plain = attach(df, stats, "k").drop(ROWS_COL)
    assert split.count() == len(rows)
    assert sorted(map(tuple, split.select("rid", "k", "first_rid").collect())) == sorted(
        map(tuple, plain.select("rid", "k", "first_rid").collect())
    )


@pytest.mark.parametrize("accuracy", [10_000, 20])
def test_tiles_equal_a_full_sort(spark, accuracy):
    # Many equal values lie across the cuts; a coarse sketch puts brackets in wrong places.
    rows = [(i, float(i * 7919 % 1000 if i % 3 else 500)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, v double").repartition(6)
    order = sorted(rows, key=lambda r: (r[1], -r[0]))
    for tiles in (1, 7, 10):
        expected = {r[0]: -(-(i + 1) * tiles // len(rows)) for i, r in enumerate(order)}
        assert {r.id: r.tile for r in with_tiles(df, "v", [F.col("id").desc()], tiles, accuracy=accuracy).collect()} == expected
    few = with_tiles(df.where("id < 3"), "v", [F.col("id").desc()], 10)
    assert sorted(r.tile for r in few.collect()) == [4, 7, 10]
    assert with_tiles(df.where("id < 0"), "v", [], 10).count() == 0


def test_tiles_sort_only_rows_near_cuts(spark, monkeypatch):
    from txnscope.operators import ranking

    seen = []
    monkeypatch.setattr(ranking, "with_positions", lambda df, *a, f=ranking.with_positions: seen.append(df.count()) or f(df, *a))
    with_tiles(spark.range(100_000).withColumn("v", F.rand(3)), "v", [], 10).count()
    assert 0 < seen[0] < 1500
