"""Jobs that write: round trips, file bounds, partitions, idempotent merges; plus synthetic data and sketches."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tablecheck import data_dir
from txnscope.plans import events, features, model, profiles, reports, synthetic
from txnscope.sources.tables import read_card_txns, read_conformed_txns, read_merchants, table_path


def _parquet_files(folder):
    for root, _, names in os.walk(folder):
        for name in names:
            if name.endswith(".parquet"):
                yield os.path.join(root, name)


def test_bounded_rewrite_round_trip(spark, scratch):
    txns = read_card_txns(spark, table_path(data_dir("odd"), "card_txns"))
    out = os.path.join(scratch, "bounded")
    features.write_bounded_files(txns, out, max_rows=1000)
    counts = [pq.ParquetFile(p).metadata.num_rows for p in _parquet_files(out)]
    assert counts and max(counts) <= 1000 and min(counts) > 0
    back = read_card_txns(spark, out)
    assert back.exceptAll(txns).count() == 0 and txns.exceptAll(back).count() == 0


def test_features_by_date_folders(spark):
    out = features.features_by_date_query(spark, data_dir("sf0.001"))
    dates = [r["event_date"] for r in out.select("event_date").distinct().collect()]
    one = dates[0]
    assert out.filter(F.col("event_date") == one).filter(F.to_date("timestamp") != one).count() == 0
    assert out.count() == read_card_txns(spark, table_path(data_dir("sf0.001"), "card_txns")).count()


def test_profile_merge_is_idempotent_and_split_independent(spark, scratch):
    txns = read_conformed_txns(spark, table_path(data_dir("odd"), "card_txns"))
    once = os.path.join(scratch, "once")
    want = profiles.merge_user_profiles(spark, txns, once)
    twice = profiles.merge_user_profiles(spark, txns, once)
    split = os.path.join(scratch, "split")
    early = txns.filter(F.col("timestamp") < F.lit("2026-02-15").cast("timestamp"))
    rest = txns.exceptAll(early)
    profiles.merge_user_profiles(spark, early, split)
    profiles.merge_user_profiles(spark, rest, split)
    merged = profiles.merge_user_profiles(spark, early, split)
    cols = ["user_id", "txn_count", "total_spend", "max_spend", "last_seen"]
    for other in (twice, merged):
        assert other.select(cols).exceptAll(want.select(cols)).count() == 0
        assert want.select(cols).exceptAll(other.select(cols)).count() == 0
    assert want.groupBy("user_id").count().filter("count > 1").count() == 0


def test_small_profile_merge_reads_only_its_buckets(spark, scratch):
    txns = read_conformed_txns(spark, table_path(data_dir("sf0.001"), "card_txns"))
    target = os.path.join(scratch, "profiles")
    before = profiles.merge_user_profiles(spark, txns.where("user_id != 1001"), target, buckets=8).count()
    one = txns.where("user_id = 1001")
    own = f"bucket={one.select(profiles._bucket_of('user_id', 8)).first()[0]}"
    # All files of other buckets are made unreadable on purpose, and the contents put back afterwards.
    others = {p: open(p, "rb").read() for p in _parquet_files(target) if "bucket=" in p and own not in p}
    assert len({os.path.basename(os.path.dirname(p)) for p in others}) == 7
    checksums = {p: os.path.join(os.path.dirname(p), f".{os.path.basename(p)}.crc") for p in others}
    for path in others:
        os.rename(checksums[path], checksums[path] + ".aside")
        with open(path, "wb") as file:
            file.write(b"unreadable")
    profiles.merge_user_profiles(spark, one, target)
    for path, data in others.items():
        with open(path, "wb") as file:
            file.write(data)
    after = profiles.current_profiles(spark, target)
    assert after.count() == before + 1
    whole = profiles.merge_user_profiles(spark, txns, os.path.join(scratch, "whole"))
    assert after.exceptAll(whole).count() == whole.exceptAll(after).count() == 0


def test_profile_merge_of_nothing(spark, scratch):
    txns = read_conformed_txns(spark, table_path(data_dir("sf0.001"), "card_txns"))
    assert profiles.merge_user_profiles(spark, txns.where("user_id < 0"), scratch).count() == 0
    assert profiles.merge_user_profiles(spark, txns, scratch).count() == txns.where("transaction_id is not null").select("user_id").distinct().count()


def test_synthetic_distribution_and_partition_independence(spark):
    merchants = read_merchants(spark, table_path(data_dir("sf0.001"), "merchants"))
    a = synthetic.synthetic_transactions(spark, 200_000, merchants, seed=42, num_partitions=3)
    b = synthetic.synthetic_transactions(spark, 200_000, merchants, seed=42, num_partitions=11)
    assert a.exceptAll(b).count() == 0
    bins = {r["b"]: r["count"] / 200_000 for r in a.groupBy(features.ff.amount_bin("amount").alias("b")).count().collect()}
    for band, share in {"micro": 0.212, "small": 0.557, "medium": 0.219, "large": 0.012}.items():
        assert abs(bins[band] - share) < 0.005
    median = a.agg(F.percentile_approx("amount", 0.5, 10000)).first()[0]
    assert abs(median - 33.12) < 1.0
    fraud = a.agg(F.avg("is_fraud")).first()[0]
    assert abs(fraud - 0.02) < 0.002
    assert a.filter(F.col("merchant_name").isNull()).count() == 0


def test_quality_checks_against_brute_force(spark):
    txns = read_card_txns(spark, table_path(data_dir("odd"), "card_txns"))
    got = {r["column_name"]: r for r in reports.transaction_quality_checks(txns).collect()}
    rows = txns.collect()
    assert len(got) == 12
    assert got["amount"]["null_rows"] == sum(r["amount"] is None for r in rows)
    bad_amount = sum(r["amount"] is not None and not (0.01 <= r["amount"] <= 50000) for r in rows)
    assert got["amount"]["out_of_domain"] == bad_amount
    assert got["category"]["out_of_domain"] == sum(
        r["category"] is not None and r["category"] not in reports.CATEGORIES for r in rows
    )


def test_sketch_queries_within_their_bounds(spark):
    folder = data_dir("sf0.01")
    q = reports.approx_merchant_amount_quantiles_query(spark, folder).collect()
    txns = read_card_txns(spark, table_path(folder, "card_txns")).select("merchant_id", "amount").collect()
    by = {}
    for r in txns:
        if r["amount"] is not None:
            by.setdefault(r["merchant_id"], []).append(r["amount"])
    for r in q:
        vals = sorted(by[r["merchant_id"]])
        n = len(vals)
        for value, p in ((r["median_amount"], 0.5), (r["p99_amount"], 0.99)):
            ranks = [i for i, x in enumerate(vals) if x == value]
            assert ranks and min(abs(i - math.floor(n * p)) for i in ranks) <= 0.01 * n + 1
    users = events.approx_distinct_users_per_window_query(spark, folder).collect()
    exact = {
        r["w"]: r["u"]
        for r in events._valid(spark, folder).groupBy(F.window("event_time", "1 hour").start.alias("w"))
        .agg(F.count_distinct("user_id").alias("u")).collect()
    }
    for r in users:
        assert abs(r["approx_users"] - exact[r["window_start"]]) <= 0.05 * exact[r["window_start"]]
        assert r["approx_users"] <= r["events"]


def test_classifier_beats_chance_on_later_rows(spark):
    out = model.fraud_classifier_query(spark, data_dir("sf0.01"))
    splits = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    assert set(splits) == {"train", "test"} and splits["train"] > splits["test"] > 0
    auc = out.select("heldout_auc").first()[0]
    assert auc is not None and auc > 0.55
    latest_train = out.filter("split = 'train'").agg(F.max("timestamp")).first()[0]
    earliest_test = out.filter("split = 'test'").agg(F.min("timestamp")).first()[0]
    assert latest_train < earliest_test
