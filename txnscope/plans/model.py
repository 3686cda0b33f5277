"""A fraud classifier trained on the feature table with a time-ordered split.

Rows before the cut (by default the 80th percentile of event time, found
with a distributed quantile sketch) train the model; later rows test it, so
the model never sees the future it is scored on. Statistics of card holders
and merchants come from the training rows only, and a training row's own
label does not count towards its merchant's fraud rate.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.functions import features as ff
from txnscope.operators.group_stats import attach, attach_splitting_hot_keys, bounded_for_broadcast, user_stats
from txnscope.sources.tables import read_conformed_txns, table_path

FEATURES = [
    "amount_log",
    "spend_vs_avg",
    "user_txn_count",
    "merchant_train_fraud_rate",
    "is_night",
    "is_weekend",
    "time_risk_score",
]


def with_split(txns: DataFrame, train_share: float = 0.8) -> DataFrame:
    """Mark rows before the ``train_share`` quantile of event time as ``train`` and the rest as ``test``."""
    cut = txns.agg(F.percentile_approx(F.unix_micros("timestamp"), train_share, 10_000).alias("c")).first()["c"]
    return txns.withColumn("split", F.when(F.unix_micros("timestamp") < F.lit(cut), "train").otherwise("test"))


def training_features(rows: DataFrame) -> DataFrame:
    """Features of conformed transactions with a ``split``, from the row itself and from training rows.

    The fraud rate of a merchant leaves out the row's own label; it is null
    where no other training row of the merchant exists.
    """
    train = rows.filter(F.col("split") == "train")
    merchants, small = bounded_for_broadcast(
        train.groupBy("merchant_id").agg(F.sum("is_fraud").alias("_frauds"), F.count("is_fraud").alias("_labels"))
    )
    rows = attach_splitting_hot_keys(rows, user_stats(train), "user_id")
    rows = attach(rows, merchants, "merchant_id", broadcast=small)
    counted = (F.col("split") == "train") & F.col("is_fraud").isNotNull()
    others = F.col("_labels") - F.when(counted, 1).otherwise(0)
    frauds = F.col("_frauds") - F.when(counted, F.col("is_fraud")).otherwise(0)
    rows = rows.withColumns(
        {
            "amount_log": ff.amount_log("amount"),
            "spend_vs_avg": ff.spend_vs_avg("amount", "user_avg_spend"),
            "merchant_train_fraud_rate": F.when(others > 0, frauds / others),
            "is_night": ff.is_night("hour_of_day"),
            "is_weekend": ff.is_weekend("day_of_week"),
        }
    )
    rows = rows.withColumn("time_risk_score", ff.time_risk_score("is_night", "is_weekend"))
    return rows.select("transaction_id", "user_id", "merchant_id", "timestamp", "split", "is_fraud", *FEATURES)


def fraud_classifier(txns: DataFrame, train_share: float = 0.8, max_iter: int = 50) -> DataFrame:
    """Per-row fraud probabilities with the split each row belongs to and the held-out AUC."""
    # training passes over the data many times: pin the features once in the shared checkpoint folder
    split = with_split(txns.filter(F.col("timestamp").isNotNull()), train_share)
    features = training_features(split).fillna({name: 0.0 for name in FEATURES}).checkpoint(eager=True)
    features = features.withColumn("label", F.col("is_fraud").cast("double"))
    train, test = (features.filter(F.col("split") == name) for name in ("train", "test"))

    counts = train.agg(F.sum("label").alias("pos"), F.count(F.lit(1)).alias("n")).first()
    positives, total = float(counts["pos"] or 0.0), float(counts["n"] or 0)
    positive_weight = (total - positives) / positives if positives else 1.0
    train = train.withColumn("weight", F.when(F.col("label") == 1.0, positive_weight).otherwise(1.0))

    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw_features", handleInvalid="keep"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=max_iter),
        ]
    )
    model = pipeline.fit(train)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label", metricName="areaUnderROC")
    scored_test = model.transform(test)
    heldout_auc = float(evaluator.evaluate(scored_test)) if test.filter("label = 1").limit(1).count() else None
    return model.transform(features).select(
        "transaction_id",
        "user_id",
        "merchant_id",
        "timestamp",
        "split",
        "is_fraud",
        vector_to_array("probability")[1].alias("fraud_probability"),
        F.lit(heldout_auc).cast("double").alias("heldout_auc"),
    )


def fraud_classifier_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud_classifier(read_conformed_txns(spark, table_path(tables_dir, "card_txns")))
