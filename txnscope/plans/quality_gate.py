"""Fraud features over checked transactions only.

Bad rows distort the statistics of their card holder and merchant, and re-sent
copies count twice. The gate reads the table once and writes every row to a
staging table with the names of its faulty columns. Rows without fault are
reduced to one of each kind and go to the feature job; the others stay where
they are as the quarantine. No row is lost on the way: the numbers of kept,
quarantined and dropped rows must add up to the rows read.

An output folder holds ``staged`` (partitioned by ``passed``), ``kept`` (the
stored transaction columns and ``copies``) and ``features``.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscope.plans.features import FEATURE_COLUMNS, FRAUD_FEATURES_SQL, add_fraud_features, write_feature_table
from txnscope.plans.reports import QUALITY_DOMAINS_SQL, domain_checks
from txnscope.session import fresh_dir
from txnscope.sources.schemas import CARD_TXN_COLUMNS, CARD_TXN_SCHEMA
from txnscope.sources.tables import conform_transactions, read_card_txns, table_path

LOG = logging.getLogger(__name__)

_STAGED_SCHEMA = T.StructType([*CARD_TXN_SCHEMA.fields, T.StructField("faults", T.ArrayType(T.StringType())), T.StructField("passed", T.BooleanType())])


@dataclass(frozen=True)
class GateCounts:
    """What became of the rows read."""

    read: int
    kept: int
    quarantined: int
    copies: int


def faulty_columns() -> Column:
    """Names of the stored columns that are null or outside their domain, in the order of the table."""
    checks = domain_checks()
    return F.array_compact(F.array(*[F.when(~F.coalesce(checks[c], F.lit(False)), F.lit(c)) for c in CARD_TXN_COLUMNS]))


def _staged(spark: SparkSession, output_dir: str, passed: bool) -> DataFrame:
    return spark.read.schema(_STAGED_SCHEMA).parquet(f"{output_dir}/staged").where(F.col("passed") == passed).drop("passed")


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """The failing rows of a run as they were sent, with the names of the columns at ``faults``."""
    return _staged(spark, output_dir, False)


def run_quality_gated_job(spark: SparkSession, input_path: str, output_dir: str) -> GateCounts:
    """Batch job: check transactions, quarantine failing rows, drop re-sent copies, write the features of the rest.

    Rows are copies if all 12 stored columns are equal; one of them is kept.
    Rows that only share the transaction id all stay. Existing output in
    ``output_dir`` is replaced.
    """
    flagged = read_card_txns(spark, input_path).withColumn("faults", faulty_columns()).withColumn("passed", F.size("faults") == 0)
    flagged.write.mode("overwrite").partitionBy("passed").parquet(f"{output_dir}/staged")

    # Copies are counted in each task before they move, so thousands of them are a few rows.
    one_of_each = _staged(spark, output_dir, True).groupBy(*CARD_TXN_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    one_of_each.write.mode("overwrite").parquet(f"{output_dir}/kept")
    kept = spark.read.parquet(f"{output_dir}/kept")
    features = add_fraud_features(conform_transactions(kept.select(*CARD_TXN_COLUMNS)))
    written = write_feature_table(features, f"{output_dir}/features")

    dropped = kept.agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0))).first()[0]
    read = spark.read.schema(_STAGED_SCHEMA).parquet(f"{output_dir}/staged").count()
    counts = GateCounts(read, written, read_quarantine(spark, output_dir).count(), dropped)
    if counts.kept + counts.quarantined + counts.copies != counts.read:
        raise RuntimeError(f"rows were lost or repeated: {counts}")
    LOG.info("quality-gated feature job: %s, written to %s", counts, output_dir)
    return counts


def quality_gated_feature_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the job into a fresh folder and return the features of the kept rows."""
    out = fresh_dir(spark, "quality_gated_features")
    run_quality_gated_job(spark, table_path(tables_dir, "card_txns"), out)
    return spark.read.parquet(f"{out}/features").select(*FEATURE_COLUMNS)


_PASSES_SQL = " AND ".join(f"COALESCE({check}, false)" for check in QUALITY_DOMAINS_SQL.values())

#: The fraud features with distinct passing rows in place of the table.
QUALITY_GATED_FEATURES_SQL = f"WITH passing AS (SELECT DISTINCT * FROM card_txns WHERE {_PASSES_SQL}), " + FRAUD_FEATURES_SQL.strip().removeprefix(
    "WITH "
).replace("FROM card_txns", "FROM passing")

#: Failing rows with the names of their faulty columns.
QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT *, list_filter([{", ".join(f"CASE WHEN NOT COALESCE({check}, false) THEN '{c}' END" for c, check in QUALITY_DOMAINS_SQL.items())}], lambda x: x IS NOT NULL) AS faults
  FROM card_txns) WHERE len(faults) > 0
"""
