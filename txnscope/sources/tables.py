"""Readers for the transaction table, the merchant directory and the event log.

Each reader checks the file schema against the declared one before any data
is read (only Parquet footers are touched): a missing declared column, or one
whose type cannot be widened to the declared type without loss, is an error.
Columns are then cast to the declared types and put in declared order, so
column pruning and filter pushdown still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscope.functions.time import parse_utc_timestamp
from txnscope.sources.schemas import CARD_TXN_SCHEMA, EVENT_LOG_SCHEMA, MERCHANT_SCHEMA

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FLOATING = (T.FloatType, T.DoubleType)


class SchemaMismatch(ValueError):
    """The stored table does not carry a declared column with a compatible type."""


def _compatible(stored: T.DataType, declared: T.DataType) -> bool:
    if type(stored) is type(declared):
        return True
    if isinstance(declared, T.LongType):
        return isinstance(stored, _INTEGRAL)
    if isinstance(declared, T.DoubleType):
        return isinstance(stored, _INTEGRAL + _FLOATING) or isinstance(stored, T.DecimalType)
    if isinstance(declared, T.TimestampType):
        return isinstance(stored, (T.TimestampType, T.TimestampNTZType))
    return False


def conform_to_schema(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Check ``df`` against ``schema`` and return exactly the declared columns, cast and ordered."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in stored]
    if missing:
        raise SchemaMismatch(f"{table}: missing declared columns {missing}")
    wrong = [
        f"{f.name}: {stored[f.name].simpleString()} is not {f.dataType.simpleString()}"
        for f in schema.fields
        if not _compatible(stored[f.name], f.dataType)
    ]
    if wrong:
        raise SchemaMismatch(f"{table}: incompatible column types: {'; '.join(wrong)}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_card_txns(spark: SparkSession, path: str) -> DataFrame:
    """The card transaction table as stored: 12 columns, timestamp still text."""
    return conform_to_schema(spark.read.parquet(path), CARD_TXN_SCHEMA, "card_txns")


def conform_transactions(raw: DataFrame) -> DataFrame:
    """Stored transactions with the timestamp text parsed to a UTC instant; nothing else changes.

    Text columns are neither trimmed nor re-cased. Rows whose timestamp text
    cannot be parsed keep a null timestamp.
    """
    return raw.withColumn("timestamp", parse_utc_timestamp("timestamp"))


def read_conformed_txns(spark: SparkSession, path: str) -> DataFrame:
    return conform_transactions(read_card_txns(spark, path))


def read_merchants(spark: SparkSession, path: str) -> DataFrame:
    return conform_to_schema(spark.read.parquet(path), MERCHANT_SCHEMA, "merchants")


def read_event_log(spark: SparkSession, path: str) -> DataFrame:
    return conform_to_schema(spark.read.parquet(path), EVENT_LOG_SCHEMA, "event_log")


def table_path(tables_dir: str, name: str) -> str:
    """Path of one table inside a folder of Parquet tables named ``<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
