"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A change inserts a document's count, deletes it, or revises it. A batch of
changes is summed to one signed row per group and stored under the batch's
name. Totals are the sums of all committed batches, so keeping them current
never reads the documents again. A batch counts once: whoever first creates
its commit file has committed it, and committing it again does nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.llm.encoding import shared_encoder
from txnscope.llm.text import groups
from txnscope.session import hadoop_path, list_names

GROUP = ["source", "lang", "tokenizer"]
_DELTAS = "source string, lang string, tokenizer string, documents long, tokens long"


def _count(path: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(path)
        for batch in batches:
            for start, end in groups(batch["text"]):
                part = batch.slice(start, end - start)
                yield pa.record_batch({"doc_id": part["doc_id"], "source": part["source"], "lang": part["lang"], "n_tokens": pa.array(encoder.count(part["text"]), pa.int64())})

    return count


def count_tokens(docs: DataFrame, tokenizer_path: str, version: str) -> DataFrame:
    """The number of tokens of each document (doc_id, text, source, lang), special tokens not added.

    Null and empty texts have none. ``version`` names the tokenizer in the result.
    """
    texts = docs.select("doc_id", "text", "source", "lang")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(_count(tokenizer_path), f"doc_id {id_type}, source string, lang string, n_tokens long").withColumn("tokenizer", F.lit(version))


def signed_changes(changes: DataFrame) -> DataFrame:
    """Changes as signed sums per group.

    ``changes`` has source, lang, tokenizer, change, n_tokens and, for revisions,
    old_n_tokens. ``change`` is insert, delete or revise; any other value is an
    error. Null counts are 0 and null sources and languages are groups of their own.
    """
    new, old = F.coalesce("n_tokens", F.lit(0)), F.coalesce("old_n_tokens", F.lit(0))
    kind = F.coalesce("change", F.lit("null"))
    wrong = F.raise_error(F.concat(F.lit("unknown change: "), kind)).cast("long")
    documents = F.when(kind == "insert", 1).when(kind == "delete", -1).when(kind == "revise", 0).otherwise(wrong)
    tokens = F.when(kind == "insert", new).when(kind == "delete", -new).otherwise(new - old)
    return changes.groupBy(*GROUP).agg(F.sum(documents).alias("documents"), F.sum(tokens).alias("tokens"))


def commit_batch(changes: DataFrame, path: str, batch: str) -> bool:
    """Add a batch of changes to the totals under ``path``; false if a batch of that name had been added before.

    ``batch`` is used as a file name. A run that fails midway leaves nothing that
    counts, and of two runs at once only one counts: a batch is committed by
    an empty file that names the attempt, and the first name of a batch counts.
    """
    spark = changes.sparkSession
    if batch in _committed(spark, path):
        return False
    attempt = f"{batch}-{uuid.uuid4().hex[:12]}"
    signed_changes(changes).write.parquet(f"{path}/deltas/{attempt}")
    fs, marker = hadoop_path(spark, f"{path}/commits/{attempt}")
    fs.create(marker, False).close()
    return True


def _committed(spark: SparkSession, path: str) -> dict[str, str]:
    """The attempt that counts for each committed batch."""
    return {name.rpartition("-")[0]: name for name in sorted(list_names(spark, f"{path}/commits"), reverse=True)}


def totals(spark: SparkSession, path: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer over all committed batches; groups without either are left out."""
    committed = _committed(spark, path).values()
    if not committed:
        return spark.createDataFrame([], _DELTAS)
    deltas = spark.read.schema(_DELTAS).parquet(*(f"{path}/deltas/{attempt}" for attempt in committed))
    return deltas.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0 or tokens != 0")
