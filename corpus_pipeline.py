"""From raw documents to token ids: drop poor, repeated and contaminated texts, then encode the rest.

Each stage takes the session, the documents that the stage before it kept, and
the folder with the further tables (``labels``, ``benchmark``). ``run`` writes
every stage's result to the shared folder, so a lost executor costs no more
than the stage at hand.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.llm import bpe, decontaminate, jaccard, quality
from txnscope.llm.queries import tokenizer_file
from txnscope.session import fresh_dir
from txnscope.sources.tables import table_path

#: A word of benchmark items, as the search for them splits texts.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _keep(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], wanted: str) -> DataFrame:
    """The rows of ``docs`` for which the result of ``judge`` fulfils a condition.

    The whole row takes the place of the id, so each row is judged by its own text, whatever its id.
    """
    rows = docs.select(F.struct(*docs.columns).alias("doc_id"), "text")
    return judge(rows).where(wanted).select("doc_id.*")


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.train(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return docs.where(quality.scorer(model)(F.col("text").cast("string")) >= 0.5)


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of similar ones; one without id only if none has any.

    ``docs`` is read from files. Its rows are told apart by their file and their place in it.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    first = jaccard.similar_groups(docs.select(key.alias("doc_id"), "text")).where("doc_id = component_id")
    chosen = first.select(F.col("doc_id.file").alias("_file"), F.col("doc_id.place").alias("_place"))
    placed = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    return placed.join(chosen, ["_file", "_place"], "left_semi").select(*docs.columns)


def keep_clean(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of benchmark items.

    An item too short for a full passage, such as a one-word answer, also
    occurs in clean texts. It only counts where it is more than half of the document.
    """
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark")).withColumn("n_words", F.regexp_count("text", F.lit(WORD)))
    long, short = (benchmark.where(x) for x in (F.col("n_words") >= decontaminate.WINDOW, F.col("n_words").between(1, decontaminate.WINDOW - 1)))
    kept = _keep(docs, lambda rows: decontaminate.find_passages(rows, long), "size(hits) = 0")
    if short.isEmpty():
        return kept
    # Named by their lengths, the items found tell the longest one.
    lengths = short.select(F.col("n_words").alias("item_id"), "text")
    return _keep(kept, lambda rows: decontaminate.find_passages(rows, lengths), "not exists(items, n -> 2 * int(n) > n_words)")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, and digests of the ids and of the text they decode to."""
    return bpe.encode_and_decode(docs, tokenizer_file("word_bpe_49k.json"), with_values=True).drop("decoded")


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_distinct),
    ("benchmark decontamination", keep_clean),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order, from the table ``documents`` to its encoded remainder."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    root = fresh_dir(spark, "pipeline")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{root}/{i}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
