"""The operators applied to the tables of a folder, with the settings meant for production.

Each function takes a session and a folder that holds ``documents``, ``pages``,
``embeddings``, ``benchmark`` and ``labels`` as ``<name>.parquet``. Tokenizer files are
looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.llm import alignment, bpe, decontaminate, html_text, jaccard, licenses, negatives, packing, quality, token_counts, token_store, topk, warc
from txnscope.session import fresh_dir
from txnscope.sources.tables import table_path

END_OF_DOCUMENT = 2


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again: its number of tokens and digests of ids and decoded text."""
    return bpe.encode_and_decode(_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def page_text_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.extract_text(_table(spark, tables_dir, "pages"))


def similar_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of similar documents it belongs to."""
    return jaccard.similar_groups(_table(spark, tables_dir, "documents"))


def web_captures_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written as WARC archives and read back: size, digest and kind of each page's record."""
    pages = _table(spark, tables_dir, "pages")
    path = f"{fresh_dir(spark, 'archives')}/warc"
    warc.write_archives(pages, path)
    id_type = pages.schema["page_id"].dataType
    captures = warc.read_captures(spark, path)
    return captures.select(
        F.col("metadata.page_id").cast(id_type).alias("page_id"),
        "metadata.payload_bytes",
        "response.payload_digest",
        F.col("response.kind").alias("record_type"),
        F.col("metadata.original").cast(id_type).alias("refers_to"),
    )


def token_totals_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token totals by source, language and tokenizer after all documents came in several batches.

    A quarter of the documents first counts as drafts of half their tokens and is
    revised, another quarter is deleted and inserted again, and one batch is sent twice.
    """
    path, counts = fresh_dir(spark, "token-totals"), f"{fresh_dir(spark, 'token-counts')}/table"
    token_counts.count_tokens(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), "byte_bpe_50k").write.parquet(counts)
    counted = spark.read.parquet(counts).withColumns({"part": F.pmod(F.xxhash64("doc_id"), F.lit(4)), "draft": F.expr("n_tokens div 2"), "old_n_tokens": F.lit(None).cast("long")})
    draft, removed, late = (F.col("part") == i for i in (1, 2, 3))
    first = counted.where(~late).withColumns({"change": F.lit("insert"), "n_tokens": F.when(draft, F.col("draft")).otherwise(F.col("n_tokens"))})
    second = counted.where(draft | removed | late).withColumns({"change": F.when(draft, "revise").when(removed, "delete").otherwise("insert"), "old_n_tokens": F.when(draft, F.col("draft"))})
    third = counted.where(removed).withColumn("change", F.lit("insert"))
    for name, changes in (("first", first), ("second", second), ("second", second), ("third", third)):
        token_counts.commit_batch(changes, path, name)
    return token_counts.totals(spark, path)


def quality_scores_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, by a model fitted on labels outside the held-out third."""
    docs = _table(spark, tables_dir, "documents")
    return quality.score_documents(docs, quality.train(docs, _table(spark, tables_dir, "labels")))


def nearest_vectors_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches, among all vectors, of every vector whose id is divisible by 100."""
    vectors = _table(spark, tables_dir, "embeddings")
    return topk.top_k(vectors, vectors.where("vec_id % 100 = 0"), 10)


def license_notices_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.scan_licenses(_table(spark, tables_dir, "documents"))


def stored_tokens_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written to a token store and read back: place, number and checksum of each one's ids."""
    path = fresh_dir(spark, "token-store")
    token_store.write_tokens(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), END_OF_DOCUMENT, path)
    return token_store.read_tokens(spark, path)


def benchmark_passages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is text of benchmark items."""
    return decontaminate.contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def packed_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents cut and packed into sequences of 2048 tokens, up to 512 pieces in each: the place of every piece."""
    limits = packing.Limits(tokens=2048, segments=512, loss_tokens=2048)
    return packing.pack_examples(_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), 1, limits)


def hard_negatives_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every vector whose id is divisible by 100, with a seventh of all labels moved on by one.

    The moved labels make rows that are alike but labelled differently.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _table(spark, tables_dir, "embeddings").withColumn("label", label)
    return negatives.hard_negatives(vectors, vectors.where("vec_id % 100 = 0"))


def aligned_tokens_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tokens of every document by two tokenizers, aligned, with how common its aligned pairs are in all documents."""
    return alignment.align_tokens(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
