"""A store of token ids: one compressed frame per document, one dictionary shared by all.

The store is a Parquet table whose rows are shards of consecutive documents in
id order. A shard holds its documents' frames one after another and an index
of where each begins, so a single document is read by decompressing its own
few bytes. The dictionary, trained on ids of sampled documents, makes frames
of short documents small; its hash stands in every shard, so that ids are never
decoded with another one. The dictionary lies in the store as a table of one row.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.llm.encoding import Encoder, shared_encoder
from txnscope.llm.text import groups

#: The dictionary is trained on this many documents and at most this many characters of each.
SAMPLED_DOCUMENTS, SAMPLED_CHARACTERS, DICTIONARY_BYTES = 1000, 20_000, 64 << 10

_SHARD = "part int, first_token long, doc_ids array<{}>, n_tokens array<long>, offsets array<long>, dictionary_sha256 string, frames binary"


def train_dictionary(docs: DataFrame, tokenizer_path: str, end_id: int) -> bytes:
    """A compression dictionary from the ids of a bounded sample of texts; empty where there are too few."""
    hashed = docs.where("text != ''").select(F.xxhash64("text").alias("hash"), F.substring("text", 1, SAMPLED_CHARACTERS).alias("text"))
    # Numbers pick the sample first, so tasks send only texts that are in it, and copies of a text count once.
    last = hashed.select("hash").distinct().orderBy("hash").limit(SAMPLED_DOCUMENTS).agg(F.max("hash")).first()[0]
    sample = hashed.where(F.col("hash") <= F.lit(last)).groupBy("hash").agg(F.min("text").alias("text")).orderBy("hash")
    texts = pa.array([r.text for r in sample.collect()], pa.string())
    if not len(texts):
        return b""
    ids, bounds = Encoder(tokenizer_path)(texts)
    samples = [np.append(ids[a:z], end_id).astype("<u4").tobytes() for a, z in zip(bounds[:-1], bounds[1:])]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # the sample is too small to learn from
        return b""


def _codec(dictionary: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def _write(tokenizer_path: str, end_id: int, dictionary: bytes):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_path)
        compress = zstandard.ZstdCompressor(level=3, **_codec(dictionary)).compress
        part, first, digest = TaskContext.get().partitionId(), 0, hashlib.sha256(dictionary).hexdigest()
        for batch in batches:
            for start, end in groups(batch["text"]):
                ids, bounds = encoder(batch["text"].slice(start, end - start))
                frames = [compress(np.append(ids[a:z], end_id).astype("<u4").tobytes()) for a, z in zip(bounds[:-1], bounds[1:])]
                lengths = np.diff(bounds) + 1
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in frames])])
                row = [part, first, batch["doc_id"].slice(start, end - start), lengths, offsets, digest, b"".join(frames)]
                names = [c.split()[0] for c in _SHARD.split(", ")]
                kinds = [pa.int32(), pa.int64(), pa.list_(batch["doc_id"].type), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.string(), pa.binary()]
                yield pa.record_batch([pa.array([x.to_pylist() if isinstance(x, pa.Array) else x], kind) for x, kind in zip(row, kinds)], names)
                first += int(lengths.sum())

    return write


def write_tokens(docs: DataFrame, tokenizer_path: str, end_id: int, path: str) -> None:
    """Encode the texts of ``docs`` (doc_id, text) and store their ids under a new folder ``path``.

    Documents stand in ascending order of doc_id, those without an id first;
    repeated ids are kept. Each text's ids are followed by ``end_id``, which is
    all that null and empty texts have. Other columns are not read.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    dictionary = train_dictionary(texts, tokenizer_path, end_id)
    schema = _SHARD.format(texts.schema["doc_id"].dataType.simpleString())
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_write(tokenizer_path, end_id, dictionary), schema).write.option("compression", "none").parquet(f"{path}/shards")
    docs.sparkSession.createDataFrame([(bytearray(dictionary),)], "dictionary binary").coalesce(1).write.parquet(f"{path}/dictionary")


def _read(dictionary: bytes, with_ids: bool):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor(**_codec(dictionary)).decompress
        digest = hashlib.sha256(dictionary).hexdigest()
        for batch in batches:
            for i in range(len(batch)):
                if batch["dictionary_sha256"][i].as_py() != digest:
                    raise ValueError("the shard was written with another dictionary")
                frames, offsets = memoryview(batch["frames"][i].as_buffer()), batch["offsets"][i].as_py()
                ids = [decompress(frames[a:z]) for a, z in zip(offsets, offsets[1:])]
                lengths = np.array([len(x) // 4 for x in ids], np.int64)
                starts = batch["before"][i].as_py() + batch["first_token"][i].as_py() + np.cumsum(lengths) - lengths
                columns = {"doc_id": batch["doc_ids"][i].values, "start": pa.array(starts), "n_tokens": pa.array(lengths), "ids_crc32": pa.array([zlib.crc32(x) for x in ids], pa.int64())}
                yield pa.record_batch(columns | ({"ids": pa.array([np.frombuffer(x, "<i4") for x in ids], pa.list_(pa.int32()))} if with_ids else {}))

    return read


def read_tokens(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """All documents of a store: doc_id, start (ids of all documents before it), n_tokens, ids_crc32, and the ids if wanted."""
    dictionary = bytes(spark.read.parquet(f"{path}/dictionary").first().dictionary)
    shards = spark.read.parquet(f"{path}/shards")
    id_type = shards.schema["doc_ids"].dataType.elementType.simpleString()
    sizes = shards.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    # One number per task that wrote, so both the running sum and its broadcast are as small as the list of tasks.
    total, before = 0, []
    for part, n in sorted((r.part, r.n) for r in sizes.collect()):
        before.append((part, total))
        total += n
    placed = shards.join(F.broadcast(spark.createDataFrame(before, "part int, before long")), "part")
    return placed.mapInArrow(_read(dictionary, with_ids), f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids)


def read_document(spark: SparkSession, path: str, doc_id) -> list[list[int]]:
    """The ids of one document, for each row that has its id, without decompressing any other document."""
    dictionary = bytes(spark.read.parquet(f"{path}/dictionary").first().dictionary)
    place = F.explode(F.filter(F.sequence(F.lit(0), F.size("doc_ids") - 1), lambda i: F.col("doc_ids")[i] == F.lit(doc_id)))
    found = spark.read.parquet(f"{path}/shards").where(F.array_contains("doc_ids", F.lit(doc_id))).select("*", place.alias("i"))
    frame = F.expr("substring(frames, cast(offsets[i] + 1 as int), cast(offsets[i + 1] - offsets[i] as int))")
    decompress = zstandard.ZstdDecompressor(**_codec(dictionary)).decompress
    return [np.frombuffer(decompress(bytes(r.frame)), "<i4").tolist() for r in found.select(frame.alias("frame")).collect()]
