"""Byte-pair encoding and decoding of whole texts through a table of distinct words.

Texts are split in blocks; a block keeps its texts as positions in its own
list of words. The words of all blocks meet in buckets by their hash, where each
distinct word is encoded once, and its ids return to the blocks and take the
words' places. Words and ids travel packed, one row per block and bucket. Decoding looks every id up in the table of pieces, which is as
small as the vocabulary.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.llm.encoding import piece_encoder, pieces, spread
from txnscope.llm.text import binary_array, byte_view, distinct, groups, hash_values

#: Bytes of text in a block. Larger blocks repeat fewer words between blocks and need more memory in a task.
BLOCK_BYTES = 16 << 20

_BLOCK = "block long, doc_ids binary, bounds binary, codes binary, lengths binary, words binary"
_SPACES = b" \t\n\r\x0b\x0c"


def _pack(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values).tobytes())


def _unpack(packed: pa.Scalar, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(packed.as_py()), kind)


def _ids_column(doc_ids: pa.Array) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, pa.schema([("doc_id", doc_ids.type)])) as out:
        out.write_batch(pa.record_batch([doc_ids], ["doc_id"]))
    return sink.getvalue().to_pybytes()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for start, end in groups(batch["text"], BLOCK_BYTES):
            codes, bounds, values = pieces(batch["text"].slice(start, end - start))
            # White space around a word has no ids, and neither has the difference of ASCII capitals.
            words = [w.lower() if b"<" not in w else w for w in (v.strip(_SPACES) for v in values.to_pylist())]
            lengths = np.fromiter(map(len, words), np.int64, len(words))
            places, kept = distinct(np.frombuffer(b"".join(words), np.uint8), np.concatenate([[0], np.cumsum(lengths)]))
            data, offsets = byte_view(kept)
            row = [number, _ids_column(batch["doc_id"].slice(start, end - start)), _pack(bounds), _pack(places[codes].astype(np.int32)), _pack(np.diff(offsets).astype(np.int32)), _pack(data)]
            number += 1
            yield pa.record_batch([pa.array([x]) for x in row], [c.split()[0] for c in _BLOCK.split(", ")])


def _words(buckets: int):
    """Deal the words of each block to buckets by hash, so that equal words of all blocks meet."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                lengths = _unpack(batch["lengths"][i], np.int32).astype(np.int64)
                values = binary_array(_unpack(batch["words"][i], np.uint8), np.concatenate([[0], np.cumsum(lengths)]))
                filled = np.flatnonzero(lengths)
                bucket = np.zeros(len(lengths), np.int64)
                bucket[filled] = (hash_values(values.take(pa.array(filled))) % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                ends = np.cumsum(np.bincount(bucket, minlength=buckets))
                data, offsets = byte_view(values.take(pa.array(order)))
                rows = []
                for k, (a, z) in enumerate(zip(np.concatenate([[0], ends[:-1]]).tolist(), ends.tolist())):
                    if z > a:
                        rows.append((k, batch["block"][i].as_py(), _pack(order[a:z].astype(np.int32)), _pack(lengths[order[a:z]].astype(np.int32)), _pack(data[offsets[a] : offsets[z]])))
                kinds = [pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
                yield pa.record_batch([pa.array([r[j] for r in rows], kind) for j, kind in enumerate(kinds)], ["bucket", "block", "codes", "lengths", "words"])

    return words


def _encode_bucket(path: str):
    """Encode the distinct words of a bucket and return each block the ids of its own."""

    def encode(packs: pa.Table) -> pa.Table:
        lengths = [_unpack(x, np.int32) for x in packs["lengths"]]
        data = np.concatenate([_unpack(x, np.uint8) for x in packs["words"]])
        places, values = distinct(data, np.concatenate([[0], np.cumsum(np.concatenate(lengths), dtype=np.int64)]))
        encoder = piece_encoder(path)
        found = [encoder(word) for word in values.to_pylist()]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ids, starts = np.fromiter((i for x in found for i in x), np.int32, int(sizes.sum())), np.cumsum(sizes) - sizes
        rows, at = [], 0
        for own in lengths:
            words = places[at : at + len(own)]
            at += len(own)
            rows.append((_pack(sizes[words].astype(np.int32)), _pack(ids[spread(starts[words], sizes[words])])))
        return pa.table({"block": packs["block"], "codes": packs["codes"], "sizes": pa.array([r[0] for r in rows], pa.binary()), "ids": pa.array([r[1] for r in rows], pa.binary())})

    return encode


def piece_table(path: str) -> list[bytes]:
    """The text that each id of a tokenizer file stands for."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    table = {i: piece for piece, i in stored["model"]["vocab"].items()} | {t["id"]: t["content"] for t in stored["added_tokens"]}
    return [table.get(i, "").encode() for i in range(max(table) + 1)]


def _assemble(path: str, with_values: bool):
    def assemble(blocks: pa.Table, words: pa.Table) -> pa.Table:
        rows = []
        table = piece_table(path)
        order, sizes, ids = (np.concatenate([_unpack(x, np.int32) for x in words[c]] or [np.zeros(0, np.int32)]) for c in ("codes", "sizes", "ids"))
        starts, lengths = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
        starts[order], lengths[order] = np.cumsum(sizes, dtype=np.int64) - sizes, sizes
        decoded = [b" ".join([table[i] for i in ids[s : s + n].tolist()]) for s, n in zip(starts.tolist(), lengths.tolist())]
        for k in range(len(blocks)):
            codes, bounds = _unpack(blocks["codes"][k], np.int32), _unpack(blocks["bounds"][k], np.int64)
            if len(codes) and len(starts) <= codes.max():
                raise RuntimeError("the texts changed while they were encoded; write them to a table first")
            doc_ids = pa.ipc.open_stream(blocks["doc_ids"][k].as_py()).read_all()["doc_id"].to_pylist()
            for doc_id, a, z in zip(doc_ids, bounds[:-1].tolist(), bounds[1:].tolist()):
                own = codes[a:z]
                own_ids = ids[spread(starts[own], lengths[own])]
                text = b" ".join([d for d in map(decoded.__getitem__, own.tolist()) if d])
                row = (doc_id, len(own_ids), hashlib.sha256(own_ids.tobytes()).hexdigest(), hashlib.sha256(text).hexdigest())
                rows.append(row + (own_ids, text.decode("utf-8", "replace")) if with_values else row)
        names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids", "decoded"][: 6 if with_values else 4]
        kinds = [blocks_type(blocks), pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32()), pa.string()]
        return pa.table([pa.array([r[i] for r in rows], kinds[i]) for i in range(len(names))], names)

    return assemble


def blocks_type(blocks: pa.Table) -> pa.DataType:
    """The type of the document ids that the blocks carry."""
    return pa.ipc.open_stream(blocks["doc_ids"][0].as_py()).schema.field("doc_id").type if len(blocks) else pa.int64()


def encode_and_decode(docs: DataFrame, tokenizer_path: str, with_values: bool = False) -> DataFrame:
    """Encode the texts of ``docs`` (doc_id, text) and decode them again.

    Returns a row per row of ``docs``: doc_id, n_tokens, and the SHA-256 of the
    ids (as little-endian 32-bit integers) and of the decoded text; with
    ``with_values`` also ids and decoded text themselves. Null and empty texts
    have no ids. Repeated rows and ids give repeated rows. Other columns of
    ``docs`` are not read. The tokenizer file must be one that drops white
    space, lower-cases and has no decoder, so that a text's pieces are its
    words' pieces with spaces between them; it must be readable on the workers.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    blocks = texts.mapInArrow(_blocks, _BLOCK).repartition("block")
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = blocks.mapInArrow(_words(buckets), "bucket int, block long, codes binary, lengths binary, words binary")
    encoded = words.groupBy("bucket").applyInArrow(_encode_bucket(tokenizer_path), "block long, codes binary, sizes binary, ids binary")
    schema = f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>, decoded string" * with_values
    return blocks.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(_assemble(tokenizer_path, with_values), schema)
