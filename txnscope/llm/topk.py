"""Exact search for the vectors with the largest inner product, on a bit-sliced index.

Each component of a block's vectors is reduced to a few bits, and bit i of all
vectors stands in one bitmap. A query's products are summed by adding these
bitmaps, a carry being a bitmap too, so one operation serves 64 vectors. The
best rows are then found from the most significant bitmap of the sums downward.
The reduction errs by no more than a known bound; rows within it of the last
place are compared by their exact scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Components count as ``floor(SCALE * x)``.
SCALE = 1024

#: Vectors in one index block, and queries that go to the workers at once.
BLOCK_ROWS, QUERY_ROWS = 1 << 16, 20_000

#: Low bits that the index leaves out of components, and that the weights of a query leave out.
_INDEX_SHIFT, _QUERY_SHIFT = 5, 3

#: Queries whose bitmaps are added in one operation.
_TOGETHER = 64

Slices = list[np.ndarray]


def _add(left: Slices, right: Slices, shift: int = 0) -> Slices:
    """Bit-sliced sum of ``left`` and ``right`` shifted up by ``shift`` bits."""
    if not left:
        return [np.zeros_like(right[0])] * shift + right if right else []
    out, carry = left[:shift], None
    if len(out) < shift:
        out = out + [np.zeros_like(left[0])] * (shift - len(out))
    for i in range(shift, max(len(left), shift + len(right))):
        given = [x for x in (left[i] if i < len(left) else None, right[i - shift] if i - shift < len(right) else None, carry) if x is not None]
        if len(given) == 3:
            a, b, c = given
            half = a ^ b
            out.append(half ^ c)
            carry = (a & b) | (half & c)
        elif len(given) == 2:
            out.append(given[0] ^ given[1])
            carry = given[0] & given[1]
        else:
            out.append(given[0])
            carry = None
    return out if carry is None else [*out, carry]


class Block:
    """The bit-sliced index of some vectors of one length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.rows = len(ids)
        coarse = vectors >> _INDEX_SHIFT
        self.low = int(coarse.min(initial=0))
        coarse = coarse - self.low
        self.bits = max(1, int(coarse.max(initial=0)).bit_length())
        padded = np.zeros((vectors.shape[1], self.bits, -(-self.rows // 64) * 64), np.uint8)
        for bit in range(self.bits):
            padded[:, bit, : self.rows] = (coarse.T >> bit) & 1
        self.slices = np.packbits(padded, axis=2, bitorder="little").view(np.uint64)
        self.valid = np.packbits(np.arange(padded.shape[2]) < self.rows, bitorder="little").view(np.uint64)
        middle = (coarse + self.low) * (1 << _INDEX_SHIFT) + (1 << _INDEX_SHIFT >> 1)
        self.error = float(np.sqrt(((vectors - middle).astype(float) ** 2).sum(1).max(initial=0)))
        self.norm = float(np.sqrt((vectors.astype(float) ** 2).sum(1).max(initial=0)))

    def sums(self, weights: np.ndarray) -> Slices:
        """Bit-sliced weighted sums, a row for each row of ``weights``.

        A negative weight counts the complements of its component instead, which
        adds the same to all sums of a query.
        """
        size, every = np.abs(weights), np.uint64(0xFFFFFFFFFFFFFFFF)
        negative = np.where(weights < 0, every, np.uint64(0))[:, :, None]
        total: Slices = []
        for place in range(max(1, int(size.max(initial=0)).bit_length())):
            counted = np.where(size >> place & 1, every, np.uint64(0))[:, :, None]
            part: Slices = []
            for component in range(weights.shape[1]):
                own = counted[:, component]
                if own.any():
                    part = _add(part, [(x ^ negative[:, component]) & own for x in self.slices[component]])
            total = _add(total, part, place)
        return total or [np.zeros((len(weights), len(self.valid)), np.uint64)]

    def search(self, queries: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query positions and exact scores of the k best rows whose id isn't the query's own; equal scores go by id."""
        weights = (queries + (1 << _QUERY_SHIFT >> 1)) >> _QUERY_SHIFT
        slices = self.sums(weights)
        wanted = np.minimum(self.rows, k + (self.ids == own[:, None]).sum(1))
        open_ = np.broadcast_to(self.valid, slices[0].shape)
        surely, value = np.zeros(len(own), np.int64), np.zeros(len(own), np.int64)
        for bits in reversed(slices):
            ones = open_ & bits
            more = surely + np.bitwise_count(ones).sum(1, dtype=np.int64)
            enough = more >= wanted
            open_ = np.where(enough[:, None], ones, open_ & ~bits)
            surely, value = np.where(enough, surely, more), value << 1 | enough
        # Exact scores lie within this distance of what the sums say, both at the last place and at any other row.
        rest = queries - weights * (1 << _QUERY_SHIFT)
        bound = (1 << _QUERY_SHIFT) * np.linalg.norm(weights, axis=1) * self.error + np.linalg.norm(rest, axis=1) * self.norm
        least = np.maximum(0, value - (2 * bound / (1 << (_INDEX_SHIFT + _QUERY_SHIFT))).astype(np.int64) - 1)
        above, equal = np.zeros_like(slices[0]), np.broadcast_to(self.valid, slices[0].shape)
        for place in range(len(slices) - 1, -1, -1):
            asked = (least >> place & 1).astype(bool)[:, None]
            above |= np.where(asked, np.uint64(0), equal & slices[place])
            equal = equal & np.where(asked, slices[place], ~slices[place])
        near = above | equal
        for i, query in enumerate(queries):
            rows = np.flatnonzero(np.unpackbits(near[i].view(np.uint8), bitorder="little"))
            rows = rows[self.ids[rows] != own[i]]
            scores = self.vectors[rows] @ query
            best = np.lexsort((self.ids[rows], -scores))[:k]
            yield rows[best], scores[best]


def _vectors(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and quantised vectors of a batch, by length of the vectors."""
    lengths = batch["vector"].value_lengths().to_numpy(zero_copy_only=False)
    flat = batch["vector"].flatten().to_numpy(zero_copy_only=False)
    starts, ids = np.cumsum(lengths) - lengths, batch["vec_id"].to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield ids[rows], flat[starts[rows][:, None] + np.arange(length)]


def _search(shared, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}

        def found(length: int) -> Iterator[pa.RecordBatch]:
            parts = waiting.pop(length)
            queries = shared.value.get(length, ([], []))
            if not len(queries[0]):
                return
            block = Block(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))
            ids, values = np.array(queries[0]), np.array(queries[1])
            for first in range(0, len(ids), _TOGETHER):
                own = ids[first : first + _TOGETHER]
                best = list(block.search(values[first : first + _TOGETHER], own, k))
                rows, scores = (np.concatenate(x) for x in zip(*best))
                yield pa.record_batch({"query_id": pa.array(np.repeat(own, [len(r) for r, _ in best])), "vec_id": pa.array(block.ids[rows]), "score": pa.array(scores)})

        for batch in batches:
            for ids, vectors in _vectors(batch):
                length = vectors.shape[1]
                waiting.setdefault(length, []).append((ids, vectors))
                if sum(len(p[0]) for p in waiting[length]) >= BLOCK_ROWS:
                    yield from found(length)
        for length in list(waiting):
            yield from found(length)

    return search


def quantised(vectors: DataFrame) -> DataFrame:
    """Vectors (vec_id, embedding) as integers; those that are null, empty or hold a null or non-finite component are left out."""
    whole = F.transform("embedding", lambda x: F.floor(F.lit(SCALE) * x.cast("double")))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & ~F.coalesce(bad, F.lit(True))).select("vec_id", whole.alias("vector"))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each query the k vectors with the largest inner product: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding. A query isn't compared with vectors
    of its own id, nor with vectors of another length; equal scores go by
    vec_id. Repeated vectors are ranked each. Of queries that share an id the
    smallest vector counts. Queries go to the workers in blocks of about
    ``QUERY_ROWS``, each of which searches all vectors.
    """
    spark = vectors.sparkSession
    asked = quantised(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    blocks = 1 + asked.count() // QUERY_ROWS
    rows = quantised(vectors)
    found = None
    for i in range(blocks):
        own: dict[int, tuple[list, list]] = {}
        for r in asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == i).collect():
            ids, values = own.setdefault(len(r.vector), ([], []))
            ids.append(r.vec_id)
            values.append(np.array(r.vector, np.int64))
        part = rows.mapInArrow(_search(spark.sparkContext.broadcast(own), k), "query_id long, vec_id long, score long")
        found = part if found is None else found.union(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
