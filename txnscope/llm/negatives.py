"""Mining hard negatives: rows of another label that score almost as high as a positive.

Scores are inner products, for which a cover tree has no use as they aren't
distances. An added component gives all candidates of a tree the same norm, so
that they lie on a sphere, where a larger inner product is a smaller angle. Each
node covers its rows within a measured radius. From it follow the largest and
the smallest score below the node, and a search visits nodes by their largest
possible score and skips those outside the wanted range of scores. Rows are
compared by their exact integer scores.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnscope.session import fresh_dir

#: Components count as ``floor(SCALE * x)``.
SCALE = 256

#: Rows in one tree, and anchors that go to the workers at once.
TREE_ROWS, ANCHORS = 1 << 16, 10_000

#: Most parts of a node, and most rows in a node that isn't divided, unless they are all alike.
_PARTS, _LEAF = 16, 4096

#: From what on scores of doubles may be inexact.
_EXACT = float(1 << 52)


class CoverTree:
    """Rows of one vector length, in nodes that cover theirs within a radius.

    A node's parts begin with rows that are as far from each other as possible,
    and each further row goes to the nearest. So the first rows of the parts lie at
    least as far apart as the largest radius among the parts.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        vectors = vectors.astype(np.float64)
        squares = (vectors**2).sum(1)
        self.norm = float(np.sqrt(squares.max(initial=0)))
        self.centres: list[int] = []
        self.angles: list[float] = []
        self.parts: list[list[int]] = []
        self.rows: list[slice] = []
        self._order: list[np.ndarray] = []
        if len(ids):
            points = np.column_stack([vectors, np.sqrt(np.maximum(0, self.norm**2 - squares))])
            self._add(points, np.arange(len(ids)), 0, np.linalg.norm(points - points[0], axis=1))
        self._middles = vectors[self.centres]
        # The rows of a node that isn't divided lie next to each other.
        order = np.concatenate([np.zeros(0, np.int64), *self._order])
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]

    def _add(self, points: np.ndarray, rows: np.ndarray, centre: int, distances: np.ndarray) -> int:
        """Add the node of some rows and those below it; ``points`` are the rows' own."""
        node, radius, start = len(self.centres), float(distances.max()), sum(map(len, self._order))
        self.centres.append(int(rows[centre]))
        self.angles.append(2 * np.arcsin(min(1.0, radius / (2 * self.norm))) if self.norm else 0.0)
        self.parts.append([])
        self.rows.append(slice(start, start + len(rows)))
        if len(rows) <= _LEAF or not radius:
            self._order.append(rows)
            return node
        firsts, nearest, part = [centre], distances, np.zeros(len(rows), np.int64)
        while len(firsts) < min(_PARTS, 1 + len(rows) // (_LEAF // 2)) and nearest.max() > 0:
            firsts.append(int(np.argmax(nearest)))
            own = np.linalg.norm(points - points[firsts[-1]], axis=1)
            closer = own < nearest
            part[closer], nearest = len(firsts) - 1, np.where(closer, own, nearest)
        for i, first in enumerate(firsts):
            own = np.flatnonzero(part == i)
            self.parts[node].append(self._add(points[own], rows[own], int(np.searchsorted(own, first)), nearest[own]))
        return node

    def bounds(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The smallest and the largest score that a row of each node can have."""
        length = float(np.sqrt(query @ query)) * self.norm
        if not length:
            return np.zeros(len(self.centres)), np.zeros(len(self.centres))
        angle, spread = np.arccos(np.clip(self._middles @ query / length, -1, 1)), np.array(self.angles)
        slack = 0.5 + 1e-7 * length  # scores are whole numbers; angles are rounded
        return length * np.cos(np.minimum(np.pi, angle + spread)) - slack, length * np.cos(np.maximum(0, angle - spread)) + slack

    def search(self, query: np.ndarray, wanted: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each range of scores the ``k`` best ``wanted`` rows within it, and their scores; equal scores go by id."""
        least, most = self.bounds(query)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in low]
        need = low.astype(np.float64)
        waiting = [(-most[0], 0)] if len(most) else []
        while waiting:
            bound, node = heapq.heappop(waiting)
            if -bound < need.min():
                break
            if self.parts[node]:
                for part in self.parts[node]:
                    if ((most[part] >= need) & (least[part] <= high)).any():
                        heapq.heappush(waiting, (-most[part], part))
                continue
            rows = self.rows[node]
            scores = self.vectors[rows] @ query
            rows = np.flatnonzero((scores >= need.min()) & (scores <= high.max()) & wanted[rows])
            scores, rows = scores[rows].astype(np.int64), rows + self.rows[node].start
            for i in range(len(low)):
                near = (scores >= need[i]) & (scores <= high[i])
                if near.any():
                    own, value = np.concatenate([found[i][0], rows[near]]), np.concatenate([found[i][1], scores[near]])
                    best = np.lexsort((self.ids[own], -value))[:k]
                    found[i] = own[best], value[best]
                    if len(best) == k:
                        need[i] = found[i][1][-1]
        return found


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[CoverTree]:
    """Trees over the rows of a task, by length of their vectors."""
    waiting: dict[int, list] = {}

    def tree(length: int) -> CoverTree:
        return CoverTree(*(np.concatenate(x) for x in zip(*waiting.pop(length))))

    for batch in batches:
        lengths = batch["vector"].value_lengths().to_numpy(zero_copy_only=False)
        flat, starts = batch["vector"].flatten().to_numpy(zero_copy_only=False), np.cumsum(lengths) - lengths
        ids, labels = (batch[c].to_numpy(zero_copy_only=False) for c in ("vec_id", "label"))
        for length in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == length)
            waiting.setdefault(length, []).append((ids[rows], labels[rows], flat[starts[rows][:, None] + np.arange(length)]))
            if sum(len(p[0]) for p in waiting[length]) >= TREE_ROWS:
                yield tree(length)
    for length in list(waiting):
        yield tree(length)


def _positives(shared, k: int):
    def positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = np.array([-_EXACT]), np.array([_EXACT])
        for tree in _trees(batches):
            for anchor, (label, vector) in shared.value.items():
                if len(vector) == tree.vectors.shape[1]:
                    [(rows, scores)] = tree.search(vector, (tree.labels == label) & (tree.ids != anchor), *whole, k)
                    yield pa.record_batch({"anchor_id": pa.array([anchor] * len(rows), pa.int64()), "positive_id": pa.array(tree.ids[rows]), "positive_score": pa.array(scores)})

    return positives


def _negatives(shared, k: int, least: int, most: int):
    def negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree in _trees(batches):
            for anchor, (label, vector, positives) in shared.value.items():
                if len(vector) != tree.vectors.shape[1]:
                    continue
                ids, scores = (np.array(x, np.int64) for x in zip(*positives))
                found = tree.search(vector, tree.labels != label, -(-least * scores // 100), most * scores // 100, k)
                n = [len(rows) for rows, _ in found]
                columns = {"anchor_id": np.full(sum(n), anchor), "positive_id": np.repeat(ids, n), "positive_score": np.repeat(scores, n)}
                columns |= {"negative_id": tree.ids[np.concatenate([f[0] for f in found])], "negative_score": np.concatenate([f[1] for f in found])}
                yield pa.record_batch({c: pa.array(x, pa.int64()) for c, x in columns.items()})

    return negatives


def quantised(rows: DataFrame) -> DataFrame:
    """Rows (vec_id, label, embedding) with whole numbers as vectors.

    Left out are those whose id, label or embedding is null and those with a null or non-finite component.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good = rows.select("vec_id", "label", "embedding").where("vec_id is not null and label is not null").where(~F.coalesce(bad, F.lit(True)))
    vector = F.transform("embedding", lambda x: F.floor(F.lit(SCALE) * x.cast("double")))
    return good.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), vector.alias("vector"))


def _first(found: DataFrame, keys: list[str], score: str, tie: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), tie)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90) -> DataFrame:
    """Hard negatives for the best positives of each anchor, searched among all ``rows``.

    Both tables have vec_id, label and embedding. A score is the inner product
    with the anchor; higher ones come first, and equal ones go by vec_id. An anchor's
    positives are its first ``positives`` rows of the same label and another id.
    A positive's negatives are the first ``negatives`` rows of another label
    that score from ``least`` to ``most`` percent of what the positive does.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score. Rows that :func:`quantised` leaves out take no part, and
    vectors of different lengths aren't compared. Repeated rows are ranked each; of anchors
    that share an id the smallest label and vector count. Scores are exact
    up to 2^52. Anchors are searched for in blocks of about ``ANCHORS``, whose
    results are written to the shared folder one after another.
    """
    spark = rows.sparkSession
    path = fresh_dir(spark, "negatives")
    candidates = quantised(rows)
    first = quantised(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("own"))
    first.select("vec_id", "own.label", "own.vector").write.parquet(f"{path}/anchors")
    asked = spark.read.parquet(f"{path}/anchors")
    for i in range(blocks := 1 + asked.count() // ANCHORS):
        block = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == i)
        _mine(spark, candidates, block, positives, negatives, least, most).write.parquet(f"{path}/found/block={i}")
    return spark.read.parquet(f"{path}/found").select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _mine(spark: SparkSession, candidates: DataFrame, anchors: DataFrame, positives: int, negatives: int, least: int, most: int) -> DataFrame:
    """Hard negatives of as many anchors as can go to every worker."""
    own = {r.vec_id: (r.label, np.array(r.vector, np.float64)) for r in anchors.collect()}
    context = spark.sparkContext
    found = candidates.mapInArrow(_positives(context.broadcast(own), positives), "anchor_id long, positive_id long, positive_score long")
    pairs: dict[int, tuple] = {}
    for r in _first(found, ["anchor_id"], "positive_score", "positive_id", positives).collect():
        pairs.setdefault(r.anchor_id, (*own[r.anchor_id], []))[2].append((r.positive_id, r.positive_score))
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    near = candidates.mapInArrow(_negatives(context.broadcast(pairs), negatives, least, most), schema)
    return _first(near, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
