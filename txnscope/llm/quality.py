"""A quality classifier by attention over passages, learned from labels of whole documents.

A document is a bag of passages. Each passage is encoded from its characters
and words; gated attention weighs the encodings, and a logistic unit scores
their weighted sum. So the labels of whole documents teach which passages tell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.llm.encoding import spread
from txnscope.llm.text import NOT_SPACE, byte_view, groups, split_words
from txnscope.session import fresh_dir

#: Bytes of text whose passages are in memory at once; a longer text is taken by itself.
_GROUP_BYTES = 2 << 20

#: Words in a passage; only the last one of a document may have fewer.
PASSAGE_WORDS = 64

#: The model is fitted on this many labelled documents, and on this many passages of them, at most. A hash of their ids chooses them.
SAMPLED_DOCUMENTS, SAMPLED_PASSAGES = 12_000, 200_000

_CLASSES = [
    range(97, 123), range(65, 91), range(48, 58), range(128, 256), [10], [9, 32], [44, 46], [33, 63], [39, 45, 58, 59],
    [35, 36, 37, 38, 42, 64, 94, 126], [124], [60, 62, 91, 93, 123, 125, 61], [40, 41, 47, 92, 95, 34, 43, 96],
]  # the bytes whose shares describe a passage
FEATURES = len(_CLASSES) + 5


def passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of each text, and the number of passages per text.

    Passages cover the whole text. A text without words is one passage of zeros.
    """
    data, offsets = byte_view(column)
    words = split_words(column, NOT_SPACE)
    counts = np.diff(words.bounds)
    number = np.maximum(1, -(-counts // PASSAGE_WORDS))
    row = np.repeat(np.arange(len(counts)), number)
    first = words.bounds[:-1][row] + spread(np.zeros(len(number), np.int64), number) * PASSAGE_WORDS
    last = np.minimum(first + PASSAGE_WORDS, words.bounds[1:][row])
    features = np.zeros((len(row), FEATURES), np.float32)
    full = np.flatnonzero(last > first)
    if not len(full):
        return features, number
    first, last = first[full], last[full]
    inside = NOT_SPACE[data]
    begins = inside & ~np.concatenate([[False], inside[:-1]])
    begins[offsets[:-1][offsets[:-1] < offsets[1:]]] = inside[offsets[:-1][offsets[:-1] < offsets[1:]]]
    at = np.flatnonzero(begins)
    start = at[first]
    stop = np.where(last < words.bounds[1:][row[full]], at[np.minimum(last, len(at) - 1)], offsets[1:][row[full]])
    length = np.maximum(1, stop - start)
    kinds = np.zeros(256, np.uint8)
    for i, members in enumerate(_CLASSES):
        kinds[list(members)] = i + 1
    # Each second sum is of what lies between passages; the byte added at the end makes the last bound a valid one.
    kind, bounds = np.append(kinds[data], np.uint8(0)), np.stack([start, stop], 1).ravel()
    for i in range(len(_CLASSES)):
        features[full, i] = np.add.reduceat(kind == i + 1, bounds, dtype=np.int64)[::2] / length
    n = last - first
    codes = words.codes
    same = np.concatenate([[0, 0], np.cumsum(codes[1:] == codes[:-1])])
    pairs = np.concatenate([[0, 0, 0], np.cumsum(codes[2:] == codes[:-2])]) if len(codes) > 1 else np.zeros(2)
    ends = np.repeat(np.arange(len(n)), n)
    distinct = np.bincount(np.unique(ends.astype(np.int64) << 32 | codes[spread(first, n)]) >> 32, minlength=len(n))
    extra = len(_CLASSES)
    features[full, extra] = (same[last] - same[first + 1]) / n
    features[full, extra + 1] = (pairs[last] - pairs[np.minimum(first + 2, last)]) / n
    features[full, extra + 2] = distinct / n
    features[full, extra + 3] = np.log1p(length / n) / 4
    features[full, extra + 4] = np.log1p(n) / 8
    return features, number


class Model:
    """Encoder, gated attention and scoring unit; ``fit`` learns them together by gradient descent."""

    WIDTH = 16

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed).normal
        w = self.WIDTH
        self.mean, self.scale = np.zeros(FEATURES), np.ones(FEATURES)
        self.p = {"encode": draw(0, FEATURES**-0.5, (FEATURES, w)), "encode_0": np.zeros(w), "tanh": draw(0, w**-0.5, (w, w)), "gate": draw(0, w**-0.5, (w, w)), "attend": draw(0, w**-0.5, w), "score": draw(0, w**-0.5, w), "score_0": np.zeros(1)}

    def _forward(self, features: np.ndarray, number: np.ndarray) -> dict:
        p, starts = self.p, np.cumsum(number) - number
        x = (features - self.mean) / self.scale
        h = np.tanh(x @ p["encode"] + p["encode_0"])
        t, g = np.tanh(h @ p["tanh"]), 1 / (1 + np.exp(-(h @ p["gate"])))
        a = (t * g) @ p["attend"]
        a = np.exp(a - np.repeat(np.maximum.reduceat(a, starts), number))
        a /= np.repeat(np.add.reduceat(a, starts), number)
        z = np.add.reduceat(h * a[:, None], starts)
        return {"x": x, "h": h, "t": t, "g": g, "a": a, "z": z, "y": 1 / (1 + np.exp(-np.clip(z @ p["score"] + p["score_0"], -30, 30)))}

    def score(self, features: np.ndarray, number: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each document."""
        return self._forward(features, number)["y"] if len(number) else np.zeros(0)

    def fit(self, features: np.ndarray, number: np.ndarray, labels: np.ndarray, rounds: int = 400, rate: float = 0.02, decay: float = 1e-4) -> Model:
        self.mean, self.scale = features.mean(0), features.std(0) + 1e-3
        starts, m, v = np.cumsum(number) - number, {}, {}
        for step in range(1, rounds + 1):
            f, p = self._forward(features, number), self.p
            error = (f["y"] - labels) / len(labels)
            dz = np.repeat(error[:, None] * p["score"], number, 0)
            da = (dz * f["h"]).sum(1)
            da = f["a"] * (da - np.repeat(np.add.reduceat(f["a"] * da, starts), number))
            tg = da[:, None] * p["attend"]
            dt, dg = tg * f["g"] * (1 - f["t"] ** 2), tg * f["t"] * f["g"] * (1 - f["g"])
            dh = (dz * f["a"][:, None] + dt @ p["tanh"].T + dg @ p["gate"].T) * (1 - f["h"] ** 2)
            grads = {"encode": f["x"].T @ dh, "encode_0": dh.sum(0), "tanh": f["h"].T @ dt, "gate": f["h"].T @ dg, "attend": (f["t"] * f["g"]).T @ da, "score": f["z"].T @ error, "score_0": error.sum(keepdims=True)}
            for k, grad in grads.items():
                grad = grad + decay * p[k]
                m[k] = 0.9 * m.get(k, 0) + 0.1 * grad
                v[k] = 0.999 * v.get(k, 0) + 0.001 * grad**2
                p[k] = p[k] - rate * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.999**step)) + 1e-8)
        return self


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from learning: a third of all ids, by their checksum; rows without id are not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in groups(batch["text"], _GROUP_BYTES):
            features, number = passages(batch["text"].slice(start, end - start))
            ends = np.cumsum(number)
            rows = [features[a:z].tobytes() for a, z in zip(ends - number, ends)]
            given = batch.select(["place", "quality"]).slice(start, end - start).columns
            yield pa.record_batch([*given, pa.array(number, pa.int64()), pa.array(rows, pa.binary())], ["place", "quality", "passages", "features"])


def train(docs: DataFrame, labels: DataFrame, sampled: int = SAMPLED_DOCUMENTS, most_passages: int = SAMPLED_PASSAGES) -> Model:
    """Fit the model on labelled documents outside the held-out third.

    ``labels`` has doc_id and quality; rows without either are ignored, and of
    several labels of a document the lowest counts. Documents are learned whole:
    those that would exceed ``most_passages`` are left out. Without labels the
    model keeps its first random weights.
    """
    spark = docs.sparkSession
    known = labels.where("quality is not null and doc_id is not null").where(~held_out()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = known.withColumn("place", F.xxhash64("doc_id")).orderBy("place", "doc_id").limit(sampled)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("place", F.col("quality").cast("int"), F.col("text").cast("string"))
    path = f"{fresh_dir(spark, 'passages')}/table"
    texts.mapInArrow(_encode, "place long, quality int, passages long, features binary").write.parquet(path)
    bags = spark.read.parquet(path)
    sizes = bags.groupBy("place").agg(F.sum("passages").alias("passages")).where(F.col("passages") <= most_passages).orderBy("place").collect()
    fitting = int(np.searchsorted(np.cumsum([r.passages for r in sizes]), most_passages, side="right"))
    places = spark.createDataFrame(pa.table({"place": pa.array([r.place for r in sizes[:fitting]], pa.int64())}))
    rows = bags.join(F.broadcast(places), "place").orderBy("place").select("quality", "features").collect()
    if not rows:
        return Model()
    features = [np.frombuffer(r.features, np.float32).reshape(-1, FEATURES) for r in rows]
    return Model().fit(np.concatenate(features).astype(np.float64), np.array([len(f) for f in features]), np.array([float(r.quality > 0) for r in rows]))


def scorer(model: Model):
    """A function from a column of texts to the probability of label 1. Texts go to Python once and only scores return."""

    def score(texts: pa.Array) -> pa.Array:
        found = [model.score(*passages(texts.slice(start, end - start))) for start, end in groups(texts, _GROUP_BYTES)]
        return pa.array(np.concatenate([np.zeros(0), *found]))

    return F.arrow_udf(score, "double")


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """The quality of documents (doc_id, text), a row per document row: doc_id, held_out, score, predicted.

    The score is the probability of label 1 and rests on the whole text alone.
    Null and empty texts share one score. Other columns are not read.
    """
    scored = docs.select("doc_id", scorer(model)(F.col("text").cast("string")).alias("score"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
