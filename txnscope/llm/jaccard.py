"""Joining documents whose sets of word 5-grams overlap by a Jaccard similarity of 0.8 or more.

The tokens of a set, its 5-grams, are hashed into groups, and the number of tokens per
group makes the set a point. Two sets share no more tokens than the sum of
their points' coordinate-wise minima, so an R-tree over points finds all pairs
that may be similar, and comparing the sets settles those.

Points of all documents would be too many for one tree. A set therefore also
has keys: every two neighbours among its lowest hashes make one. Similar sets
share keys, while sets that only have a passage in common mostly don't, so each
group of documents with a common key gets a tree of its own. Large such groups
first link every member to one of them. After that only members that are still
apart are searched for links, first in their largest groups and then in all,
most promising pairs first, in rounds that go on until every pair that may be
similar is compared or connected.

Before any texts are fetched, a pair must also share enough of its lowest
hashes, which a small bitmap per set tells. So only texts of likely pairs move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnscope.llm.components import components
from txnscope.llm.text import NOT_SPACE, groups, hash_values, mix, split_words
from txnscope.session import fresh_dir

WORDS = 5

#: Sets are similar if PERCENT * union <= 100 * intersection.
PERCENT = 80

#: Lowest hashes of a set that make its keys. A link is lost only if, of as many random members of the union,
#: no two neighbours are in both sets, which has a chance of about 2e-12. Sets no larger than this lose none.
LOWEST = 40

#: Coordinates of a point.
GROUPS = 64

#: Groups of more sets than this first link their members to one of them, each in its LEADERS largest groups.
SMALL_GROUP, LEADERS = 8, 2

#: Sets in one search of a large group; several searches together compare all of them.
SEARCHED = 2000

#: The sketch of a set has this many bits, and each of so many lowest hashes sets one. Most sets have no more hashes.
SKETCH, SKETCHED = 4096, 1024

#: Bytes of texts that are compared at once, and that go to a Python worker at once.
COMPARED_BYTES = 4 << 20

#: Bits of the filter that keeps most texts without candidates out of a shuffle. It has this size for any corpus.
_FILTER = 1 << 24
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_WEIGHTS = mix(np.arange(1, WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct runs of five words; a shorter text is one run, one without words has none."""
    words = split_words(column, NOT_SPACE)
    hashes = hash_values(words.vocabulary)[words.codes] if len(words.codes) else np.zeros(0, np.uint64)
    runs = np.zeros(max(0, len(hashes) - WORDS + 1), np.uint64)
    for i in range(WORDS):
        runs += hashes[i : i + len(runs)] * _WEIGHTS[i]
    runs = mix(runs) >> np.uint64(1)
    found = []
    for a, z in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if z - a >= WORDS:
            found.append(np.unique(runs[a : z - WORDS + 1]))
        elif z > a:
            found.append(mix((hashes[a:z] * _WEIGHTS[: z - a]).sum(keepdims=True) + np.uint64(z - a)) >> np.uint64(1))
        else:
            found.append(runs[:0])
    return found


def set_hash(shingles: np.ndarray) -> int:
    """One number for a whole set."""
    return int(mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, name, point, sketch and keys of each text's set; of equal sets in a task only the first has the last three."""
    seen: set[int] = set()
    for batch in batches:
        for start, end in groups(batch["text"]):
            rows = []
            for shingles in shingle_sets(batch["text"].slice(start, end - start)):
                node = set_hash(shingles) if len(shingles) else None
                if node is None or node in seen:
                    rows.append((len(shingles), node, None, None, None))
                    continue
                seen.add(node)
                lowest = shingles[:LOWEST]
                keys = mix(lowest[:-1] + mix(lowest[1:]))
                sketch = np.bincount((shingles[:SKETCHED] % np.uint64(SKETCH)).astype(np.int64), minlength=SKETCH) > 0
                point = np.bincount((mix(shingles) >> np.uint64(58)).astype(np.int64), minlength=GROUPS)
                rows.append((len(shingles), node, point.astype("<u4").tobytes(), np.packbits(sketch).tobytes(), keys.view(np.int64)))
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64())))]
            given = batch.select(["doc_id", "text_hash"]).slice(start, end - start).columns
            yield pa.record_batch([*given, *columns], ["doc_id", "text_hash", "n_shingles", "node", "point", "sketch", "keys"])


def _may_match(a: np.ndarray, b: np.ndarray, size_a, size_b) -> np.ndarray:
    """Whether sets with these points and sizes can be similar: the summed minima bound what they share."""
    return (100 + PERCENT) * np.minimum(a, b).sum(-1, dtype=np.int64) >= PERCENT * (size_a + size_b)


def _sketches(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, SKETCH // 64)


def _doubled(sketches: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many hashes in each set's sketch have no bit of their own."""
    return np.minimum(sizes, SKETCHED) - np.bitwise_count(sketches).sum(-1, dtype=np.int64)


def _likeness(a: np.ndarray, b: np.ndarray, doubled: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """How much of what similar sets must share two sketches can have in common, or -1 if the sets can't be similar.

    Two sketches share no more hashes than common bits and the smaller number of doubled hashes.
    Sketches of small sets hold all hashes, so that bound is certain. Of a larger set's lowest hashes, a random
    sample, similar sets miss the expected number by eight standard deviations with a chance of about 1e-12.
    """
    shared = np.bitwise_count(a & b).sum(-1, dtype=np.int64) + doubled
    larger = np.maximum(size_a, size_b)
    share = PERCENT / (100 + PERCENT) * (size_a + size_b) / larger
    sampled = np.minimum(larger, SKETCHED)
    slack = np.where(larger > SKETCHED, 8 * np.sqrt(sampled * share * (1 - share)), 1e-6)
    return np.where(shared >= sampled * share - slack, shared / (sampled * share), -1.0)


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b, size_a, size_b = _sketches(batch["sketch_a"]), _sketches(batch["sketch_b"]), batch["size_a"].to_numpy(), batch["size_b"].to_numpy()
        near = _likeness(a, b, np.minimum(_doubled(a, size_a), _doubled(b, size_b)), size_a, size_b) >= 0
        yield batch.select(["a", "b"]).filter(pa.array(near))


class Tree:
    """An R-tree node over some points: the largest coordinates and the smallest set below it."""

    LEAF = 32

    def __init__(self, points: np.ndarray, sizes: np.ndarray, rows: np.ndarray):
        self.rows, self.top, self.least = rows, points[rows].max(0), sizes[rows].min()
        self.parts: list[Tree] = []
        if len(rows) > self.LEAF:
            own = points[rows]
            ordered = rows[np.argsort(own[:, np.argmax(own.max(0) - own.min(0))], kind="stable")]
            self.parts = [Tree(points, sizes, x) for x in np.array_split(ordered, 2)]

    def pairs(self, other: Tree, points: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows below this node and below ``other`` that may be similar."""
        if not _may_match(self.top, other.top, self.least, other.least):
            return
        if self.parts or other.parts:
            for a in self.parts or [self]:
                for b in other.parts or [other]:
                    yield from a.pairs(b, points, sizes)
        else:
            a, b = np.repeat(self.rows, len(other.rows)), np.tile(other.rows, len(self.rows))
            near = _may_match(points[a], points[b], sizes[a], sizes[b])
            yield a[near], b[near]


class _Likeliest:
    """The ``most`` likeliest partners of each row, of pairs that come a few at a time."""

    def __init__(self, nodes: np.ndarray, most: int):
        self._nodes, self._most, self._room = nodes, most, 2 * (most + 1) * len(nodes)
        self._parts, self._pairs = [], 0

    def add(self, a: np.ndarray, b: np.ndarray, likeness: np.ndarray) -> None:
        near = likeness >= 0
        if near.any():
            self._parts.append((a[near].astype(np.int32), b[near].astype(np.int32), likeness[near].astype(np.float32)))
            self._pairs += int(near.sum())
            if self._pairs > self._room:
                self._prune()

    def _prune(self) -> np.ndarray:
        """Keep one partner more than wanted, which tells that there are more; returns each pair's place in its row."""
        a, b, likeness = (np.concatenate([p[i] for p in self._parts]) if self._parts else np.zeros(0, np.int32) for i in range(3))
        order = np.lexsort((self._nodes[b], -likeness, a))
        a, b, likeness = a[order], b[order], likeness[order]
        place = np.arange(len(a)) - np.searchsorted(a, a)
        kept = place <= self._most
        self._parts, self._pairs = [(a[kept], b[kept], likeness[kept])], int(kept.sum())
        return place[kept]

    def result(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The pairs, and the rows that have further partners."""
        place = self._prune()
        [(a, b, _)] = self._parts
        return a[place < self._most], b[place < self._most], a[place == self._most]


def _search(most: int):
    """Find, for each member of a group, the ``most`` likeliest others that it isn't connected to; a null says there are more."""

    def search(table: pa.Table) -> pa.Table:
        nodes, sizes, root, part = (table[c].to_numpy() for c in ("node", "n_shingles", "root", "part"))
        names, root, counts = np.unique(root, return_inverse=True, return_counts=True)
        # Every pair that is apart has a member outside the largest component.
        rest = np.flatnonzero(root != counts.argmax())
        empty = pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        if not len(rest):
            return empty
        points = np.frombuffer(b"".join(table["point"].to_pylist()), "<u4").reshape(-1, GROUPS)
        sketches = _sketches(table["sketch"])
        doubled = _doubled(sketches, sizes)
        # A search over two parts of a group leaves the pairs inside a part to that part's own search.
        within = table["low"][0].as_py() == table["high"][0].as_py()
        likeliest = _Likeliest(nodes, most)
        for a, b in Tree(points, sizes, rest).pairs(Tree(points, sizes, np.arange(len(nodes))), points, sizes):
            kept = (root[a] != root[b]) & (within | (part[a] != part[b]))
            a, b = a[kept], b[kept]
            likeliest.add(a, b, _likeness(sketches[a], sketches[b], np.minimum(doubled[a], doubled[b]), sizes[a], sizes[b]))
        a, b, more = likeliest.result()
        low, high = np.minimum(nodes[a], nodes[b]), np.maximum(nodes[a], nodes[b])
        return pa.table({"a": pa.array(np.append(low, nodes[more])), "b": pa.concat_arrays([pa.array(high), pa.nulls(len(more), pa.int64())])})

    return search


def _candidates(members: DataFrame, most: int) -> DataFrame:
    """Search every group of ``members`` (group, size, node, root, n_shingles, point, sketch); large ones in several parts.

    Groups may find the same pairs.
    """
    parts = F.ceil(F.col("size") / SEARCHED).cast("int")
    split = members.withColumn("part", F.pmod(F.xxhash64("node"), parts).cast("int")).withColumn("with", F.explode(F.sequence(F.lit(0), parts - 1)))
    split = split.withColumns({"low": F.least("part", "with"), "high": F.greatest("part", "with")}).drop("with", "size")
    return split.groupBy("group", "low", "high").applyInArrow(_search(most), "a long, b long")


def _texts(shared):
    """The texts whose hash passes the filter, once per task."""

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            hashes = batch["text_hash"].to_numpy()
            new = []
            for i in np.flatnonzero(shared.value[hashes % _FILTER]).tolist():
                if hashes[i] not in seen:
                    seen.add(hashes[i])
                    new.append(i)
            yield batch.take(pa.array(new, pa.int64()))

    return texts


def _filter(hashes: DataFrame) -> np.ndarray:
    """A bitmap of fixed size in which the bits of all given text hashes are set."""
    bit = F.pmod("text_hash", F.lit(_FILTER))
    placed = hashes.select((bit / 32).cast("int").alias("word"), (bit % 32).cast("int").alias("place"))
    words = placed.groupBy("word").agg(F.expr("bit_or(shiftleft(1L, place))").alias("bits"))
    packed = np.zeros(_FILTER // 32, "<u4")
    for r in words.collect():
        packed[r.word] = r.bits
    return np.unpackbits(packed.view(np.uint8), bitorder="little").astype(bool)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose texts have similar sets. A text that comes in several pairs is taken apart once per group."""
    for batch in batches:
        texts = [batch[c].cast(pa.large_string()) for c in ("text_a", "text_b")]
        ends = np.cumsum(sum(pc.binary_length(t).to_numpy(zero_copy_only=False) for t in texts))
        start = 0
        while start < len(batch):
            end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + COMPARED_BYTES, side="right")))
            known = pa.chunked_array([t.slice(start, end - start) for t in texts]).combine_chunks().dictionary_encode()
            sets, codes = shingle_sets(known.dictionary), known.indices.to_numpy()
            similar = []
            for i, j in zip(codes[: end - start].tolist(), codes[end - start :].tolist()):
                shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                similar.append(100 * shared >= PERCENT * (len(sets[i]) + len(sets[j]) - shared))
            yield batch.select(["a", "b"]).slice(start, end - start).filter(pa.array(similar, pa.bool_()))
            start = end


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs of sets (a, b) that are similar, by comparing all of both; only one text of each set is fetched from ``docs``."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = _stored(sets.select("node", "text_hash").join(nodes, "node"), "wanted")
    shared = docs.sparkSession.sparkContext.broadcast(_filter(wanted))
    found = docs.select("text_hash", "text").mapInArrow(_texts(shared), "text_hash long, text string").join(wanted, "text_hash")
    texts = _stored(found.dropDuplicates(["node"]).select("node", "text"), "texts")
    left = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(_compare, "a long, b long")


def _shared_keys(keyed: DataFrame) -> DataFrame:
    """The keys that several sets have, of rows (node, key): key, size, first (the least node) and group.

    Many keys of near copies have the same members. The members' sum names such
    a group, so that it is searched once. It is a decimal, as the sum of a
    few 64-bit hashes can already exceed a long.
    """
    total = F.sum(F.col("node").cast("decimal(38,0)"))
    by_key = keyed.groupBy("key").agg(F.count("*").alias("size"), F.min("node").alias("first"), F.max("node").alias("last"), total.alias("sum"))
    return by_key.where("first != last").select("key", "size", "first", F.xxhash64("size", "first", "sum").alias("group"))


def _largest_groups(members: DataFrame) -> DataFrame:
    """Each set in its LEADERS largest groups only. Similar sets share many groups, and each of them would find the same pairs."""
    place = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("size"), "group"))
    return members.withColumn("place", place).where(F.col("place") <= LEADERS).drop("place")


def _stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table and read it back. Rows go to Python workers in batches bounded by their size, as texts can be long."""
    conf, path = table.sparkSession.conf, f"{fresh_dir(table.sparkSession, name)}/table"
    before = conf.get(_BATCH_BYTES)
    conf.set(_BATCH_BYTES, str(2 * COMPARED_BYTES))
    try:
        table.write.option("compression", "zstd").parquet(path)
    finally:
        conf.set(_BATCH_BYTES, before)
    return table.sparkSession.read.parquet(path)


def similar_groups(docs: DataFrame) -> DataFrame:
    """Group documents (doc_id, text) that links of similar texts connect.

    Returns a row per document row: doc_id, n_shingles (distinct 5-grams of
    words; words are separated by ASCII white space and ASCII capitals count as
    lower case) and component_id, the smallest doc_id of its group. A text of
    fewer than five words has itself as its only 5-gram; null texts and texts
    without words have none and are alone, with their own id. Sets are told
    apart by 64-bit hashes. Other columns are not read.

    Intermediate tables are written to the shared checkpoint folder.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).withColumn("text_hash", F.xxhash64("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, text_hash long, n_shingles long, node long, point binary, sketch binary, keys array<long>"
    signed = _stored(texts.mapInArrow(_signatures, schema), "signatures")

    # Copies of a text in several tasks are one set, or groups would count as larger than they are.
    sets = _stored(signed.where("point is not null").select("node", "text_hash", "n_shingles", "point", "sketch", "keys").dropDuplicates(["node"]), "sets")
    keyed = sets.select("node", F.explode("keys").alias("key"))
    members = _stored(keyed.join(_shared_keys(keyed), "key").select("group", "size", "first", "node").distinct(), "members")

    points = sets.drop("keys", "text_hash")
    small = members.where(F.col("size") <= SMALL_GROUP).withColumn("root", F.col("node"))
    leaders = members.where(F.col("size") > SMALL_GROUP).where("node != first").groupBy("node").agg(F.sort_array(F.collect_set(F.struct("size", "first")), False).alias("first"))
    stars = leaders.select(F.explode(F.array_distinct(F.slice("first.first", 1, LEADERS))).alias("a"), F.col("node").alias("b"))
    sketches = points.select("node", "sketch", "n_shingles")
    stars = stars.join(sketches.toDF("a", "sketch_a", "size_a"), "a").join(sketches.toDF("b", "sketch_b", "size_b"), "b").mapInArrow(_alike, "a long, b long")
    first = _stored(_candidates(small.drop("first").join(points, "node"), SMALL_GROUP).union(stars).distinct(), "pairs")
    roots, tested, most, more = components(_stored(_verified(first, sets, texts), "links")), first, 16, True
    partial = True
    while more:
        large = members.where(F.col("size") > SMALL_GROUP).join(roots.withColumnRenamed("vertex", "node"), "node", "left").withColumn("root", F.coalesce("root", "node"))
        apart = large.groupBy("group").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("group")
        large = large.join(apart, "group").drop("first")
        if partial:
            large = _largest_groups(large)
        pairs = _stored(_candidates(large.join(points, "node"), most).distinct(), "pairs")
        more = partial or not pairs.where("b is null").isEmpty()
        partial = False
        new = _stored(pairs.where("b is not null").join(tested, ["a", "b"], "left_anti"), "pairs")
        found = _stored(_verified(new, sets, texts), "links")
        if not found.isEmpty():
            roots = components(roots.union(found))
        tested = tested.union(new)
        most *= 64

    grouped = signed.select("doc_id", "n_shingles", "node").join(roots.withColumnRenamed("vertex", "node"), "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = grouped.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(least, "root", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
