"""Finding benchmark passages in documents by Wu-Manber multi-pattern search over words.

Every run of ten consecutive words of a benchmark item is a test string (an
item of fewer words is one as a whole). A shift table, addressed by a hash of
two neighbouring words, says how far the search may jump; where it says zero,
the last two words select the test strings that end so, and comparing all
words confirms an occurrence. Many stretches of the documents are searched
side by side, one array operation per jump.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.llm.encoding import spread
from txnscope.llm.text import ALPHANUMERIC, groups, split_words

WINDOW = 10

#: Text bytes of benchmark items that are searched for in one pass; more items take more passes.
PASS_BYTES = 16 << 20

#: End positions that one search covers before the next takes over.
_STRETCH = 256
_TABLE = 1 << 20


def _slot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * 0x9E3779B1 + right * 0x85EBCA77) % _TABLE


@dataclass
class Patterns:
    """Distinct test strings of one length, sorted by their last two words.

    String i is the run of words that begins at ``starts[i]`` of ``words``, and the
    items that hold it are ``items[bounds[i]:bounds[i + 1]]``.
    """

    length: int
    words: np.ndarray
    starts: np.ndarray
    suffixes: np.ndarray
    shift: np.ndarray
    items: np.ndarray
    bounds: np.ndarray

    @classmethod
    def build(cls, words: np.ndarray, starts: np.ndarray, items: np.ndarray, length: int) -> Patterns:
        """Test strings from every run's start in ``words`` and the number of its item."""
        order = np.lexsort([items] + [words[starts + i] for i in range(length)])
        starts, items = starts[order], items[order]
        new = np.ones(len(starts), bool)
        new[1:] = np.logical_or.reduce([words[starts[1:] + i] != words[starts[:-1] + i] for i in range(length)])
        kept = new.copy()
        kept[1:] |= items[1:] != items[:-1]
        bounds = np.append((np.cumsum(kept) - 1)[new], kept.sum())
        starts = starts[new]
        shift = np.full(_TABLE, max(1, length - 1), np.uint8)
        for end in range(1, length):
            np.minimum.at(shift, _slot(words[starts + end - 1].astype(np.int64), words[starts + end].astype(np.int64)), length - 1 - end)
        if length == 1:
            shift[:] = 0
        last = words[starts + length - 1].astype(np.int64)
        return cls(length, words, starts, cls.suffix(words[starts + length - 2].astype(np.int64) if length > 1 else last * 0, last), shift, items[kept], bounds)

    @staticmethod
    def suffix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Orders test strings as they are sorted: by their last word, then the one before."""
        return (right << 32) | left

    def search(self, text: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """End positions of occurrences in ``text`` and the test string of each; -1 is a word that no item has."""
        length = self.length
        first, last = bounds[:-1] + length - 1, bounds[1:]
        stretches = np.maximum(0, -(-(last - first) // _STRETCH))
        starts = np.repeat(first, stretches) + _STRETCH * spread(np.zeros(len(stretches), np.int64), stretches)
        ends = np.minimum(starts + _STRETCH, np.repeat(last, stretches))
        candidates = []
        while len(starts):
            left, right = text[starts - 1] if length > 1 else np.zeros(len(starts), np.int64), text[starts]
            jump = self.shift[_slot(left, right)].astype(np.int64)
            jump[(left < 0) | (right < 0)] = max(1, length - 1)
            candidates.append(starts[(jump == 0)])
            starts = starts + np.maximum(jump, 1)
            going = starts < ends
            starts, ends = starts[going], ends[going]
        at = np.concatenate(candidates) if candidates else np.zeros(0, np.int64)
        known = text[at] >= 0
        at = at[known]
        wanted = self.suffix(text[at - 1] if length > 1 else text[at] * 0, text[at])
        low = np.searchsorted(self.suffixes, wanted, "left")
        size = np.searchsorted(self.suffixes, wanted, "right") - low
        at, tested = np.repeat(at, size), spread(low, size)
        for back in range(length - 1, -1, -1):
            same = text[at - back] == self.words[self.starts[tested] + length - 1 - back]
            at, tested = at[same], tested[same]
        return at, tested


def test_strings(texts: pa.Array, window: int = WINDOW) -> tuple[pa.Array, list[Patterns]]:
    """The words of benchmark texts and their test strings, grouped by length; items are numbers of texts."""
    words = split_words(texts, ALPHANUMERIC)
    codes, sizes = words.codes.astype(np.int32), np.diff(words.bounds)
    found = []
    for length in np.unique(np.minimum(sizes[sizes > 0], window)).tolist():
        own = np.flatnonzero(np.minimum(sizes, window) == length)
        runs = sizes[own] - length + 1
        found.append(Patterns.build(codes, spread(words.bounds[own], runs), np.repeat(own, runs).astype(np.int32), length))
    return words.vocabulary, found


def _search(shared, last: bool):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, patterns, item_ids = shared.value
        for batch in batches:
            for start, end in groups(batch["text"]):
                part = batch.slice(start, end - start)
                words = split_words(part["text"], ALPHANUMERIC)
                numbers = pc.index_in(words.vocabulary, value_set=vocabulary).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
                text = numbers[words.codes] if len(words.codes) else np.zeros(0, np.int64)
                edges = np.zeros(len(text) + 1, np.int64)
                items: dict[int, set[int]] = defaultdict(set)
                for group in patterns:
                    at, which = group.search(text, words.bounds)
                    np.add.at(edges, at - group.length + 1, 1)
                    np.add.at(edges, at + 1, -1)
                    for row, string in set(zip((np.searchsorted(words.bounds, at, "right") - 1).tolist(), which.tolist())):
                        items[row].update(group.items[group.bounds[string] : group.bounds[string + 1]].tolist())
                hit = np.cumsum(edges)[:-1] > 0
                earlier = zip(part["hits"], part["items"]) if "hits" in part.schema.names else [(None, None)] * len(part)
                hits, names = [], []
                for row, (old_hits, old_items) in enumerate(earlier):
                    a, z = words.bounds[row : row + 2]
                    own = np.flatnonzero(hit[a:z]) if row in items else np.zeros(0, np.int64)
                    hits.append(np.union1d(own, old_hits.values.to_numpy()) if old_hits is not None else own)
                    own_items = item_ids.take(pa.array(items.get(row, ()), pa.int64())).to_pylist()
                    names.append(sorted({*own_items, *(old_items.as_py() if old_items is not None else ())}))
                columns = {"doc_id": part["doc_id"], "n_words": pa.array(np.diff(words.bounds)), "hits": pa.array(hits, pa.list_(pa.int64())), "items": pa.array(names, pa.list_(pa.string()))}
                yield pa.record_batch(columns | ({} if last else {"text": part["text"]}))

    return search


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Where words of benchmark items (item_id, text) stand in documents (doc_id, text).

    Returns a row per document row: doc_id, n_words, hits (numbers of the words,
    from 0, that lie inside an occurrence of a test string) and items (ids, as
    text and sorted, of the items that occur). Words are runs of ASCII letters and
    digits and of all non-ASCII characters, ASCII capitals lower-cased. Null and
    empty texts have no words and items without words occur nowhere; an item
    without id counts under an empty id, and items that share an id count once.
    Other columns are not read.

    Only ``pass_bytes`` of item texts go to the workers at once, in as many
    passes over the documents, within the same stage, as the benchmark needs.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.col("text").cast("string").alias("text")).where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + total // pass_bytes
    found = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    id_type = found.schema["doc_id"].dataType.simpleString()
    for i in range(passes):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).toArrow()
        shared = spark.sparkContext.broadcast((*test_strings(own["text"].combine_chunks(), window), own["item_id"].combine_chunks()))
        last = i == passes - 1
        found = found.mapInArrow(_search(shared, last), f"doc_id {id_type}, n_words long, hits array<long>, items array<string>" + ", text string" * (not last))
    return found


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document the extent of its benchmark passages, and a digest of the items found (see ``find_passages``)."""
    found = find_passages(docs, benchmark)
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
