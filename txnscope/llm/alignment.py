"""Aligning the tokens of two tokenizers, and counting which tokens of both end together.

Both tokenizers see a text with a space before it. Where a token of each ends at
the same byte, the two are linked, and the texts of the tokens between such
places are the same. Every distinct piece of text is aligned once.

How often a pair is linked in all texts takes an external count. Each block of
texts spills its records (pair, document, how often) as compressed runs, dealt by
the lowest digits of the second tokenizer's id and sorted by that id first.
Totals of the runs are merged with a heap, a bounded number at a time, until one
sorted run per digit is left. As all pairs of a second id stand together there,
the highest count of each id is known on the way. A last pass reads the spilled
records again and gives each document the counts of its pairs.

Linked tokens end with the same bytes, so one is a suffix of the other. That
bounds the number of pairs by the vocabularies, whatever the texts, and the
merged counts can go to every worker.
"""

from __future__ import annotations

import copy
import hashlib
import heapq
import itertools
import os
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from txnscope.llm.encoding import byte_characters, cut, piece_encoder, spread
from txnscope.llm.text import byte_view, distinct, groups
from txnscope.session import fresh_dir

#: Runs by the lowest digits of the second id, runs merged at once, and bytes of text whose records are spilled together.
DIGITS, MERGED, BLOCK_BYTES = 64, 64, 4 << 20

#: Distinct pieces of text that a worker remembers.
REMEMBERED = 300_000

_ID_BITS = 28


class Aligner:
    """Aligns texts, and remembers what it found out about their pieces."""

    def __init__(self, first_path: str, second_path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._first = Tokenizer.from_file(first_path)
        self._first.no_truncation()
        self._first.no_padding()
        self._first.encode_special_tokens = True
        self._plain = piece_encoder(first_path)
        self._second = SentencePieceProcessor(model_file=second_path)
        stands_for = {chr(c): bytes([b]) for b, c in byte_characters().items()}
        vocabulary = self._first.get_vocab()
        self.first_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.first_bytes[i] = b"".join(stands_for.get(c, c.encode()) for c in token)
        pieces = self._second.id_to_piece(list(range(len(self._second))))
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self._second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self._forget()

    def _forget(self) -> None:
        self._known: dict[bytes, int] = {}
        #: For each piece: whether both tokenizers keep its bytes, and its numbers of first ids, second ids and links.
        self._counts = np.zeros((0, 4), np.int64)
        self._groups: list[bytes] = []
        self._links = np.zeros(0, np.int64)

    def _encode(self, pieces: list[bytes]) -> tuple[list[list[int]], list[list[int]]]:
        # Names of special tokens are ordinary text here.
        first = [self._plain(x) if b"<|" not in x else self._first.encode(x.decode(), add_special_tokens=False).ids for x in pieces]
        # A letter takes the space that this tokenizer puts before a text; no token reaches from it into a piece.
        return first, [ids[1:] for ids in self._second.encode(["a" + x.decode() for x in pieces], num_threads=1)]

    def _learn(self, new: list[bytes]) -> None:
        first, second = (_Tokens(ids, table) for ids, table in zip(self._encode(new), (self.first_bytes, self.second_bytes)))
        same = first.stands_for(new) & second.stands_for(new)
        first, second = first.of(same), second.of(same)
        last_of_first, last_of_second = np.isin(first.ends, second.ends), np.isin(second.ends, first.ends)
        links = np.bincount(first.row[last_of_first], minlength=len(new))
        counts = np.stack([same, np.bincount(first.row, minlength=len(new)), np.bincount(second.row, minlength=len(new)), links], 1)
        self._groups += _written(first, last_of_first, second, last_of_second, len(new))
        self._known.update(zip(new, range(len(self._known), len(self._known) + len(new))))
        self._counts = np.concatenate([self._counts, counts])
        self._links = np.concatenate([self._links, link_key(first.ids[last_of_first], second.ids[last_of_second])])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Numbers of first ids, second ids and links of each text, digests of its groups, and the text and pair of each link."""
        column = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts.cast(pa.large_string()), pa.scalar("", pa.large_string()))
        empty = pc.equal(pc.binary_length(texts), 0).fill_null(True)
        data, offsets = byte_view(pc.if_else(empty, pa.scalar(None, pa.large_string()), column))
        if not len(data):
            return np.zeros((len(texts), 3), np.int64), [""] * len(texts), np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = cut(data, offsets)
        at = at[data[at] != 13]  # the second vocabulary has punctuation followed by a carriage return
        codes, values = distinct(data, np.append(at, len(data)))
        bounds, values = np.searchsorted(at, offsets), values.to_pylist()
        if len(self._known) + len(values) > REMEMBERED:
            self._forget()
        if new := [x for x in values if x not in self._known]:
            self._learn(new)
        known = np.fromiter((self._known[x] for x in values), np.int64, len(values))[codes]
        rows = np.repeat(np.arange(len(texts)), np.diff(bounds))
        bad = np.zeros(len(texts), bool)
        bad[rows[self._counts[known, 0] == 0]] = True
        known, rows = known[~bad[rows]], rows[~bad[rows]]
        counts = np.stack([np.bincount(rows, self._counts[known, i], len(texts)) for i in (1, 2, 3)], 1).astype(np.int64)
        ends = np.searchsorted(rows, np.arange(len(texts) + 1))
        digests = [self._digest(known[a:z]) if z > a else "" for a, z in zip(ends[:-1].tolist(), ends[1:].tolist())]
        n = self._counts[known, 3]
        return counts, digests, np.repeat(rows, n), self._links[spread((np.cumsum(self._counts[:, 3]) - self._counts[:, 3])[known], n)]

    def _digest(self, known: np.ndarray) -> str:
        return hashlib.sha256(b"".join([self._groups[i] for i in known.tolist()])[:-1]).hexdigest()


class _Tokens:
    """The ids of several pieces in a row, the piece of each, and the byte at which it ends."""

    def __init__(self, ids: list[list[int]], table: list[bytes]):
        self.table, n = table, np.fromiter(map(len, ids), np.int64, len(ids))
        self.row = np.repeat(np.arange(len(ids)), n)
        self.ids = np.fromiter(itertools.chain.from_iterable(ids), np.int64, len(self.row))
        self.sizes = np.fromiter(map(len, table), np.int64, len(table))[self.ids]
        self.ends = np.cumsum(self.sizes)

    def stands_for(self, pieces: list[bytes]) -> np.ndarray:
        """Which pieces equal the bytes of their ids."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        same = np.bincount(self.row, self.sizes, len(pieces)) == lengths
        mine = np.frombuffer(b"".join([self.table[i] for i in self.ids[same[self.row]].tolist()]), np.uint8)
        given = np.frombuffer(b"".join(itertools.compress(pieces, same.tolist())), np.uint8)
        if (wrong := np.flatnonzero(mine != given)).size:
            same[np.flatnonzero(same)[np.searchsorted(np.cumsum(lengths[same]), wrong, side="right")]] = False
        return same

    def of(self, chosen: np.ndarray) -> _Tokens:
        """The ids of some pieces only."""
        part, kept = copy.copy(self), chosen[self.row]
        part.row, part.ids, part.sizes = self.row[kept], self.ids[kept], self.sizes[kept]
        part.ends = np.cumsum(part.sizes)
        return part


def _written(first: _Tokens, last_of_first: np.ndarray, second: _Tokens, last_of_second: np.ndarray, rows: int) -> list[bytes]:
    """The groups of each piece as text: first ids, a bar, second ids, a semicolon, all ids of one side with commas between."""
    before_first = np.cumsum(last_of_first) - last_of_first  # groups before each token
    before_second = np.cumsum(last_of_second) - last_of_second
    place_first = np.arange(len(first.ids)) + np.append(0, np.flatnonzero(last_of_second) + 1)[before_first]
    place_second = np.arange(len(second.ids)) + (np.flatnonzero(last_of_first) + 1)[before_second]
    ids, marks = np.zeros(len(first.ids) + len(second.ids), np.int64), np.zeros(len(first.ids) + len(second.ids), np.uint8)
    ids[place_first], ids[place_second] = first.ids, second.ids
    marks[place_first] = np.where(last_of_first, ord("|"), ord(","))
    marks[place_second] = np.where(last_of_second, ord(";"), ord(","))
    digits = np.arange(ids.max(initial=0) + 1).astype("S9").view(np.uint8).reshape(-1, 9)
    text = np.column_stack([digits[ids], marks])
    used = text > 0
    row = np.zeros(len(ids), np.int64)
    row[place_first], row[place_second] = first.row, second.row
    ends = np.cumsum(np.bincount(row, used.sum(1), rows).astype(np.int64)).tolist()
    data = text[used].tobytes()
    return [data[a:z] for a, z in zip([0, *ends], ends)]


def link_key(first, second):
    """A number for a pair of ids that sorts by the second id's lowest digits, then by that id, then by the first."""
    return (second % DIGITS) << 2 * _ID_BITS | second << _ID_BITS | first


def _pack(*columns: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(b"".join(np.ascontiguousarray(c).tobytes() for c in columns))


def _unpack(run: bytes, *kinds: type) -> list[np.ndarray]:
    """The columns of a run, which are of equal length."""
    data, found, at = zstandard.ZstdDecompressor().decompress(run), [], 0
    rows = len(data) // sum(np.dtype(k).itemsize for k in kinds)
    for kind in kinds:
        found.append(np.frombuffer(data, kind, rows, at))
        at += found[-1].nbytes
    return found


def _digit_bounds(keys: np.ndarray) -> list[int]:
    return np.searchsorted(keys, np.arange(DIGITS + 1) << 2 * _ID_BITS).tolist()


def _spill(first_path: str, second_path: str):
    """Blocks of aligned texts: what each text has, and the records and totals of their pairs as a run for each digit."""

    def spill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = Aligner(first_path, second_path), TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, end in groups(batch["text"], BLOCK_BYTES):
                counts, digests, rows, pairs = aligner(batch["text"].slice(start, end - start))
                distinct_pairs, codes = np.unique(pairs, return_inverse=True)
                records, often = np.unique(codes * (end - start) + rows, return_counts=True)
                places, rows = np.divmod(records, end - start)
                totals, at = np.bincount(codes, minlength=len(distinct_pairs)), _digit_bounds(distinct_pairs)
                cuts = np.searchsorted(places, at).tolist()
                spilled = [_pack(distinct_pairs[places[a:z]], rows[a:z].astype(np.int32), often[a:z].astype(np.int32)) for a, z in zip(cuts, cuts[1:])]
                summed = [_pack(distinct_pairs[a:z], totals[a:z]) for a, z in zip(at, at[1:])]
                ids = batch["doc_id"].slice(start, end - start)
                yield pa.record_batch(
                    {
                        "block": pa.array([block], pa.int64()),
                        "doc_ids": pa.array([ids.to_pylist()], pa.list_(ids.type)),
                        "counts": pa.array([counts.ravel()], pa.list_(pa.int64())),
                        "digests": pa.array([digests], pa.list_(pa.string())),
                        "records": pa.array([spilled], pa.list_(pa.binary())),
                        "totals": pa.array([summed], pa.list_(pa.binary())),
                    }
                )
                block += 1

    return spill


def merge_runs(runs: list[bytes]) -> bytes:
    """One sorted run with the summed totals of several."""
    columns = [_unpack(run, np.int64, np.int64) for run in runs]
    keys, totals = [], []
    for key, same in itertools.groupby(heapq.merge(*(zip(k.tolist(), n.tolist()) for k, n in columns)), itemgetter(0)):
        keys.append(key)
        totals.append(sum(n for _, n in same))
    return _pack(np.array(keys, np.int64), np.array(totals, np.int64))


def _merge(table: pa.Table) -> pa.Table:
    return pa.table({"digit": table["digit"][:1], "run": pa.array([merge_runs(table["run"].to_pylist())], pa.binary())})


def pair_totals(runs: DataFrame, blocks: int) -> dict[int, bytes]:
    """For each digit one run with the totals of all ``blocks`` runs (digit, run) that it has."""
    while blocks > 1:
        blocks = -(-blocks // MERGED)
        # Each round joins runs at random, so that no task gets many more than others.
        runs = runs.withColumn("group", F.pmod(F.xxhash64("run"), F.lit(blocks))).groupBy("digit", "group").applyInArrow(_merge, "digit int, run binary")
    return {r.digit: bytes(r.run) for r in runs.collect()}


def highest_of_second(keys: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Which pairs have the highest total of their second id; its pairs stand together."""
    if not len(keys):
        return np.zeros(0, bool)
    starts = np.flatnonzero(np.diff(keys >> _ID_BITS, prepend=-1))
    return totals == np.repeat(np.maximum.reduceat(totals, starts), np.diff(starts, append=len(keys)))


def _contribute(shared):
    """Give the documents of each block the totals of their pairs."""

    def contribute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {digit: _unpack(run, np.int64, np.int64) for digit, run in shared.value.items()}
        highest = {digit: highest_of_second(*run) for digit, run in totals.items()}
        for batch in batches:
            for i in range(len(batch)):
                ids = batch["doc_ids"][i].values
                best, summed = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
                for digit, run in enumerate(batch["records"][i]):
                    pairs, rows, often = _unpack(run.as_py(), np.int64, np.int32, np.int32)
                    at = np.searchsorted(totals[digit][0], pairs)
                    np.add.at(best, rows, highest[digit][at] * often.astype(np.int64))
                    np.add.at(summed, rows, totals[digit][1][at] * often)
                n = batch["counts"][i].values.to_numpy().reshape(-1, 3)
                numbers = {"n_a": n[:, 0], "n_b": n[:, 1], "n_groups": n[:, 2], "n_links": n[:, 2], "n_best": best, "count_sum": summed}
                yield pa.record_batch({"doc_id": ids} | {c: pa.array(x, pa.int64()) for c, x in numbers.items()} | {"groups_sha256": batch["digests"][i].values})

    return contribute


def align_tokens(docs: DataFrame, first_path: str, second_path: str) -> DataFrame:
    """Align the tokens of texts (doc_id, text) by a byte-level BPE file (a) and a sentencepiece model (b).

    Returns a row for each row of ``docs``: doc_id, n_a and n_b (tokens), n_groups
    (runs of tokens between places where tokens of both end), n_links (pairs of
    tokens that end together), n_best (links whose pair is linked as often as any
    with the same b id, over all texts), count_sum (how often the pairs of all
    its links are linked over all texts) and groups_sha256. The last is the digest of
    the groups' ids, such as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and those that a tokenizer alters, have zeros and ''.
    Equal rows and ids are counted each; other columns aren't read. The files
    must be readable on the workers. Blocks are written to the shared folder.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"block long, doc_ids array<{id_type}>, counts array<long>, digests array<string>, records array<binary>, totals array<binary>"
    path = f"{fresh_dir(spark, 'alignment')}/blocks"
    texts.mapInArrow(_spill(first_path, second_path), schema).write.option("compression", "none").parquet(path)
    blocks = spark.read.parquet(path)
    totals = pair_totals(blocks.select(F.posexplode("totals").alias("digit", "run")), blocks.count())
    columns = ", ".join(f"{c} long" for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"))
    return blocks.select("doc_ids", "counts", "digests", "records").mapInArrow(_contribute(spark.sparkContext.broadcast(totals)), f"doc_id {id_type}, {columns}, groups_sha256 string")
