"""Packing examples into training sequences under several limits at once.

A sequence has room for so many tokens, so many segments (pieces of different
examples) and so many tokens that bear loss. Filling it is vector bin packing:
the next example is the one whose demands, multiplied with what is left of
each kind of room, give the largest sum. So a sequence short of room for loss
takes examples with long prompts, and one short of segments takes long ones.

Each task packs its own rows in blocks and hands the last, unfinished
sequence on to the next block, so nothing is shuffled and memory is bounded.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.llm.encoding import shared_encoder
from txnscope.llm.text import groups


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


@dataclass
class Piece:
    """Tokens of one example from ``start`` on; those before its ``prompt`` end bear no loss."""

    doc: int
    tokens: np.ndarray
    start: int
    end: int
    prompt: int

    def __len__(self) -> int:
        return self.end - self.start

    @property
    def loss(self) -> int:
        return max(0, self.end - max(self.prompt, self.start))

    def fitting(self, tokens: int, loss_tokens: int) -> int:
        """How many of the first tokens fit into so much room."""
        return min(len(self), tokens, max(0, self.prompt - self.start) + loss_tokens)

    def cut(self, length: int) -> tuple[Piece, Piece]:
        at = self.start + length
        return Piece(self.doc, self.tokens, self.start, at, self.prompt), Piece(self.doc, self.tokens, at, self.end, self.prompt)


class Pool:
    """Pieces waiting for a place, by what they demand."""

    def __init__(self, pieces: list[Piece]):
        self._waiting: dict[tuple[int, int], list[Piece]] = defaultdict(list)
        for piece in reversed(pieces):
            self._waiting[len(piece), piece.loss].append(piece)
        demands = sorted(self._waiting)
        self._demands = np.array([(n, 1, loss) for n, loss in demands], np.int64).reshape(-1, 3)
        self._lists = [self._waiting[d] for d in demands]
        self._left = np.array([len(x) for x in self._lists], np.int64)

    def _pop(self, i: int) -> Piece:
        self._left[i] -= 1
        return self._lists[i].pop()

    def best(self, room: np.ndarray, weights: np.ndarray) -> Piece | None:
        """Take the piece that fits and whose demands go best with the room that is left."""
        fits = (self._left > 0) & (self._demands <= room).all(1)
        if not fits.any():
            return None
        return self._pop(int(np.argmax(np.where(fits, self._demands @ (weights * room), -1.0))))

    def longest(self) -> Piece | None:
        """Take the piece with the most tokens."""
        left = np.flatnonzero(self._left)
        return self._pop(int(left[-1])) if len(left) else None


def fill(pieces: list[Piece], limits: Limits, may_cut: bool) -> Iterator[list[Piece]]:
    """Sequences that hold all pieces, the least filled one last.

    With ``may_cut``, room that no whole piece fits into is filled with the head of the longest one.
    """
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens])
    weights = 1.0 / capacity.astype(float) ** 2
    pool, heads = Pool(pieces), []
    while True:
        sequence, room = [], capacity.copy()
        while room[0] and room[1]:
            # What is left of a cut piece comes first, so an example lies in few places.
            piece = heads.pop() if heads else pool.best(room, weights)
            if piece is None:
                if not may_cut or not (piece := pool.longest()):
                    break
            fitting = piece.fitting(room[0], room[2])
            if fitting < len(piece):
                head, piece = piece.cut(fitting)
                heads.append(piece)
                if not fitting:
                    break
                piece = head
            sequence.append(piece)
            room -= [len(piece), 1, piece.loss]
        if not sequence:
            return
        yield sequence


def in_powers_of_two(sequence: list[Piece]) -> Iterator[list[Piece]]:
    """Cut a sequence into shorter ones whose lengths are powers of two, largest first."""
    rest, left = list(reversed(sequence)), sum(map(len, sequence))
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        part = []
        while room:
            piece = rest.pop()
            if len(piece) > room:
                piece, tail = piece.cut(room)
                rest.append(tail)
            part.append(piece)
            room -= len(piece)
        yield part


def _examples(texts: pa.Array, prompts: pa.Array | None, encoder, end_id: int, limits: Limits, first: int) -> Iterator[Piece]:
    """The token pieces of some rows; an example beyond the limits is several pieces."""
    ids, bounds = encoder(texts)
    before, ends = encoder(prompts) if prompts is not None else (ids[:0], np.zeros(len(bounds), np.int64))
    for i in range(len(texts)):
        own = np.concatenate([before[ends[i] : ends[i + 1]], ids[bounds[i] : bounds[i + 1]], [end_id]]).astype("<u4")
        piece = Piece(first + i, own, 0, len(own), int(ends[i + 1] - ends[i]))
        while (fitting := piece.fitting(limits.tokens, limits.loss_tokens)) < len(piece):
            head, piece = piece.cut(fitting)
            yield head
        yield piece


def _pack(tokenizer_path: str, end_id: int, limits: Limits, may_cut: bool, with_ids: bool):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = shared_encoder(tokenizer_path), TaskContext.get().partitionId() << 40
        open_, known = [], []

        def placed(sequences: list[list[Piece]], kind: pa.DataType) -> pa.RecordBatch:
            nonlocal number
            rows = []
            for sequence in sequences:
                offset = 0
                for p in sequence:
                    rows.append((known[p.doc], p.start, len(p), zlib.crc32(p.tokens[p.start : p.end]), len(p.tokens), number, offset, p.loss, p.tokens[p.start : p.end].astype(np.int32) if with_ids else None))
                    offset += len(p)
                number += 1
            kinds = [kind, *[pa.int64()] * 7, pa.list_(pa.int32())]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "loss_tokens", "ids"]
            n = len(names) - (not with_ids)
            return pa.record_batch([pa.array([r[i] for r in rows], kinds[i]) for i in range(n)], names[:n])

        kind = None
        for batch in batches:
            kind = batch["doc_id"].type
            for start, end in groups(batch["text"]):
                # The rows of the sequence that is still open are remembered, and no others.
                carried = [known[p.doc] for p in open_]
                waiting = [Piece(i, p.tokens, p.start, p.end, p.prompt) for i, p in enumerate(open_)]
                known = carried + batch["doc_id"].slice(start, end - start).to_pylist()
                prompts = batch["prompt"].slice(start, end - start) if "prompt" in batch.schema.names else None
                waiting += _examples(batch["text"].slice(start, end - start), prompts, encoder, end_id, limits, len(carried))
                *full, open_ = fill(waiting, limits, may_cut)
                if full:
                    yield placed(full, kind)
        if open_:
            yield placed(list(in_powers_of_two(open_)) if may_cut else [open_], kind)

    return pack


def pack_examples(docs: DataFrame, tokenizer_path: str, end_id: int, limits: Limits = Limits(), prompt: str | None = None, may_cut: bool = True, with_ids: bool = False) -> DataFrame:
    """Pack the texts of ``docs`` (doc_id, text) into sequences within ``limits``.

    Returns a row for each piece of an example: doc_id, start (the example's
    tokens before it), length, ids_crc32, doc_tokens (tokens of the whole
    example), sequence_id, offset (the sequence's tokens before it),
    loss_tokens and, if wanted, ids. Each token lies in exactly one piece.

    An example is the ids of its text and ``end_id``. ``prompt`` names a column
    with text that comes before it and bears no loss. Null and empty texts are
    the end id alone. Rows with equal or null ids are packed each; other columns
    aren't read. Examples over a limit are cut. With ``may_cut`` others may be
    cut too: then sequences are full, or have a power of two as their length,
    unless one reaches the limit on segments or loss first.
    """
    if min(limits.tokens, limits.segments, limits.loss_tokens) < 1:
        raise ValueError("a sequence must have room for a token, a segment and a token that bears loss")
    texts = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((prompt, "prompt"), ("text", "text")) if c]
    rows = docs.select("doc_id", *texts)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    columns = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "loss_tokens"]
    schema = f"doc_id {id_type}, " + ", ".join(f"{c} long" for c in columns) + ", ids array<int>" * with_ids
    return rows.mapInArrow(_pack(tokenizer_path, end_id, limits, may_cut, with_ids), schema)
