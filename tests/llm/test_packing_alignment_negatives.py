"""Packing, token alignment and hard negatives against brute force, on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from txnscope.llm import alignment, negatives, packing

#: Bits of text that tokenizers treat in special ways, put together at random.
BITS = ["a", "the", "The ", "ing", "'s", " ", "  ", "\n", "\r\n", ";", "*/", ".", "12", "é", "ß", "日本", "▁", "<|endoftext|>", "</s>", "|", "　", "\x00", "🙂", "ﬁ", "http://"]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    made = ["".join(draw.choice(BITS) for _ in range(draw.randint(0, 30))) for _ in range(300)]
    long = " ".join(f"word{i % 70}" for i in range(6000))
    return [None, "", " ", "x", long, long, *made, made[0]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Ids repeat and are null at times; the other columns have names that results use too.
    rows = [(None if i == 3 else i // 2 * 2 if i < 9 else i, t, "clash", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, block string, start int").repartition(3)


def packed(rows):
    """Pieces by sequence, each checked to have no gaps."""
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append(r)
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [0, *accumulate(r.length for r in pieces)][:-1]
    return sequences


def test_packing_keeps_every_token_once(docs, texts):
    path = tokenizer("word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    rows = packing.pack_examples(docs, path, 1, packing.Limits(256, 40, 256), with_ids=True).collect()
    sequences = packed(rows)
    for pieces in sequences.values():
        total = sum(r.length for r in pieces)
        assert len(pieces) <= 40 and total <= 256
        assert total & (total - 1) == 0 or len(pieces) == 40
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and len(r.ids) == r.length for r in pieces)
    # Pieces of one example have its number of tokens and follow each other; equal ids are told apart by what they hold.
    expected = Counter()
    for i, text in enumerate(texts):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 1]
        doc_id = None if i == 3 else i // 2 * 2 if i < 9 else i
        expected.update((doc_id, len(ids), at, token) for at, token in enumerate(ids))
    assert expected == Counter((r.doc_id, r.doc_tokens, r.start + at, token) for r in rows for at, token in enumerate(r.ids))


def test_packing_under_all_limits(spark):
    draw = random.Random(5)
    rows = [(i, "word " * draw.randint(0, 60), "asked " * draw.choice([0, 5, 90])) for i in range(400)]
    examples = spark.createDataFrame(rows, "doc_id long, text string, question string").coalesce(2)
    limits = packing.Limits(tokens=128, segments=5, loss_tokens=50)
    for may_cut in (False, True):
        found = packing.pack_examples(examples, tokenizer("word_bpe_49k.json"), 1, limits, "question", may_cut).collect()
        sequences = packed(found)
        for pieces in sequences.values():
            assert sum(r.length for r in pieces) <= 128 and len(pieces) <= 5 and sum(r.loss_tokens for r in pieces) <= 50
        lengths = Counter()
        for r in found:
            lengths[r.doc_id] += r.length
        assert lengths == {i: len(t.split()) + len(q.split()) + 1 for i, t, q in rows}
        loss = sum(len(t.split()) + 1 for _, t, _ in rows)
        assert sum(r.loss_tokens for r in found) == loss
        # The scarcest room is nearly used up. Whole examples often take more than half of it, which leaves gaps.
        # The last sequence of each of the two tasks is cut into up to seven.
        assert len(sequences) <= (1.05 * loss / 50 + 2 * 7 if may_cut else 1.2 * loss / 50)


def test_packing_refuses_limits_without_room(docs):
    with pytest.raises(ValueError):
        packing.pack_examples(docs, tokenizer("word_bpe_49k.json"), 1, packing.Limits(segments=0))


def groups_of(text, first, second, aligner):
    """The groups of two tokenizations of a text, found one token after another."""
    if not text:
        return [], [], []
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    bytes_a, bytes_b = [aligner.first_bytes[i] for i in a], [aligner.second_bytes[i] for i in b]
    if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return [], [], []
    ends = {end: n for n, end in enumerate(accumulate(map(len, bytes_b)), 1)}
    found, i, j = [], 0, 0
    for n, end in enumerate(accumulate(map(len, bytes_a)), 1):
        if m := ends.get(end):
            found.append((a[i:n], b[j:m]))
            i, j = n, m
    return a, b, found


def test_alignment_equals_brute_force(docs, texts, monkeypatch):
    monkeypatch.setattr(alignment, "MERGED", 2)  # merges several times
    paths = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    first, second, aligner = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1]), alignment.Aligner(*paths)
    first.encode_special_tokens = True
    aligned = [groups_of(t, first, second, aligner) for t in texts]
    counts = Counter((x[-1], y[-1]) for _, _, groups in aligned for x, y in groups)
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    expected = Counter()
    for i, (a, b, groups) in enumerate(aligned):
        pairs = [(x[-1], y[-1]) for x, y in groups]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        doc_id = None if i == 3 else i // 2 * 2 if i < 9 else i
        best = sum(counts[p] == highest[p[1]] for p in pairs)
        expected[doc_id, len(a), len(b), len(groups), len(pairs), best, sum(counts[p] for p in pairs), hashlib.sha256(text.encode()).hexdigest() if text else ""] += 1
    assert expected == Counter(map(tuple, alignment.align_tokens(docs, *paths).collect()))


def expected_negatives(rows, anchors):
    vectors = {i: [int(np.floor(256 * np.float64(np.float32(x)))) for x in v] for i, _, v in rows}
    labels, found = {i: label for i, label, _ in rows}, []
    for anchor in anchors:
        scores = {i: sum(x * y for x, y in zip(vectors[anchor], v)) for i, v in vectors.items() if len(v) == len(vectors[anchor])}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in order if labels[i] == labels[anchor] and i != anchor][:5]:
            near = [i for i in order if labels[i] != labels[anchor] and 30 * scores[positive] <= 100 * scores[i] <= 90 * scores[positive]]
            found += [(anchor, positive, rank, i, scores[positive], scores[i]) for rank, i in enumerate(near[:10], 1)]
    return found


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ANCHORS", 10)  # searches in several blocks
    draw = np.random.default_rng(7)
    middles = draw.normal(size=(6, 8))
    rows = [(i, int(draw.integers(0, 4)), (middles[i % 6] + 0.3 * draw.normal(size=8)).tolist()) for i in range(700)]
    rows += [(700 + i, i % 3, middles[0].tolist()) for i in range(150)]  # many equal vectors
    rows += [(900 + i, i % 2, [0.0] * 8) for i in range(4)] + [(950 + i, i % 2, [1.0 + i, 2.0]) for i in range(6)]
    odd = [(960, None, [1.0] * 8), (961, 1, None), (962, 1, [1.0, None]), (963, 1, [float("nan")] * 8), (964, 1, [float("inf")] * 8), (None, 1, [1.0] * 8)]
    table = spark.createDataFrame([(*r, "clash") for r in rows + odd], "vec_id long, label int, embedding array<float>, rank string").repartition(3)
    found = negatives.hard_negatives(table, table.where("vec_id % 25 = 0")).collect()
    assert sorted(map(tuple, found)) == sorted(expected_negatives(rows, [r[0] for r in rows if r[0] % 25 == 0]))


def test_cover_tree_skips_nodes_outside_the_range(monkeypatch):
    monkeypatch.setattr(negatives, "_LEAF", 16)
    draw = np.random.default_rng(2)
    vectors = np.floor(256 * np.repeat(np.eye(8), 200, 0) + 4 * draw.normal(size=(1600, 8)))
    tree = negatives.CoverTree(np.arange(1600), np.zeros(1600, int), vectors)
    query = 256.0 * np.eye(8)[3]
    least, most = tree.bounds(query)
    scores = tree.vectors @ query
    assert all(least[n] <= scores[rows].min() and scores[rows].max() <= most[n] for n, rows in enumerate(tree.rows))
    assert np.mean(most < scores.max() / 2) > 0.5
    [(rows, found)] = tree.search(query, np.ones(1600, bool), np.array([0]), np.array([1 << 40]), 10)
    assert found.tolist() == sorted(scores.astype(int).tolist())[::-1][:10]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_examples(docs, tokenizer("word_bpe_49k.json"), 1).count() == 0
    assert alignment.align_tokens(docs, tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")).count() == 0
    rows = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert negatives.hard_negatives(rows, rows).count() == 0
