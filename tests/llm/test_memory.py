"""Peak memory of the steps that hold many texts or sets at once. Texts and sets are made up for the tests."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from txnscope.llm import decontaminate, jaccard, quality
from txnscope.llm.text import mix


def peak_mb(step) -> float:
    tracemalloc.start()
    try:
        step()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_passages_take_a_few_times_the_text():
    texts = pa.array([" ".join(f"word{i * k % 997}" for i in range(300)) for k in range(900)])
    assert peak_mb(lambda: quality.passages(texts)) < 15 * texts.nbytes / 1e6


def test_benchmark_patterns_take_a_few_times_the_text():
    draw = np.random.default_rng(1)
    texts = pa.array([" ".join(f"word{i}" for i in draw.integers(0, 50_000, 100)) for _ in range(3000)])
    assert peak_mb(lambda: decontaminate.test_strings(texts)) < 20 * texts.nbytes / 1e6


def search_table(sets: list[np.ndarray], parts: int = 1) -> pa.Table:
    """Members of a group whose sets are all apart, as a search over its first and last part gets them."""
    bits = [np.bincount((s[: jaccard.SKETCHED] % np.uint64(jaccard.SKETCH)).astype(int), minlength=jaccard.SKETCH) > 0 for s in sets]
    nodes, n = pa.array([jaccard.set_hash(s) for s in sets]), len(sets)
    return pa.table(
        {
            "node": nodes,
            "root": nodes,
            "n_shingles": pa.array([len(s) for s in sets]),
            "part": pa.array([i % parts for i in range(n)]),
            "low": pa.array([0] * n),
            "high": pa.array([parts - 1] * n),
            "point": pa.array([np.bincount((mix(s) >> np.uint64(58)).astype(int), minlength=jaccard.GROUPS).astype("<u4").tobytes() for s in sets], pa.binary()),
            "sketch": pa.array([np.packbits(b).tobytes() for b in bits], pa.binary()),
        }
    )


def test_search_among_close_sets_keeps_only_the_likeliest():
    draw, n = np.random.default_rng(1), 4000
    common = draw.integers(0, 1 << 62, 500).astype(np.uint64)
    sets = [np.unique(np.concatenate([common[draw.random(500) < 0.93], draw.integers(0, 1 << 62, 30).astype(np.uint64)])) for _ in range(n)]
    table = search_table(sets, parts=2)
    found = []
    assert peak_mb(lambda: found.append(jaccard._search(64)(table))) < 60
    # A set with more than 64 similar ones in the other part has its 64 likeliest partners there, and a null that says there are more.
    # One with fewer has all of them.
    held, sizes = np.array([np.isin(common, s) for s in sets], np.float32), np.array([len(s) for s in sets])
    similar = [int((180 * (held[i] @ held[1 - i % 2 :: 2].T) >= 80 * (sizes[i] + sizes[1 - i % 2 :: 2])).sum()) for i in range(n)]
    full = set(found[0].filter(pc.is_null(found[0]["b"]))["a"].to_pylist())
    names = table["node"].to_pylist()
    assert {x for x, k in zip(names, similar) if k > 64} <= full
    few = [k for x, k in zip(names, similar) if x not in full]
    assert found[0]["b"].null_count == len(full)
    assert 65 * len(full) + sum(few) <= len(found[0]) <= 65 * len(full) + 64 * len(few)


@pytest.mark.parametrize("size", [30, 400, 1000, 5000])
def test_search_finds_all_similar_sets_and_few_others(size):
    """Pairs (2i, 2i + 1) have a similarity of 0.8 or little more; sets of different pairs one of about 0.5."""
    draw = np.random.default_rng(size)

    def fresh(n):
        return draw.integers(0, 1 << 62, n).astype(np.uint64)

    common, sets = fresh(size * 3 // 4), []
    for _ in range(60):
        shared, own = np.append(common, fresh(size // 4)), size // 8
        sets += [np.unique(np.append(shared, fresh(own))) for _ in range(2)]
    found = jaccard._search(64)(search_table(sets)).to_pylist()
    names = [jaccard.set_hash(s) for s in sets]
    wanted = {(min(a, b), max(a, b)) for a, b in zip(names[::2], names[1::2])}
    got = {(r["a"], r["b"]) for r in found}
    assert wanted <= got
    assert len(got) < 3 * len(sets)
