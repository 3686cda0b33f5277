"""Text operators against brute force and exact round trips, on small tables with odd rows.

All texts, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txnscope.llm import bpe, decontaminate, html_text, jaccard, licenses, quality, queries, token_counts, token_store, topk, warc

WORDS = [f"w{i}" for i in range(40)]
LONG = " ".join(WORDS[i * 7 % 40] + str(i % 90) for i in range(3000))
TEXTS = [
    None, "", "   ", "one", "One\ttwo", LONG, LONG + " end", LONG.upper(), "don't <|endoftext|> stop", "é É  日本語 です。\n\n x ",
    " ".join(WORDS), " ".join(WORDS), "x " + " ".join(WORDS[5:18]) + " y", " ".join(WORDS[:39]) + " other",
    "Licensed under the Apache License, Version 2.0; under the MIT license. CC BY-NC",
    "SPDX-License-Identifier: MIT OR (GPL-2.0-only AND cc-by-nc-4.0)",
]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 2}", None if i % 3 else "en", "clash", "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, node string, hits string")


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sha(data):
    return hashlib.sha256(data).hexdigest()


def test_bpe_equals_the_tokenizer(docs):
    path = tokenizer("word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in bpe.encode_and_decode(docs, path, with_values=True).collect()}
    for i, text in enumerate(TEXTS):
        ids = whole.encode(text or "", add_special_tokens=False).ids
        decoded = whole.decode(ids, skip_special_tokens=False)
        assert (got[i].ids, got[i].decoded, got[i].n_tokens) == (ids, decoded, len(ids))
        assert (got[i].ids_sha256, got[i].decoded_sha256) == (sha(np.array(ids, "<u4").tobytes()), sha(decoded.encode()))


def test_token_store_round_trip(spark, docs, scratch):
    path = tokenizer("byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    token_store.write_tokens(docs, path, 2, f"{scratch}/store")
    start = 0
    for r, text in zip(token_store.read_tokens(spark, f"{scratch}/store", with_ids=True).orderBy("doc_id").collect(), TEXTS, strict=True):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens, r.ids, r.ids_crc32) == (start, len(ids), ids, zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_store.read_document(spark, f"{scratch}/store", 1) == [[2]]


def test_token_totals_follow_signed_changes_once(spark, scratch):
    def changes(*rows):
        return spark.createDataFrame(rows, "source string, lang string, tokenizer string, change string, n_tokens long, old_n_tokens long")

    first = changes(("a", "en", "v1", "insert", 5, None), ("a", "en", "v1", "insert", 7, None), (None, "en", "v1", "insert", 3, None))
    assert token_counts.totals(spark, scratch).count() == 0
    assert token_counts.commit_batch(first, scratch, "1")
    assert not token_counts.commit_batch(first, scratch, "1")
    assert token_counts.commit_batch(changes(("a", "en", "v1", "revise", 9, 7), (None, "en", "v1", "delete", 3, None)), scratch, "2")
    assert [tuple(r) for r in token_counts.totals(spark, scratch).collect()] == [("a", "en", "v1", 2, 14)]


def test_token_totals_of_several_batches(spark, docs, scratch, monkeypatch):
    docs.union(docs.withColumn("doc_id", F.col("doc_id") + 100)).write.parquet(f"{scratch}/documents.parquet")
    commit, seen = token_counts.commit_batch, []

    def watched(changes, path, batch):
        kinds = {r.change for r in changes.select("change").distinct().collect()}
        seen.append((kinds, commit(changes, path, batch)))

    monkeypatch.setattr(token_counts, "commit_batch", watched)
    got = {(r.source, r.lang): (r.documents, r.tokens) for r in queries.token_totals_query(spark, scratch).collect()}
    assert seen == [({"insert"}, True), ({"insert", "revise", "delete"}, True), ({"insert", "revise", "delete"}, False), ({"insert"}, True)]
    whole, wanted = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), {}
    for i, text in enumerate(TEXTS):
        n, tokens = wanted.get(group := (f"s{i % 2}", None if i % 3 else "en"), (0, 0))
        wanted[group] = (n + 2, tokens + 2 * len(whole.encode(text or "", add_special_tokens=False).ids))
    assert got == wanted


def test_similar_groups_equal_brute_force(docs):
    sets = []
    for text in TEXTS:
        own = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets.append({tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set())
    root = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_groups(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_copies_and_shared_groups_add_no_searches(spark, monkeypatch):
    """Texts have a long passage in common, only every two are similar, and each comes in six tasks."""
    passage = " ".join(f"u{j}" for j in range(70))
    texts = [f"{passage} {' '.join(f'v{i // 2}x{j}' for j in range(40))} end{i}" for i in range(60)]
    rows = spark.createDataFrame([(60 * k + i, text) for k in range(6) for i, text in enumerate(texts)], "doc_id long, text string")
    candidates, searched = jaccard._candidates, []

    def watched(members, most):
        searched.append([(r.group, r.node, r.size) for r in members.select("group", "node", "size").collect()])
        return candidates(members, most)

    monkeypatch.setattr(jaccard, "_candidates", watched)
    got = jaccard.similar_groups(rows.repartitionByRange(6, "doc_id")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (107, i % 60 // 2 * 2) for i in range(360)}
    small, large = searched[:2]
    members = {}
    for group, node, size in small + large:
        members.setdefault(group, []).append(node)
        assert size <= len(texts)
    assert all(size == len(members[group]) for group, _, size in small)
    assert 0 < len(large) <= jaccard.LEADERS * len(texts)


def test_key_of_very_many_sets(spark):
    nodes = spark.range(1_200_000).select((-F.col("id") - 1).alias("node"))
    keyed = nodes.select("node", F.explode(F.array(F.lit(1), F.lit(2))).alias("key")).union(spark.createDataFrame([(5, 3), (6, 3), (7, 4)], "node long, key int"))
    found = {r.key: r for r in jaccard._shared_keys(keyed).collect()}
    assert {k: (r.size, r.first) for k, r in found.items()} == {1: (1_200_000, -1_200_000), 2: (1_200_000, -1_200_000), 3: (2, 5)}
    assert found[1].group == found[2].group != found[3].group


def test_tree_finds_all_pairs_within_the_bound():
    draw = np.random.default_rng(3)
    base = draw.integers(0, 9, (6, jaccard.GROUPS))
    points = np.maximum(0, np.repeat(base, 40, 0) + draw.integers(-1, 2, (240, jaccard.GROUPS)))
    sizes = points.sum(1)
    tree = jaccard.Tree(points, sizes, np.arange(240))
    found = {(a, b) for x, y in tree.pairs(tree, points, sizes) for a, b in zip(x.tolist(), y.tolist())}
    bound = 180 * np.minimum(points[:, None], points).sum(2) >= 80 * (sizes[:, None] + sizes)
    assert found == set(zip(*(x.tolist() for x in np.nonzero(bound))))


def test_benchmark_passages_equal_brute_force(spark, docs):
    items = [(1, " ".join(WORDS[3:20])), (2, "one"), (3, None), (4, "..."), (5, " ".join(WORDS[8:18])), (10, "ONE, two!")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for pass_bytes in (decontaminate.PASS_BYTES, 20):
        got = {r.doc_id: r for r in decontaminate.find_passages(docs, benchmark, pass_bytes=pass_bytes).collect()}
        for i, text in enumerate(TEXTS):
            own, hits, found = words(text), set(), set()
            for item, passage in items:
                wanted = words(passage)
                size = min(10, len(wanted))
                for k in range(len(wanted) - size + 1 if wanted else 0):
                    for at in range(len(own) - size + 1):
                        if own[at : at + size] == wanted[k : k + size]:
                            hits.update(range(at, at + size))
                            found.add(str(item))
            assert (got[i].n_words, got[i].hits, got[i]["items"]) == (len(own), sorted(hits), sorted(found))


@pytest.mark.parametrize("window", [1, 2, 3, 5])
def test_many_test_strings_equal_brute_force(spark, window):
    """Few different words make many test strings that share their ends, and many occurrences."""
    draw = np.random.default_rng(window)
    texts = {kind: [" ".join(f"w{i}" for i in draw.integers(0, 12, draw.integers(0, 40))) for _ in range(60)] for kind in ("doc", "item")}
    docs = spark.createDataFrame(list(enumerate(texts["doc"])), "doc_id long, text string")
    items = spark.createDataFrame(list(enumerate(texts["item"])), "item_id long, text string")
    runs = {}
    for item, text in enumerate(texts["item"]):
        own = text.split()
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            runs.setdefault(tuple(own[i : i + size]), set()).add(str(item))
    for r in decontaminate.find_passages(docs, items, window).collect():
        own, hits, found = texts["doc"][r.doc_id].split(), set(), set()
        for size in range(1, window + 1):
            for at in range(len(own) - size + 1):
                if names := runs.get(tuple(own[at : at + size])):
                    hits.update(range(at, at + size))
                    found |= names
        assert (r.hits, r["items"]) == (sorted(hits), sorted(found))


def test_license_notices(docs):
    got = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert tuple(got[0]) == (0, 0, 0, None, None, "", "", 0.0)
    assert got[14].base_labels == "apache-2,cc-by-nc,mit"
    assert (got[14].n_words, got[14].n_base, got[14].first_word, got[14].last_word) == (15, 3, 3, 12)
    assert (got[15].labels, got[15].score) == ("cc-by-nc,cc-by-nc-4.0,gpl-2.0-only,mit", 1.0)
    assert licenses.evaluate("GPL-2.0-only WITH Classpath-exception-2.0 AND MIT") == ({"gpl-2.0-only", "mit"}, 0.5)
    assert licenses.evaluate("(mit and") == ({"mit"}, 1.0)


def test_archives_round_trip(spark, scratch):
    pages = [(3, "http://a/", "<p>é</p>"), (1, "http://b/\r\nx", "<p>é</p>"), (2, None, None), (5, "u", ""), (4, "v", "WARC/1.1\r\n\r\n" * 9), (None, "w", "<p>é</p>")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/warc")
    got = {r.metadata.page_id: r for r in warc.read_captures(spark, f"{scratch}/warc", with_payload=True).collect()}
    first = {"3": "1", None: "1", "5": "2"}
    for page, _, html in pages:
        r, payload = got[None if page is None else str(page)], (html or "").encode()
        assert r.metadata.payload_bytes == len(payload)
        assert r.response.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.response.kind, r.metadata.original) == (("revisit", first[r.metadata.page_id]) if r.metadata.page_id in first else ("response", None))
        assert r.response.payload == (None if r.response.kind == "revisit" else payload)


def test_archives_of_odd_and_very_large_pages(spark, scratch):
    """Payloads that end or are full of record separators, and one of 30 MB, come back byte for byte."""
    pages = ["a\r\n" * 9, "\r\n", "\r\n\r", "\n\r\n\r\n\r\n", "\r", "x" * 65_500 + "\r\n\r" * 40_000, "é\r\n\r\n" * 4_000_000, "end\r\n"]
    warc.write_archives(spark.createDataFrame(list(enumerate(pages)), "page_id long, html string").selectExpr("*", "'u' url"), f"{scratch}/warc")
    got = warc.read_captures(spark, f"{scratch}/warc").collect()
    digests = {int(r.metadata.page_id): r.response.payload_digest for r in got}
    assert digests == {i: base64.b32encode(hashlib.sha1(x.encode()).digest()).decode() for i, x in enumerate(pages)}


def test_archive_cut_short_is_an_error():
    record = b"WARC/1.1\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    assert [bytes(block) for _, block in warc.parse_archive([record[:9], record[9:40], record[40:] + record])] == [b"hello", b"hello"]
    for size in (20, 35):
        with pytest.raises(ValueError):
            list(warc.parse_archive([record[:size]]))


def test_dictionary_sample_counts_copies_once(spark, monkeypatch):
    """However often a text is repeated, the dictionary is trained on as many different texts as it may be."""
    seen = []

    class Encoder(token_store.Encoder):
        def __call__(self, texts):
            seen.extend(texts.to_pylist())
            return super().__call__(texts)

    monkeypatch.setattr(token_store, "Encoder", Encoder)
    monkeypatch.setattr(token_store, "SAMPLED_DOCUMENTS", 50)
    rows = spark.range(3000).selectExpr("id doc_id", "if(id % 3 = 0, 'the same', concat('text ', id)) text")
    token_store.train_dictionary(rows, tokenizer("byte_bpe_50k.json"), 2)
    assert len(seen) == len(set(seen)) == 50


def test_top_k_equals_brute_force(spark):
    draw = np.random.default_rng(5)
    vectors = [(i, draw.normal(0, 0.2, 8).astype("f4").tolist()) for i in range(300)]
    vectors += [(300, vectors[7][1]), (301, None), (302, [None] * 8), (303, [float("nan")] * 8), (304, [1.0, 2.0]), (305, [])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    whole = {i: np.floor(1024 * np.array(v, float)).astype(int) for i, v in vectors[:301]}
    got = {}
    for r in topk.top_k(table, table.where("vec_id % 50 = 0"), 5).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    for q in range(0, 301, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        assert sorted(got[q]) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]


def test_quality_on_held_out_documents(spark):
    good = [" ".join(np.random.default_rng(i).choice(WORDS, 120)) for i in range(240)]
    rows = [(i, t if i % 3 else t.replace(" ", "$$$ ")) for i, t in enumerate(good)] + [(999, None), (998, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(240)] + [(3, None), (None, 1)], "doc_id long, quality int")
    scored = quality.score_documents(docs, quality.train(docs, labels)).collect()
    assert len(scored) == 242 and all(0 <= r.score <= 1 for r in scored)
    unseen = [r for r in scored if r.held_out and r.doc_id < 240]
    assert unseen and np.mean([r.predicted == int(r.doc_id % 3 > 0) for r in unseen]) > 0.95
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in scored)


def test_long_documents_are_scored_in_passages_of_one_length():
    text = " ".join(f"w{i % 500:03}" for i in range(64 * 300))
    features, number = quality.passages(pa.array([text, " ".join(text.split()[:64])]))
    assert number.tolist() == [300, 1]
    assert (features[:, -3:].std(0) < 0.01).all()


def test_training_is_bounded_by_passages(spark):
    rows = [(i, " ".join(WORDS) * (1 + i % 5) * (1 if i % 7 else 60)) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    whole, part, none = (quality.train(docs, labels, most_passages=n).mean for n in (10_000, 20, 0))
    assert part.any() and not np.allclose(whole, part) and not none.any()


def test_visible_text():
    page = (
        "<title>no</title><script>x</script><p>One<p>Two <b>bold</b>  x<br>line<div style='display:none'>no</div>"
        "<ul><li>a<li>b</ul><table><tr><th>Name<th>Value<tr><td>long name<td>1</table><pre> a\n  b</pre>&lt;end"
    )
    assert html_text.visible_text(page) == "One\n\nTwo bold x\nline\n\n- a\n- b\n\nName       Value\nlong name  1\n\n a\n  b\n\n<end"
    assert html_text.visible_text("<div>" * 5000 + "deep") == "deep"
    assert html_text.visible_text("a <![if x]> b") == "a b"


def test_head_and_column_group_end_without_end_tags():
    assert html_text.visible_text("<head> <title>T</title><meta name=a><p>Text") == "Text"
    assert html_text.visible_text("<head><style>x</style> Text <b>more</b>") == "Text more"
    assert html_text.visible_text("<table><colgroup><col><tbody><tr><td>Text") == "Text"
    assert html_text.visible_text("<table><colgroup> <col> <tr><td>a<td>b</table>end") == "a  b\n\nend"


def test_all_text_of_irregular_tables_is_kept():
    shown = html_text.visible_text
    assert shown("<table><tbody><td>a<td>b<tr><td>c</table>end") == "a  b\nc\n\nend"
    assert shown("<table><td>a<td>b</table>") == "a  b"
    assert shown("<table><tbody><form><tr><td>a<td>b</form></table>end") == "a  b\n\nend"
    assert shown("<table><tbody><div>stray<tr><td>a</table>") == "stray\na"
    assert shown("<table><tr><td>a<table><td>b</table><td>c</table>") == "a  c\n\nb"


def test_text_of_drawings_formulas_and_text_areas():
    shown = html_text.visible_text
    assert shown("a <svg><title>no</title><defs><text>no</text></defs><path/><g><text>One</text><text>Two</text></g></svg> b") == "a\nOne\nTwo\nb"
    assert shown("a <svg><path d=x /></svg>b<svg/>c<svg><p>d") == "a bc\n\nd"
    assert shown("<math><semantics><mi>x</mi><mo>=</mo><mn>1</mn><annotation>no</annotation></semantics></math>") == "x=1"
    assert shown("<p>a<textarea>\n x\n  <b>y</b></textarea>b") == "a\n x\n  <b>y</b>\nb"


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p>x<!-- unclosed <p>y", "x"),
        ("<!-->a<!--->b<!-- c --!>d", "abd"),
        ("<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>", "a  b\n   c\nd  e"),
        ("<table><thead><tr><td rowspan=0>a<td>b<tr><td>c<tbody><tr><td>d<td>e</table>", "a  b\n   c\nd  e"),
        ("<p style='visibility:hidden'>a <b style='visibility: visible'>b</b> c", "b"),
        ("<p style='backface-visibility:hidden'>a", "a"),
        ("<ol start=3><li>a<li>b<li value=9>c<li>d</ol>", "3. a\n4. b\n9. c\n10. d"),
        ("<textarea>a <b> &amp; c</textarea>", "a <b> & c"),
        ("<svg><title/><text>a</text></svg>b", "a\nb"),
        ("<script>a < b; '</scr'</SCRIPT >c", "c"),
        ('<a href="x>a<p>b', "a\n\nb"),
    ],
)
def test_text_of_irregular_markup(page, text):
    assert html_text.visible_text(page) == text


@pytest.mark.parametrize("part", ["<a ", "<!--", '<a x="', "<a x='>", "</", "<![", "<title>", "<td rowspan=99999>", "<tr><td colspan=100>"])
def test_parsing_time_grows_with_the_page_only(part):
    """Searching from each piece of unfinished markup to the end of the page would take time quadratic in its length."""
    start = time.process_time()
    html_text.visible_text("<table>" * part.startswith("<t") + part * (1_000_000 // len(part)))
    assert time.process_time() - start < 60


def test_page_text_of_null_empty_and_repeated_pages(spark):
    pages = [(1, "u", None, "x"), (2, None, "", "x"), (None, "u", "<p>a", "x"), (3, "u", "<p>a", "x"), (3, "u", "<p>a", "x")]
    found = html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string, text string"))
    assert sorted(found.collect(), key=str) == sorted([(1, "u", None, 0), (2, None, "", 0), (None, "u", "a", 1), (3, "u", "a", 1), (3, "u", "a", 1)], key=str)


def test_empty_tables(spark, docs, scratch):
    none = docs.limit(0)
    byte_bpe = tokenizer("byte_bpe_50k.json")
    assert bpe.encode_and_decode(none, tokenizer("word_bpe_49k.json")).count() == 0
    assert jaccard.similar_groups(none).count() == 0
    assert licenses.scan_licenses(none).count() == 0
    assert decontaminate.contamination(none, none.select(F.col("doc_id").alias("item_id"), "text")).count() == 0
    assert token_counts.count_tokens(none, byte_bpe, "v1").count() == 0
    token_store.write_tokens(none, byte_bpe, 2, f"{scratch}/none")
    assert token_store.read_tokens(spark, f"{scratch}/none").count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert topk.top_k(vectors, vectors).count() == 0


def test_interrupted_commit_counts_for_nothing(spark, scratch, monkeypatch):
    schema = "source string, lang string, tokenizer string, change string, n_tokens long, old_n_tokens long"
    batch = spark.createDataFrame([("a", "en", "v1", "insert", 7, None)], schema)

    def stopped(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(token_counts, "hadoop_path", stopped)  # after the changes are written, before they are committed
        with pytest.raises(RuntimeError):
            token_counts.commit_batch(batch, scratch, "day-1")
    assert token_counts.totals(spark, scratch).count() == 0
    assert token_counts.commit_batch(batch, scratch, "day-1")
    assert not token_counts.commit_batch(batch, scratch, "day-1")
    # Another run that committed the same batch at the same time doesn't count twice.
    token_counts.signed_changes(batch).write.parquet(f"{scratch}/deltas/day-1-zzz")
    open(f"{scratch}/commits/day-1-zzz", "w").close()
    assert [tuple(r) for r in token_counts.totals(spark, scratch).collect()] == [("a", "en", "v1", 1, 7)]


@pytest.mark.parametrize(
    "text,names",
    [
        ("mit see the license file", {"mit"}),
        ("MIT -->", {"mit"}),
        ("(MIT OR Apache-2.0) and more or", {"mit", "apache-2.0", "more"}),
        ("gpl-2.0 with classpath-exception-2.0 applies here", {"gpl-2.0"}),
        ("-- none", set()),
        ("(mit or bsd", {"mit", "bsd"}),
    ],
)
def test_licence_expression_ends_where_prose_begins(text, names):
    assert licenses.evaluate(text)[0] == names


def test_base_licence_columns_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    bits = ["under", "the", "mit", "MIT", "license", "License,", "apache", "version", "2", "2.0", "cc", "by", "nc", "cc-by-nc", "x", "é", "\n", "--"]
    texts = [" ".join(draw.choice(bits, draw.integers(0, 60))) for _ in range(400)]
    texts += ["under the mit license " * 3, "apache license version 2"]
    got = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        own = words(text)
        found = [(at, label) for phrase, label in licenses.BASE_PHRASES.items() for at in range(len(own)) if own[at : at + len(phrase.split())] == phrase.split()]
        places = [at for at, _ in found]
        expected = (len(own), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found})))
        assert (got[i].n_words, got[i].n_base, got[i].first_word, got[i].last_word, got[i].base_labels) == expected
