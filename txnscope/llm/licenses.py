"""Licence notices in documents: Aho-Corasick finds phrases and tags, a shunting-yard parser reads expressions.

One automaton holds all notice phrases and the words of the identifier tag. It
runs over the words of many texts at once. Where it finds the tag, the licence
expression after it is read from the text itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.llm.text import ALPHANUMERIC, LOWER, byte_view, groups

#: Phrases that state a licence for certain, and their labels.
BASE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Further phrases that name a licence.
NOTICE_PHRASES = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "redistribution and use in source and binary forms": "bsd",
    "permission to use copy modify and or distribute this software": "isc",
    "creative commons attribution": "cc-by",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}

TAG = "spdx license identifier"
_EXPRESSION = re.compile(rb"spdx-license-identifier:[ \t]*([a-z0-9.+:() \t-]*)")
_TOKEN = re.compile(r"[()]|[a-z0-9.+:-]+")
_STRENGTH = {"or": 1, "and": 2, "with": 3}

#: How freely a text under a licence may be reused, by the beginning of the licence's name; the longest one counts.
OPENNESS = {
    "": 0.5, "mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "cc0": 1.0, "public-domain": 1.0, "unlicense": 1.0,
    "cc-by": 0.9, "cc-by-sa": 0.6, "mpl": 0.6, "epl": 0.6, "lgpl": 0.6, "gpl": 0.4, "agpl": 0.3,
    "cc-by-nd": 0.2, "cc-by-nc": 0.1, "all-rights-reserved": 0.0,
}


def openness(licence: str) -> float:
    """The entry of ``OPENNESS`` that fits a licence name best."""
    return OPENNESS[max((k for k in OPENNESS if licence.startswith(k)), key=len)]


def leading_expression(tokens: list[str]) -> list[str]:
    """The tokens up to the first that can't continue a licence expression, such as the words of a sentence after it."""
    taken, whole, depth, operand = [], 0, 0, True
    for token in tokens:
        if operand:
            if token in _STRENGTH or token == ")" or not (token == "(" or token[0].isalnum()):
                break
            operand = token == "("
            depth += operand
        elif token == ")" and depth:
            depth -= 1
        elif token in _STRENGTH:
            operand = True
        else:
            break
        taken.append(token)
        if not operand and not depth:
            whole = len(taken)
    return taken[:whole] if whole else taken


def evaluate(expression: str) -> tuple[set[str], float]:
    """The licences that an expression names and how freely it lets a text be reused.

    ``or`` leaves the choice, so the freest side counts; ``and`` binds to both, so
    the strictest does; an exception after ``with`` loosens its licence a little.
    ``with`` binds closest, then ``and``. Text after the expression is ignored. An
    expression that is not well formed counts as if all of its licences applied.
    """
    tokens = leading_expression(_TOKEN.findall(expression.lower()))
    names = {t for i, t in enumerate(tokens) if t not in _STRENGTH and t not in "()" and (i == 0 or tokens[i - 1] != "with")}
    values: list[float] = []
    waiting: list[str] = []

    def apply() -> None:
        kind, right, left = waiting.pop(), values.pop(), values.pop()
        values.append({"or": max(left, right), "and": min(left, right), "with": min(1.0, left + 0.1)}[kind])

    try:
        operand = True
        for token in tokens:
            if operand != (token not in _STRENGTH and token != ")"):
                raise ValueError(expression)
            if token == "(":
                waiting.append(token)
            elif token == ")":
                while waiting[-1] != "(":
                    apply()
                waiting.pop()
            elif token in _STRENGTH:
                while waiting and waiting[-1] != "(" and _STRENGTH[waiting[-1]] >= _STRENGTH[token]:
                    apply()
                waiting.append(token)
                operand = True
            else:
                values.append(openness(token))
                operand = False
        while waiting:
            apply()
        (value,) = values
    except (IndexError, KeyError, ValueError):
        value = min(map(openness, names), default=0.0)
    return names, value


def automaton() -> ahocorasick.Automaton:
    """All phrases and the tag's words; each leads to its words and label."""
    found = ahocorasick.Automaton()
    for phrase, label in {**NOTICE_PHRASES, **BASE_PHRASES, TAG: ""}.items():
        found.add_word(phrase, (phrase, label))
    found.make_automaton()
    return found


def word_stream(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case words of all texts with one space between them and a line end after each text; where texts start."""
    data, offsets = byte_view(column)
    inside = ALPHANUMERIC[data]
    plain = np.where(inside, LOWER[data], np.uint8(32))
    again = np.zeros(len(data), bool)
    again[1:] = ~inside[1:] & ~inside[:-1]
    kept = np.concatenate([[0], np.cumsum(~again)])[offsets]
    stream = np.insert(plain[~again], kept[1:], np.uint8(10))
    return stream, kept + np.arange(len(kept))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    search = automaton()
    for batch in batches:
        for start, end in groups(batch["text"]):
            part = batch.slice(start, end - start)
            stream, rows = word_stream(part["text"])
            inside = stream > 32
            starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
            firsts = np.searchsorted(starts, rows)
            text = stream.tobytes().decode("latin-1")
            places: dict[int, list[tuple[int, str, str]]] = {}
            for last, (phrase, label) in search.iter(text):
                at = last - len(phrase) + 1
                if text[last + 1] in " \n" and (at == 0 or text[at - 1] in " \n"):
                    row = int(np.searchsorted(rows, at, "right")) - 1
                    places.setdefault(row, []).append((int(np.searchsorted(starts, at) - firsts[row]), phrase, label))
            results = []
            for row in range(len(part)):
                own = places.get(row, [])
                base = [(at, label) for at, phrase, label in own if phrase in BASE_PHRASES]
                notices = {label for _, _, label in own if label}
                values, tagged = [], set()
                if any(phrase == TAG for _, phrase, _ in own):
                    for found in _EXPRESSION.findall((part["text"][row].as_py() or "").encode().lower()):
                        licences, value = evaluate(found.decode())
                        if licences:
                            tagged |= licences
                            values.append(value)
                # A phrase that is part of a tagged licence's name says nothing beyond the expression.
                values += [openness(x) for x in notices if not any(t.startswith(x) for t in tagged)]
                names = notices | tagged
                at = [a for a, _ in base]
                results.append((int(firsts[row + 1] - firsts[row]), len(base), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in base})), ",".join(sorted(names)), min(values, default=0.0)))
            kinds = {"n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(), "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64()}
            yield pa.record_batch({"doc_id": part["doc_id"]} | {name: pa.array([r[i] for r in results], kind) for i, (name, kind) in enumerate(kinds.items())})


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices of documents (doc_id, text), a row per document row.

    n_base counts the places of ``BASE_PHRASES``, whose words must stand one after
    another, whatever separates them; first_word and last_word are the smallest
    and largest word number at which one starts. labels adds further notices and
    the licences of tagged expressions. score says how freely the text may be
    reused if everything found applies; it is 0 where nothing is found. Null and
    empty texts have no words and no labels. Other columns are not read.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(_scan, f"doc_id {id_type}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
