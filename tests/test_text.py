"""Loose comparison of names."""

from __future__ import annotations

from txnscope.functions.text import loose_key


def test_loose_key_folds_case_and_trims(spark):
    names = spark.createDataFrame([("GRÖSSE MARKT", " Größe Markt\t"), ("Café", "CAFÉ "), ("Café", "Cafe")], "a string, b string")
    assert [r[0] for r in names.select(loose_key("a") == loose_key("b")).collect()] == [True, True, False]
