"""Spelling variants against a comparison of all pairs. All words are made up for the tests."""

from __future__ import annotations

import random

import pytest

from parcelhouse.llm import spelling_variants
from parcelhouse.llm.spelling_variants import last_forms, variants, word_counts


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("subtree_words", [100_000, 3])
def test_variants_equal_comparing_all_pairs(spark, monkeypatch, subtree_words):
    monkeypatch.setattr(spelling_variants, "SUBTREE_WORDS", subtree_words)
    rng = random.Random(5)
    counts = {"".join(rng.choice("enáz") for _ in range(rng.randint(3, 6))): rng.randint(1, 40) for _ in range(500)}
    expected = {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit_apart(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if near and counts[best] >= 2 * n else None
        expected[word] = (form, n, len(near), counts.get(form))
    got = {r.word: r for r in variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert {w: (r.form, r.n, r.n_near, r.form_n) for w, r in got.items()} == expected
    for word, row in got.items():
        root = word
        while expected[root][0]:
            root = expected[root][0]
        assert row.root == root


def test_long_chains_of_forms(spark):
    chain = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(37)], "word string, form string")
    assert {r.root for r in last_forms(chain).collect()} == {"w37"}


def test_words_of_odd_texts(spark, odd_documents, no_documents):
    docs = spark.createDataFrame([("Größe GRÖSSE größe 2größe",), ("größe-abcd",), (None,), ("",)], "text string")
    assert {tuple(r) for r in word_counts(docs, min_count=1).collect()} == {("größe", 4), ("grÖsse", 1)}
    assert [tuple(r) for r in word_counts(odd_documents).collect()] == [("stone", 120)]
    assert word_counts(no_documents).isEmpty() and variants(word_counts(no_documents)).isEmpty()
