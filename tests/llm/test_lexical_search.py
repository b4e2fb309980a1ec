"""Ranked search against brute force.  All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from clustrum.llm import lexical_search
from clustrum.llm.lexical_search import rank_documents


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def brute_force(texts, searches, k):
    docs = {i: Counter(terms(t)) for i, t in texts if terms(t)}
    n, length = len(docs), sum(c.total() for c in docs.values())
    df = Counter(t for c in docs.values() for t in c)
    out = []
    for item, text in searches:
        scores = []
        for i, c in docs.items():
            m = 25 + 75 * c.total() * n // length
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                                * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c), i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1) if s]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    r = random.Random(8)
    words = [f"w{i}" for i in range(300)]
    weights = [1 / (i + 1) for i in range(300)]
    texts = [" ".join(r.choices(words, weights, k=r.randrange(1, 120))) for _ in range(900)]
    texts += texts[:40] + [None, "", "...", "É é W1", "naïve W250, w250; w250", "w7 " * 3000]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def searches():
    r = random.Random(9)
    return [(f"q{i}", " ".join(f"W{r.randrange(300)}" for _ in range(r.randrange(1, 30)))) for i in range(40)] + [
        ("twice", "w250 w250 w3"), ("unknown", "nothing here"), ("blank", " "), ("accent", "É")]


@pytest.mark.parametrize("limits", [{}, {"SEARCH_BYTES": 1000, "CELLS": 20_000, "BLOCK": 4}])
def test_ranks_are_those_of_brute_force(spark, monkeypatch, texts, searches, limits):
    for name, value in limits.items():
        monkeypatch.setattr(lexical_search, name, value)
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, score string")
    items = spark.createDataFrame(searches + [("null", None), searches[0]], "item_id string, text string")
    found = sorted(tuple(r) for r in rank_documents(docs, items, k=10).collect())
    assert found == brute_force(texts, searches, 10)


def test_blocks_are_passed_over(texts):
    """A search for rare terms scores only some of the documents that have any of its terms."""
    import numpy as np

    r = np.random.default_rng(3)
    impact = (r.random((4000, 6)) < [0.9, 0.5, 0.1, 0.02, 0.02, 0.02]) * r.integers(1, 10 ** 5, (4000, 6), np.int32)
    weight = np.array([10, 100, 1000, 4000, 4000, 4000])
    asked = [np.arange(6)] * 6
    index = lexical_search.BlockIndex(impact.astype(np.int32), asked, weight)
    scored = []

    class Spy(np.ndarray):
        def __getitem__(self, at):
            scored.append(len(at[0]))
            return np.asarray(self)[at]

    index.impact = index.impact.view(Spy)
    search = lexical_search.Search(dict.fromkeys(range(6), 1), weight)
    score, ids = index.best(search, asked, np.arange(4000), 10, (np.empty(0), np.empty(0, int)))
    assert score.tolist() == sorted((impact @ weight).tolist())[:-11:-1]
    assert sum(scored) < 1500


def test_empty_tables(spark, texts):
    docs = spark.createDataFrame(texts[:5], "doc_id long, text string")
    items = spark.createDataFrame([(1, "w1")], "item_id long, text string")
    assert rank_documents(docs.limit(0), items).count() == rank_documents(docs, items.limit(0)).count() == 0
