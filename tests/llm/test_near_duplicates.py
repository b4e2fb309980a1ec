"""Groups of near duplicates against brute force.  All texts are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from clustrum.llm import near_duplicates
from clustrum.llm.near_duplicates import group_near_duplicates

ODD = [None, "", " \t\n", "one", "One", "one two", "ONE  two", "two one", "naïve", "NAÏVE", "naïve", "a b c", "a b c"]


def changed(words, r, times):
    words = list(words)
    for _ in range(times):
        words[r.randrange(len(words))] = f"w{r.randrange(10 ** 6)}"
    return words


def corpus(copies, singles, seed=5):
    r = random.Random(seed)
    base = [f"t{r.randrange(900)}" for _ in range(80)]
    texts = [" ".join(changed(base, r, r.randrange(6))) for _ in range(copies)]
    texts += [" ".join(f"t{r.randrange(900)}" for _ in range(r.randrange(1, 60))) for _ in range(singles)]
    drift = base
    for _ in range(15):  # a chain: neighbours are similar, its ends are not
        drift = changed(drift, r, 4)
        texts.append(" ".join(drift))
    return ODD + texts


def brute_force(texts, n):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i:i + n]) for i in range(len(w) - n + 1)} or ({tuple(w)} if w else set()))
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return {i: (len(s), find(i), find(i) == i) for i, s in enumerate(sets)}


@pytest.mark.parametrize("small", [False, True])
def test_groups_are_those_of_brute_force(spark, monkeypatch, small):
    if small:  # nodes branch to full depth and groups are dealt into many tiles
        monkeypatch.setattr(near_duplicates, "NODE", 20)
        monkeypatch.setattr(near_duplicates, "TILE", 25)
    texts = corpus(copies=250, singles=200)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, size int")
    found = group_near_duplicates(docs, threshold=0.8, n=2).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == brute_force(texts, 2)


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(4, "a b c"), (4, "a b c"), (7, "a b c"), (None, None)], "doc_id long, text string")
    assert group_near_duplicates(docs.limit(0)).count() == 0
    assert sorted(tuple(r) for r in group_near_duplicates(docs.dropna()).collect()) == [
        (4, 1, 4, True), (4, 1, 4, True), (7, 1, 4, False)]
    assert group_near_duplicates(docs).where("doc_id is null and component_id is null").count() == 1


def test_texts_are_packed_before_they_are_shuffled(spark):
    documents = spark.createDataFrame([(i, f"word {i % 2} and more") for i in range(6)], "doc_id long, text string")
    dealt = documents.select("doc_id", F.lit(4).cast("long").alias("size"), F.lit(0).alias("family"), F.lit(0).alias("tile"),
                             F.lit(0).alias("chunk"), F.col("doc_id").alias("label")).where("doc_id < 5")
    tied = near_duplicates._tied(documents, dealt, 2, 0.8)
    shuffled = [line for line in tied._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Join" in line]
    assert len(shuffled) == 1 and "Inner" in shuffled[0], "whole texts are not joined before"
    assert {frozenset(r) for r in tied.collect()} == {frozenset(p) for p in [(2, 0), (4, 0), (3, 1)]}
