"""Rearranged texts against a plain character-by-character version.  All texts are made up for the tests."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from clustrum.llm.fill_in_middle import fill_in_middle, restored_text

ODD = [None, "", " ", "a", "word", "ab cd", "é", "日本語 text, 漢字", "🎉🎉", "has <P> in it", "<", "<<S<", "a\r\n\tb", "x" * 9000,
       "word " * 5000]


@pytest.fixture(scope="module")
def texts():
    r = random.Random(4)
    return ODD + ["".join(r.choice("abZ é日🎉@[`{<.\n") for _ in range(r.randint(0, 60))) for _ in range(400)]


def expected(doc_id, text):
    h = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(h[i:i + 8], 16) for i in (0, 8, 16, 24)]
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text or "")
    n = len(units)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or h[2] % 100 >= 90 or any(m in text for m in ("<P>", "<S>", "<M>")):
        return n, "plain", None, None, text or ""
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_texts_are_rearranged_and_restored(spark, texts):
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, n int")
    found = fill_in_middle(docs).withColumn("restored", restored_text()).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in found} == {i: expected(i, t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.restored for r in found} == {i: t or "" for i, t in enumerate(texts)}


def test_all_forms_occur(spark, texts):
    docs = spark.createDataFrame([(i, "some plain words here") for i in range(300)], "doc_id long, text string")
    share = {r.form: r["count"] for r in fill_in_middle(docs).groupBy("form").count().collect()}
    assert share["psm"] > share["spm"] > 0 and share["plain"] > 0


def test_empty_table_and_repeated_or_null_keys(spark):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "three")], "doc_id long, text string")
    assert fill_in_middle(docs.limit(0)).count() == 0
    found = fill_in_middle(docs).withColumn("restored", restored_text()).orderBy(F.col("doc_id").desc_nulls_last())
    first, second, last = found.collect()
    assert first == second and last.restored == "three"
