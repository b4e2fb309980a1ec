"""Co-training of document quality against a plain recomputation; all texts are made up for the tests."""

import weakref

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clustrum.llm import quality
from clustrum.llm.quality import exchange_labels, rate_quality, train_quality_model


@pytest.fixture(scope="module")
def documents(spark):
    good = [f"The {a} reader found a {b} book about {c}, and kept it." for a in ("old", "kind", "young")
            for b in ("long", "short", "new") for c in ("rivers", "birds", "maps", "ships")]
    bad = [f"$$$ {a * 3} >>> {b} !!! {a} ### {b} @@@" for a in ("BUY", "WIN", "NOW", "HOT") for b in ("9" * n for n in range(1, 10))]
    rows = [(i, t, "forum" if i % 3 else None, "clash") for i, t in enumerate([*good, *bad, None, ""])]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, quality string").repartition(5)


@pytest.fixture(scope="module")
def model(spark, documents):
    labels = [(i, int(i < 36)) for i in range(0, 72, 2)] + [(1, None), (3, 7), (5000, 0)]
    return train_quality_model(documents, spark.createDataFrame(labels, "doc_id long, quality int"))


def test_documents_without_labels_are_told_apart(documents, model):
    kept = {r.doc_id for r in rate_quality(documents, model).where("keep").collect()}
    assert kept == set(range(36))


def test_exchanged_means_are_those_of_all_confident_documents(documents, model):
    middle = np.zeros(quality.BINS, np.float32)
    found = exchange_labels(documents, model, "text", middle)
    table = documents.select("text", "source").toArrow().combine_chunks()
    (_, filled, views), = quality._views(table.to_batches(), "text", model.metadata)
    chance = model.score(views)
    for v in (0, 1):
        rows, label, count = found[v]
        for want, sure in ((0, chance[1 - v] <= 1 - quality.SURE), (1, chance[1 - v] >= quality.SURE)):
            sure &= filled
            assert count[label == want].sum() == sure.sum() > 0
            total = (rows[label == want] * count[label == want, None]).sum(0)
            assert total == pytest.approx(views[v][sure].sum(0), abs=1e-3)


def test_metadata_values_are_marked_and_nulls_are_not():
    rows = pa.RecordBatch.from_pydict({"source": ["a", None, "b", "a"], "lang": pa.array([1, 2, 3, 4])})
    marks = quality.metadata_bins(rows, ("source", "lang", "missing"))  # numbers and missing columns tell nothing
    assert (marks > 0).sum(1).tolist() == [1, 0, 1, 1] and (marks[0] == marks[3]).all()


def test_empty_tables_and_single_labels(spark, documents):
    none = spark.createDataFrame([], "doc_id long, quality int")
    for rows in (documents, documents.limit(0), documents.drop("source")):
        kept = rate_quality(rows, train_quality_model(rows, none)).where("keep").count()
        assert kept == rows.where(F.length("text") > 0).count()


def test_training_gives_its_memory_back(spark, documents, monkeypatch):
    """The session's own process lives on, so the training rows have to be gone when memory is released."""
    made, left = [], []
    fit = quality.Labelled.fit

    def spy(rows, *args):
        made.append(weakref.ref(rows))
        return fit(rows, *args)

    monkeypatch.setattr(quality.Labelled, "fit", spy)
    monkeypatch.setattr(quality, "release_memory", lambda: left.append(sum(r() is not None for r in made)))
    labels = spark.createDataFrame([(i, int(i < 36)) for i in range(0, 72, 2)], "doc_id long, quality int")
    train_quality_model(documents, labels, rounds=1)
    assert len(made) == 2 and left == [0]
