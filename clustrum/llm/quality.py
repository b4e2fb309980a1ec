"""Rate documents by co-training a text and a page classifier.

Two views describe each document: the byte trigrams of its text, and what is
known of the page, which is its source and language and figures such as length,
lines, capitals, symbols and repetition.  Each view has its own classifier,
first fitted on labelled documents.  In every round both score all documents,
and each one's confident verdicts become labels for the other.  Tasks add these
documents up in a few cells of similar texts, so only means reach the Spark
driver, however many documents there are.  Both outputs are calibrated on
labelled rows kept aside and combined to score all documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clustrum.llm.arrays import hash_spans, prefix_hash, release_memory, text_blocks, word_spans
from clustrum.llm.models import (
    apply_logistic, apply_ridge, bounded_sample, fit_logistic, fit_ridge, ngram_shares, sigmoid)

#: Labelled documents that are collected for the first fit and the calibration.
TRAINING_ROWS = 3000

BINS = 2048

#: Figures of a page; see :func:`page_figures`.
FIGURES = 9

#: Columns of page metadata; values are hashed into bins.  Columns that a table lacks tell nothing.
METADATA = ("source", "lang")
METADATA_BINS = 32

#: Weight of a metadata value; a small one needs dozens of labelled rows to count fully.
METADATA_SCALE = 0.005

ROUNDS = 2

#: A view labels documents for the other one from this chance of being right.
SURE = 0.95

#: Weight of all exchanged labels together, against that of the given labels.
EXCHANGED = 0.5

#: Halvings of the text space that make up the cells of exchanged documents.
HALVINGS = 4

#: Documents with a lower chance of being good are rejected.
KEEP_FROM = 0.5


def metadata_bins(rows: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Marks for the hashed values of text columns; nulls have none."""
    out = np.zeros((rows.num_rows, METADATA_BINS), np.float32)
    for name in columns:
        at = rows.schema.get_field_index(name)
        if at < 0 or not pa.types.is_string(rows.schema.field(at).type):
            continue
        coded = rows.column(at).dictionary_encode()
        bins = np.array([zlib.crc32(f"{name}={v}".encode()) % METADATA_BINS for v in coded.dictionary.to_pylist()], int)
        known = np.flatnonzero(coded.is_valid().to_numpy(zero_copy_only=False))
        out[known, bins[coded.indices.drop_null().to_numpy()]] = METADATA_SCALE
    return out


def page_figures(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per document: size, lines, word length, capitals, digits, symbols and repetition."""
    size = np.diff(bounds).astype(np.float64)
    some = np.maximum(size, 1)

    def share(of: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(of)][bounds]) / some

    starts, ends, row = word_spans(data, bounds)
    words = np.bincount(row, minlength=len(size))
    some_words = np.maximum(words, 1)
    code = hash_spans(prefix_hash(data), starts, ends)
    same_row = row[1:] == row[:-1]
    repeated = np.bincount(row[1:][same_row & (code[1:] == code[:-1])], minlength=len(size))
    order = np.lexsort((code, row))
    first = np.ones(len(code), bool)
    first[1:] = (code[order][1:] != code[order][:-1]) | (row[order][1:] != row[order][:-1])
    distinct = np.bincount(row[order][first], minlength=len(size))
    letter = (data >= 97) & (data <= 122) | (data >= 128)
    capital, digit = (data >= 65) & (data <= 90), (data >= 48) & (data <= 57)
    mark = ~(letter | capital | digit | (data <= 32))
    common = (data == 44) | (data == 46)
    return np.column_stack([
        np.log1p(size) / 10, np.sqrt(share(data == 10)), np.bincount(row, ends - starts, len(size)) / some_words / 10,
        np.sqrt(share(capital)), np.sqrt(share(digit)), np.sqrt(share(mark & ~common)), np.sqrt(share(common)),
        np.sqrt(repeated / some_words), distinct / some_words * np.log1p(words) / 8]).astype(np.float32)


def _crossed(figures: np.ndarray) -> np.ndarray:
    """The figures with their products, so that a linear rule can bend."""
    a, b = np.triu_indices(figures.shape[1])
    return np.hstack([figures, figures[:, a] * figures[:, b]])


def _views(batches, text: str, metadata: Sequence[str]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, list[np.ndarray]]]:
    """Rows, which of them have text, and both views of them."""
    for rows, data, bounds in text_blocks(batches, text):
        page = np.hstack([_crossed(page_figures(data, bounds)), metadata_bins(rows, metadata)])
        yield rows, np.diff(bounds) > 0, [ngram_shares(data, bounds, BINS, False), page]


@dataclass(frozen=True)
class QualityModel:
    """Weights and calibration of the text view and the page view."""

    weights: list[np.ndarray]
    scales: list[np.ndarray]
    metadata: tuple[str, ...]

    def score(self, views: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Calibrated chances of good quality by text and by page."""
        return [apply_logistic(apply_ridge(x, w)[:, None], scale)
                for x, w, scale in zip(views, self.weights, self.scales)]


def both(by_text: np.ndarray, by_page: np.ndarray) -> np.ndarray:
    """One chance from two: the mean of their log odds."""
    odds = [np.log(p / (1 - p)) for p in (np.clip(x, 1e-9, 1 - 1e-9) for x in (by_text, by_page))]
    return sigmoid((odds[0] + odds[1]) / 2)


@dataclass(frozen=True)
class Labelled:
    """Both views of labelled rows, some of which are kept aside for the calibration."""

    views: list[np.ndarray]
    label: np.ndarray
    metadata: tuple[str, ...]

    @property
    def aside(self) -> np.ndarray:
        aside = np.arange(len(self.label)) % 4 == 3
        parts = [((self.label == v) & part).any() for v in (0, 1) for part in (aside, ~aside)]
        return aside if all(parts) else np.zeros(len(self.label), bool)  # else too few labels to keep some apart

    def fit(self, exchanged: Sequence[tuple] | None = None) -> QualityModel:
        """Fit both views, with the ``(rows, labels, counts)`` that each one got from the other."""
        aside, weights = self.aside, []
        for v, penalty in enumerate((1e-2, 1e-3)):
            x, y = self.views[v][~aside], self.label[~aside]
            weight = _balanced(y, np.ones(len(y))) * len(y)
            if exchanged:
                more, label, count = exchanged[v]
                weight = np.r_[weight, EXCHANGED * _balanced(label, count) * len(y)]
                x, y = np.vstack([x, more]), np.r_[y, label]
            weights.append(fit_ridge(x, (2.0 * y - 1).astype(np.float32), penalty, weight))
        use = aside if aside.any() else ~aside
        scales = [fit_logistic(apply_ridge(self.views[v][use], weights[v])[:, None], self.label[use], 0.1) for v in (0, 1)]
        return QualityModel(weights, scales, self.metadata)


def _balanced(label: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Weights in proportion to ``count`` that give either label one half."""
    total = np.array([count[label == v].sum() for v in (0, 1)])
    return 0.5 * count / np.maximum(total, 1)[label]


def exchange_labels(documents: DataFrame, model: QualityModel, text: str, middle: np.ndarray) -> list[tuple]:
    """What each view learns from the other: mean rows, their labels and the numbers of documents behind them.

    All documents are scored.  Those that one view is sure about are added up
    for the other one by label and by cell, which is the side of a few planes
    through ``middle`` that the text lies on.  The result has at most two rows
    per cell and view.
    """
    planes = np.random.default_rng(7).standard_normal((BINS, HALVINGS)).astype(np.float32)
    cells = 1 << HALVINGS
    widths = [len(w) for w in model.weights]  # a view's columns and the number of rows
    names = [text, *(c for c in model.metadata if c in documents.columns and c != text)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((2 * cells, width)) for width in widths]
        for _, filled, views in _views(batches, text, model.metadata):
            chance = model.score(views)
            cell = ((views[0] - middle) @ planes > 0) @ (1 << np.arange(HALVINGS))
            for v in (0, 1):
                good = chance[1 - v] >= SURE
                sure = np.flatnonzero(filled & (good | (chance[1 - v] <= 1 - SURE)))
                member = np.zeros((2 * cells, len(sure)), np.float32)
                member[good[sure] * cells + cell[sure], np.arange(len(sure))] = 1
                sums[v][:, :-1] += member @ views[v][sure]
                sums[v][:, -1] += member.sum(1)
        flat = np.concatenate([s.ravel() for s in sums])
        some = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(flat[some])], names=["place", "total"])

    found = (documents.select(names).mapInArrow(add, "place long, total double")
             .groupBy("place").agg(F.sum("total").alias("total")).toArrow())
    flat = np.zeros(2 * cells * sum(widths))
    flat[found["place"].to_numpy()] = found["total"].to_numpy()
    out = []
    for sums in np.split(flat, [2 * cells * widths[0]]):
        sums = sums.reshape(2 * cells, -1)
        some = np.flatnonzero(sums[:, -1])
        count = sums[some, -1]
        out.append(((sums[some, :-1] / count[:, None]).astype(np.float32), some // cells, count))
    return out


def train_quality_model(documents: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
                        label: str = "quality", sample_rows: int = TRAINING_ROWS, rounds: int = ROUNDS,
                        metadata: Sequence[str] = METADATA) -> QualityModel:
    """Co-train on about ``sample_rows`` labelled documents and on all documents without their labels.

    Labels other than 0 and 1 and those without a document are passed over.
    Unless both labels occur, nothing tells documents apart: all are as good
    as the labels say, and good without any.
    """
    metadata = tuple(metadata)
    judged = labels.where(F.col(label).isin(0, 1)).groupBy(key).agg(F.min(label).alias("_label"))
    some = F.broadcast(documents.sparkSession.createDataFrame(
        bounded_sample(judged, sample_rows, key)))  # bounded by sample_rows
    names = [text, *(c for c in metadata if c in documents.columns and c not in (text, key))]
    known = documents.select(key, *names).join(some, key).select(*names, "_label").toArrow().combine_chunks()
    label_of = known["_label"].to_numpy().astype(np.int64)
    if not {0, 1} <= set(label_of.tolist()):
        page = len(_crossed(np.zeros((1, FIGURES), np.float32))[0]) + METADATA_BINS
        same = np.array([0.0, -10.0 if 0 in label_of else 10.0])
        return QualityModel([np.zeros(BINS + 1), np.zeros(page + 1)], [same, same], metadata)
    parts = [views for _, _, views in _views(known.to_batches(), text, metadata)]
    rows = Labelled([np.vstack([p[v] for p in parts]) for v in (0, 1)], label_of, metadata)
    model, middle = rows.fit(), rows.views[0].mean(0)
    for _ in range(rounds):
        model = rows.fit(exchange_labels(documents, model, text, middle))
    del known, parts, rows
    release_memory()  # the session's own process lives on
    return model


def rate_quality(documents: DataFrame, model: QualityModel, text: str = "text",
                 keep_from: float = KEEP_FROM) -> DataFrame:
    """Add ``text_quality, page_quality, quality`` (0 to 1) and ``keep`` to every document.

    Whole texts are read; null and empty ones have nothing to keep and are
    rejected with quality 0.  Columns of these names are replaced, repeated
    rows stay.
    """
    scores = ["text_quality", "page_quality", "quality"]
    documents = documents.drop(*scores, "keep")
    schema = T.StructType(list(documents.schema) + [T.StructField(s, T.DoubleType()) for s in scores]
                          + [T.StructField("keep", T.BooleanType())])

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, filled, views in _views(batches, text, model.metadata):
            by_text, by_page = model.score(views)
            found = np.array([by_text, by_page, both(by_text, by_page)]) * filled
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, *map(pa.array, found.astype(np.float64)), pa.array(found[2] >= keep_from)],
                names=schema.names)

    return documents.mapInArrow(rate, schema)
