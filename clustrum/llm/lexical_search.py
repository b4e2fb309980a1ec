"""Rank documents for a set of searches by the words they share, exactly, without scoring most of them.

The score of a document adds, for each search term, the term's rarity times an
impact that grows with the term's frequency and falls with the document's
length.  All figures are integers, so ranks never depend on rounding.

Each task indexes its documents piece by piece.  Every term's posting list is
clustered into blocks of similar documents, around some of its own, and each
block stores the greatest impact that any of its documents has for each term.
These maxima bound the score of every document in the block, so a block is
passed over only when its bound lies below the scores already found; the other
blocks' documents are scored exactly.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clustrum.llm.arrays import WORD_BYTE, hash_spans, lower_ascii, prefix_hash, text_blocks, word_spans

#: Bytes of search texts that are answered in one pass; more searches take more passes.
SEARCH_BYTES = 128 << 10

#: Documents times terms of one piece of the index.
CELLS = 8 << 20

#: Documents of a block, on average.
BLOCK = 32

#: Dimensions of the vectors that tell which documents are similar.
SKETCH = 16


def term_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, runs of ASCII letters and digits and other characters, and their row numbers."""
    folded = lower_ascii(data)
    starts, ends, row = word_spans(folded, bounds, WORD_BYTE)
    return hash_spans(prefix_hash(folded), starts, ends), row


def _counts(vocabulary: np.ndarray):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per document with any term: all its terms, and how often it has those of the searches."""
        for rows, data, bounds in text_blocks(batches):
            hashes, row = term_hashes(data, bounds)
            length = np.bincount(row, minlength=rows.num_rows)
            place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            known = vocabulary[place] == hashes
            cell, times = np.unique(row[known] * len(vocabulary) + place[known], return_counts=True)
            some = np.flatnonzero(length)
            cut = np.searchsorted(cell, np.r_[some, rows.num_rows] * len(vocabulary)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(cut), pa.array(x.astype(np.int32)))
                     for x in (cell % len(vocabulary), times)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id").take(pa.array(some)), pa.array(length[some]), *lists],
                                             names=["doc_id", "length", "terms", "times"])

    return count


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of a task's documents have each term; -1 counts the documents, -2 all their terms."""
    total, documents, length = np.zeros(0, np.int64), 0, 0
    for batch in batches:
        here = np.bincount(batch.column("terms").flatten().to_numpy(), minlength=len(total))
        here[:len(total)] += total
        total = here
        documents += batch.num_rows
        length += int(batch.column("length").to_numpy().sum())
    some = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(np.r_[some, -1, -2]), pa.array(np.r_[total[some], documents, length])],
                                     names=["term", "n"])


class Search:
    """The terms of one search, each once, with what a unit of impact adds to the score."""

    def __init__(self, terms: dict[int, int], weight: np.ndarray):
        self.terms = np.array(sorted(t for t in terms if weight[t] > 0), int)
        self.gain = np.array([int(weight[t]) * terms[t] for t in self.terms], np.int64)
        if self.gain.sum() * 1_000_000 < 2 ** 53:  # doubles then add exactly, and faster
            self.gain = self.gain.astype(np.float64)


class BlockIndex:
    """Posting lists of some documents, clustered into blocks with their greatest impacts."""

    def __init__(self, impact: np.ndarray, asked: list[np.ndarray], weight: np.ndarray):
        """``impact`` has a row per document and a column per term; ``asked[t]`` are the terms searched along with t."""
        self.impact = impact
        signs = np.random.default_rng(1).choice(np.float32([-1, 1]), (impact.shape[1], SKETCH))
        vector = impact.astype(np.float32) @ (signs * weight[:, None].astype(np.float32))
        vector /= np.maximum(np.linalg.norm(vector, axis=1, keepdims=True), 1e-9)
        self.rows, self.starts, self.greatest = [], [], []
        for term, columns in enumerate(asked):
            rows = np.flatnonzero(impact[:, term]) if len(columns) else np.empty(0, int)
            if len(rows) > BLOCK:
                near = vector[rows] @ vector[rows[::BLOCK]].T
                block = near.argmax(axis=1)
                order = np.argsort(block, kind="stable")
                rows, block = rows[order], block[order]
                starts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
            else:
                starts = np.zeros(min(len(rows), 1), int)
            self.rows.append(rows)
            self.starts.append(np.r_[starts, len(rows)])
            self.greatest.append(np.maximum.reduceat(impact[np.ix_(rows, columns)], starts, axis=0) if len(rows)
                                 else np.zeros((0, len(columns)), impact.dtype))

    def best(self, search: Search, asked: list[np.ndarray], ids: np.ndarray, k: int,
             found: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best ``(scores, ids)`` of these documents and those ``found`` before."""
        bounds, blocks = [], []
        for t in search.terms:
            if len(self.rows[t]):
                bound = self.greatest[t][:, np.searchsorted(asked[t], search.terms)] @ search.gain
                bounds.append(bound)
                blocks.append(np.c_[np.full(len(bound), t), self.starts[t][:-1], self.starts[t][1:]])
        if not bounds:
            return found
        bound, block = np.concatenate(bounds), np.concatenate(blocks)
        order = np.argsort(-bound, kind="stable")
        seen = np.zeros(len(ids), bool)
        at, step = 0, 4
        while at < len(order):
            least = found[0][-1] if len(found[0]) == k else 1
            take = order[at:at + step]
            take = take[bound[take] >= least]
            if not len(take):
                break
            rows = np.unique(np.concatenate([self.rows[t][a:b] for t, a, b in block[take]]))
            rows = rows[~seen[rows]]
            seen[rows] = True
            score = self.impact[np.ix_(rows, search.terms)] @ search.gain
            good = score >= least
            score, doc = np.r_[found[0], score[good]], np.r_[found[1], ids[rows[good]]]
            first = np.lexsort((doc, -score))[:k]
            found = score[first], doc[first]
            at, step = at + step, step * 2
        return found


def _answer(searches: list[Search], weight: np.ndarray, documents: int, length: int, k: int):
    together: list[set] = [set() for _ in weight]
    for s in searches:
        for t in s.terms:
            together[t].update(s.terms.tolist())
    asked = [np.array(sorted(t), int) for t in together]
    most = max(CELLS // len(weight), 1)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best documents of a task for every search."""
        best = [(np.empty(0), np.empty(0, np.int64)) for _ in searches]
        for batch in batches:
            for start in range(0, batch.num_rows, most):
                part = batch.slice(start, most)
                terms, times = part.column("terms"), part.column("times").flatten().to_numpy().astype(np.int64)
                row = np.repeat(np.arange(part.num_rows), terms.value_lengths().to_numpy())
                size = 25 + 75 * part.column("length").to_numpy() * documents // length
                impact = np.zeros((part.num_rows, len(weight)), np.int32)
                impact[row, terms.flatten().to_numpy()] = 1_000_000_000 * times // (1000 * times + 8 * size[row])
                index, ids = BlockIndex(impact, asked, weight), part.column("doc_id").to_numpy()
                best = [index.best(s, asked, ids, k, b) for s, b in zip(searches, best)]
        for number, (score, ids) in enumerate(best):
            if len(ids):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), number)), pa.array(ids), pa.array(score.astype(np.int64))],
                    names=["search", "doc_id", "score"])

    return answer


def _search(documents: DataFrame, texts: list[str], k: int) -> DataFrame | None:
    """``(search, doc_id, score)`` of the best documents; ``search`` is the place in ``texts``."""
    data = [t.encode() for t in texts]
    hashes, row = term_hashes(np.frombuffer(b"".join(data), np.uint8), np.r_[0, np.cumsum([len(d) for d in data])])
    vocabulary, place = np.unique(hashes, return_inverse=True)
    if not len(vocabulary):
        return None
    counts = documents.mapInArrow(_counts(vocabulary), "doc_id long, length long, terms array<int>, times array<int>")
    counts = counts.checkpoint()
    known = {r.term: r.n for r in counts.select("length", "terms").mapInArrow(_frequencies, "term long, n long")
             .groupBy("term").agg(F.sum("n").alias("n")).collect()}  # one row per search term
    total, length = known.get(-1, 0), known.get(-2, 0)
    if not total:
        return None
    weight = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * known.get(t, 0) + 1)))
                       for t in range(len(vocabulary))])
    searches = [Search(Counter(place[row == i].tolist()), weight) for i in range(len(texts))]
    found = counts.mapInArrow(_answer(searches, weight, total, length, k), "search long, doc_id long, score long")
    order = Window.partitionBy("search").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def rank_documents(documents: DataFrame, searches: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text",
                   search_key: str = "item_id", search_text: str = "text") -> DataFrame:
    """Return ``search_key, rank, key, score``: the ``k`` best documents of every search, best first.

    Equal scores are ranked by the smaller key.  Only documents that share a
    term with the search, one that not all documents have, are returned, so a
    search can have fewer than ``k`` results or none.  Keys of documents must
    be integers; rows with a null key take no part.  A search key that is
    repeated is answered once, for its least text.  Other columns are left out.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).dropna(subset="doc_id")
    searches = (searches.select(F.col(search_key).alias("item"), F.col(search_text).alias("text")).dropna()
                .groupBy("item").agg(F.min("text").alias("text")))
    size = searches.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(math.ceil(size / SEARCH_BYTES), 1)
    item_type = searches.schema["item"].dataType.simpleString()
    found = spark.createDataFrame([], f"item {item_type}, rank int, doc_id long, score long")
    for i in range(passes):
        some = searches.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == i).collect()
        best = _search(documents, [r.text for r in some], k) if some else None
        if best is not None:
            names = spark.createDataFrame([(n, r.item) for n, r in enumerate(some)], f"search long, item {item_type}")
            found = found.union(best.join(F.broadcast(names), "search").select("item", "rank", "doc_id", "score"))
    return found.select(F.col("item").alias(search_key), "rank", F.col("doc_id").alias(key), "score")
