"""Score documents for toxicity by a learned lexicon, its misspellings and their context.

Terms that mark toxic documents are learned from labelled texts: whole words,
and stems where a language inflects them.  An automaton finds them in every
text even when they are misspelled.  The words and quotation marks around each
find tell abuse from quotation, and a small model weighs the finds of a document.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clustrum.llm.arrays import text_blocks, word_spans
from clustrum.llm.lexicon import FuzzyLexicon, Term, build_lexicon, plain_letters, plain_word
from clustrum.llm.models import apply_logistic, bounded_sample, fit_logistic

#: Labelled documents of each label that are collected for training.
TRAINING_ROWS = 2000

#: A term must be so many times as frequent in toxic documents as in clean ones, and its
#: share there so many standard errors above what chance gives.
RATIO, DEVIATIONS = 20, 4.5

#: Share of clean documents in which the misspellings of a term may be found.
CHANCE = 0.001

#: Words on each side of a term that tell how it is meant.
WINDOW = 6

#: Words that report or discuss a term, and words that address somebody.
REPORTING = re.compile(rb"\b(said|says|wrote|called|quote|quoted|word|term|insult|slur|means|zitat|wort|mot|palabra)\b")
ADDRESSING = re.compile(rb"\b(you|your|youre|u|du|dich|tu|toi|vous|usted)\b")
_QUOTES = re.compile(rb"\"|\xe2\x80[\x9c\x9d\x9e]|\xc2[\xab\xbb]")


def learn_terms(toxic: Sequence[str], clean: Sequence[str]) -> list[Term]:
    """Words and stems that are in far more toxic texts than chance allows, and in few clean ones.

    Of a stem and the words that begin with it, the most telling one is taken.
    Near copies of one text would make all its words look telling, so one of
    them counts: texts whose words have the same least hashes.
    """
    word = re.compile(r"[^\W\d_]{4,}")

    def unlike(texts: Sequence[str]) -> list[set[str]]:
        own = [{plain_word(w) for w in set(word.findall(t))} for t in texts]
        return list({tuple(sorted(zlib.crc32(w.encode()) for w in o)[:4]): o for o in own}.values())

    toxic, clean = unlike(toxic), unlike(clean)
    count: dict[tuple[bool, bool], Counter] = {}
    for bad, texts in ((True, toxic), (False, clean)):
        words, stems = Counter(), Counter()
        for own in texts:
            words.update(own)
            stems.update({w[:n] for w in own for n in range(4, min(len(w), 12) + 1)})
        count[bad, False], count[bad, True] = words, stems

    found = []
    for stem in (False, True):
        for text, n in count[True, stem].items():
            other = count[False, stem][text]
            share, clean_share = n / len(toxic), (other + 0.5) / len(clean)
            if n >= 3 and share >= RATIO * clean_share:
                both = (n + other) / (len(toxic) + len(clean))
                error = math.sqrt(both * (1 - both) * (1 / len(toxic) + 1 / len(clean))) or 1.0
                found.append(((share - other / len(clean)) / error - 0.5 * stem, Term(text, stem)))
    terms: list[Term] = []
    for deviation, t in sorted(found, key=lambda x: (-x[0], len(x[1].text), x[1].text)):
        if deviation < DEVIATIONS:
            break
        if not any(o.stem and t.text.startswith(o.text) or t.stem and o.text.startswith(t.text) for o in terms):
            terms.append(t)
    return terms


def settle_misspellings(terms: list[Term], clean: Sequence[str]) -> FuzzyLexicon:
    """A lexicon whose terms match misspelled words only where this does not hit ordinary ones."""
    lexicon = build_lexicon(terms)
    hits = Counter()
    texts = pa.RecordBatch.from_arrays([pa.array(clean, pa.string())], names=["text"])
    for _, data, bounds in text_blocks([texts]):
        data, bounds = plain_letters(data, bounds)
        starts, ends, row = word_spans(data, bounds)
        word, term, edits = lexicon.match(data, starts, ends)
        hits.update(t for _, t in {(r, t) for r, t, e in zip(row[word].tolist(), term.tolist(), edits) if e})
    most = CHANCE * len(clean)
    return build_lexicon([replace(t, exact=hits[i] > most) for i, t in enumerate(terms)])


def document_finds(lexicon: FuzzyLexicon, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per document: finds that abuse, exact and misspelled ones, and finds that quote."""
    data, bounds = plain_letters(data, bounds)
    starts, ends, row = word_spans(data, bounds)
    counts = np.zeros((len(bounds) - 1, 3))
    for word, edits in zip(*np.array(lexicon.match(data, starts, ends))[[0, 2]]):
        r = row[word]
        low = max(word - WINDOW, np.searchsorted(row, r))
        high = min(word + WINDOW, np.searchsorted(row, r, "right") - 1)
        before, after = data[starts[low]:starts[word]].tobytes(), data[ends[word]:ends[high]].tobytes()
        quoted = bool(_QUOTES.search(before) and _QUOTES.search(after)) or bool(REPORTING.search(before))
        abuse = not quoted or bool(ADDRESSING.search(before) or ADDRESSING.search(after))
        counts[r, (1 if edits else 0) if abuse else 2] += 1
    return counts


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: FuzzyLexicon
    weights: np.ndarray

    def score(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return apply_logistic(_figures(document_finds(self.lexicon, data, bounds)), self.weights)


def _figures(finds: np.ndarray) -> np.ndarray:
    """Abuse, where a misspelled find counts half, and quotations."""
    return np.log1p(np.column_stack([finds[:, 0] + finds[:, 1] / 2, finds[:, 2]]))


def train_toxicity_model(documents: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
                         label: str = "toxic", per_label: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn terms and weights from about ``per_label`` documents of each label.

    Labels other than 0 and 1 and those without a document are passed over.
    Unless both labels occur there are no terms to learn, and no document
    counts as toxic.
    """
    judged = labels.where(F.col(label).isin(0, 1)).groupBy(key).agg(F.max(label).alias("_label"))
    spark = documents.sparkSession
    chosen = F.broadcast(spark.createDataFrame(bounded_sample(judged, per_label, key, "_label")))
    sample = documents.select(key, text).where(F.col(text).isNotNull()).join(chosen, key).toArrow()
    toxic = sample["_label"].to_numpy() == 1
    if toxic.all() or not toxic.any():
        return ToxicityModel(build_lexicon([]), np.array([0.0, 0.0, -10.0]))
    texts = sample[text].to_pylist()
    clean = [t for t, bad in zip(texts, toxic) if not bad]
    lexicon = settle_misspellings(learn_terms([t for t, bad in zip(texts, toxic) if bad], clean), clean)
    finds = np.vstack([document_finds(lexicon, data, bounds) for _, data, bounds in
                       text_blocks(sample.select([text]).to_batches(), text)])
    # Without a clean quotation to learn from, a quoted find would weigh as much as abuse: add a few of both.
    given = np.array([[0, 0, 1], [0, 0, 1], [0, 0, 1], [1, 0, 0], [0, 1, 0]])
    x = _figures(np.vstack([finds, given]))
    return ToxicityModel(lexicon, fit_logistic(x, np.r_[toxic, 0, 0, 0, 1, 1].astype(float), 0.05))


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text",
                   toxic_from: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (0 or 1) to every document, from its whole text.

    Null and empty texts are scored as texts without any find.  Columns of
    these names are replaced, repeated rows stay.
    """
    documents = documents.drop("score", "predicted")
    others = [f for f in documents.schema if f.name != text]
    schema = T.StructType(others + [T.StructField("score", T.DoubleType()),
                                    T.StructField("predicted", T.IntegerType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_blocks(batches, text):
            found = model.score(data, bounds)
            yield pa.RecordBatch.from_arrays(
                [*[rows.column(f.name) for f in others], pa.array(found),
                 pa.array((found >= toxic_from).astype(np.int32))], names=schema.names)

    return documents.mapInArrow(score, schema)
