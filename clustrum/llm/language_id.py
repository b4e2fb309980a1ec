"""Tell the language of texts with error-correcting output codes.

Each language has a codeword of +1 and -1.  For every bit of the codewords, a
linear classifier over hashed letter trigrams predicts the sign.  A text gets
the language whose codeword disagrees least with the predictions, each
disagreement weighted by how sure its classifier was; two codewords that are
nearly as close mark the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clustrum.llm.arrays import text_blocks
from clustrum.llm.models import apply_ridge, bounded_sample, fit_ridge, ngram_shares

#: Rows per language that the classifiers are trained on.
TRAINING_ROWS = 1000

BINS = 4096

UNDETERMINED = "und"


def codewords(languages: int) -> np.ndarray:
    """A (languages, bits) matrix of +1 and -1 with codewords far from each other.

    Up to five languages get every way of telling two groups apart; more get
    random codes, the best of many draws by least distance.
    """
    if languages <= 5:
        bits = max(1, 2 ** (languages - 1) - 1)
        split = (np.arange(bits) + 2 ** (languages - 1)) if languages > 1 else np.array([1])
        return np.array([[1 if b >> i & 1 else -1 for b in split] for i in reversed(range(languages))])
    draw, bits = np.random.default_rng(7), int(np.ceil(10 * np.log2(languages)))
    codes = (draw.choice([-1, 1], (languages, bits)) for _ in range(500))
    return max(codes, key=lambda c: -(c @ c.T - bits * np.eye(languages)).max())


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    codes: np.ndarray
    weights: np.ndarray
    sharpness: float = 4.0

    def probabilities(self, shares: np.ndarray) -> np.ndarray:
        """Per row and language: closeness of the codeword to the predicted bits, summing to 1."""
        margins = apply_ridge(shares, self.weights)
        loss = np.maximum(0, 1 - margins[:, None, :] * self.codes[None]).mean(2)
        close = np.exp(-self.sharpness * (loss - loss.min(1, keepdims=True)))
        return close / close.sum(1, keepdims=True)


def train_language_model(rows: DataFrame, text: str = "text", language: str = "lang",
                         key: str = "doc_id", per_language: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from rows that have a text and a language, at most about ``per_language`` of each.

    Without such rows, the model finds every text's language undetermined.
    """
    known = rows.where(F.col(text).isNotNull() & F.col(language).isNotNull())
    sample = bounded_sample(known.select(key, text, language), per_language, key, language)
    if not len(sample):
        return LanguageModel((UNDETERMINED,), codewords(1), np.zeros((BINS + 1, 1), np.float32))
    said = np.array(sample[language].to_pylist())
    languages = sorted(set(said))
    codes = codewords(len(languages))
    shares = np.vstack([ngram_shares(data, bounds, BINS, True) for _, data, bounds in
                        text_blocks(sample.select([text]).to_batches(), text)])
    target = codes[np.searchsorted(languages, said)].astype(np.float32)
    weight = 1 / np.bincount(np.searchsorted(languages, said))[np.searchsorted(languages, said)]
    weights = fit_ridge(shares, target, 1e-3, weight * len(said) / len(languages))
    return LanguageModel(tuple(languages), codes, weights)


def identify_languages(rows: DataFrame, model: LanguageModel, text: str = "text",
                       ambiguous_below: float = 0.6) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``ambiguous`` to every row, from its whole text.

    A null text and one without any letter get ``und`` with score 0.  Columns
    of these names are replaced, repeated rows stay.
    """
    added = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                          T.StructField("ambiguous", T.BooleanType())])
    rows = rows.drop(*added.names).withColumn(
        "_letters", F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))
    others = [f for f in rows.schema if f.name not in (text, "_letters")]
    schema = T.StructType(others + list(added))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNDETERMINED])
        for rows, data, bounds in text_blocks(batches, text):
            chance = model.probabilities(ngram_shares(data, bounds, BINS, True))
            best, score = chance.argmax(1), chance.max(1).astype(np.float64)
            none = ~rows.column("_letters").to_numpy(zero_copy_only=False) | (names[best] == UNDETERMINED)
            best[none], score[none] = len(model.languages), 0
            yield pa.RecordBatch.from_arrays(
                [rows.column(f.name) for f in others]
                + [pa.array(names[best].tolist(), pa.string()), pa.array(score), pa.array(score < ambiguous_below)],
                names=schema.names)

    return rows.select(*[f.name for f in others], text, "_letters").mapInArrow(predict, schema)
