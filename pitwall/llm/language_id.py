"""Language identification by sparse logistic regression on character n-grams.

Features are hashed runs of one to three characters, lower case, anything but letters read as
a space.  Their weight is the share of the run in the text times its inverse document
frequency, counted over all training texts.  One weight vector per language is trained by
follow-the-regularised-leader with elastic-net penalties, on a bounded sample of labelled
texts.  A temperature fitted on texts kept out of training turns scores into probabilities.

Defined results: null texts and texts without a letter are ``und`` with score 0, and so is
everything when no labelled text exists; repeated rows get the same answer; empty tables give
an empty result.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
FEATURES = 1 << 16
SAMPLE_PER_LANGUAGE = 400
EPOCHS = 4
# A text of this many runs (about a third as many letters) is long enough to be called foreign ...
LONG_TEXT = 300
# ... if its share of runs that the model knows is below this part of the least share in known languages.
FAMILIAR = 0.85
# Shares of a text are small; this brings features near 1.
SCALE = 100.0


@functools.lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Each code point for itself if it is a letter, else a space."""
    return np.fromiter((c if chr(c).isalpha() else 32 for c in range(0x110000)), np.uint32, 0x110000)


def features(text: str | None) -> np.ndarray:
    """Hashed n-grams of the whole text in order, with repeats; none without a letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    codes = _letters()[codes]
    if not (codes != 32).any():
        return np.array([], np.int64)
    codes = np.concatenate(([np.uint32(32)], codes, [np.uint32(32)]))
    one = codes * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ (codes[1:] + np.uint32(0x7F4A7C15))) * np.uint32(0x85EBCA6B)
    three = (two[:-1] ^ (codes[2:] + np.uint32(0x1656667B))) * np.uint32(0xC2B2AE35)
    return (np.concatenate((one[1:-1], two, three)) >> np.uint32(16)).astype(np.int64)


@dataclass(frozen=True)
class Model:
    languages: list[str]
    weights: np.ndarray  # languages x FEATURES, with document frequencies folded in
    temperature: float = 1.0
    least_known: float = 0.0  # the least share of runs with a weight, in texts of the learned languages

    @functools.cached_property
    def known(self) -> np.ndarray:
        return (self.weights != 0).any(0)

    def accepts(self, text: str | None) -> bool:
        """Whether a text has letters and may be in a learned language.  Short texts get the benefit
        of the doubt, and so does every text if nothing was learned."""
        grams = features(text)
        if len(grams) < LONG_TEXT or not self.languages:
            return len(grams) > 0
        return bool(self.known[grams].mean() >= FAMILIAR * self.least_known)

    def predict(self, text: str | None) -> tuple[str, float]:
        grams = features(text)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        scores = np.array([np.take(w, grams).sum(dtype=np.float64) for w in self.weights]) * SCALE / len(grams)
        chances = softmax(scores / self.temperature)
        return self.languages[int(chances.argmax())], float(chances.max())


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(-1, keepdims=True))
    return powers / powers.sum(-1, keepdims=True)


def document_frequency(texts: DataFrame) -> np.ndarray:
    """In how many of ``texts`` each feature occurs; the last entry is the number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, docs = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                present = np.zeros(FEATURES, bool)
                present[features(text)] = True
                seen += present
                docs += 1
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, FEATURES)), pa.array(np.append(seen[used], docs))],
                                         ["feature", "docs"])

    rows = texts.select("text").mapInArrow(count, "feature long, docs long") \
        .groupBy("feature").agg(F.sum("docs").alias("docs")).toArrow()
    out = np.zeros(FEATURES + 1)
    out[rows["feature"].to_numpy()] = rows["docs"].to_numpy()
    return out


def labelled_sample(labelled: DataFrame, per_language: int) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """Language, features and their shares, for at most ``per_language`` texts of each language."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [np.unique(features(t), return_counts=True) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([g[0] for g in grams], pa.list_(pa.int64())),
                 pa.array([g[1] / max(1, g[1].sum()) for g in grams], pa.list_(pa.float64()))], ["lang", "grams", "shares"])

    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.where(F.col("text").rlike(r"\p{L}")).select("doc_id", "lang") \
        .withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= per_language).select("doc_id")
    rows = labelled.join(F.broadcast(chosen), "doc_id", "left_semi").select("lang", "text") \
        .mapInArrow(extract, "lang string, grams array<long>, shares array<double>").toArrow()
    sample = [(lang, np.array(g), np.array(s)) for lang, g, s in zip(*(rows[c].to_pylist() for c in rows.column_names))]
    return sorted(sample, key=lambda row: (len(row[1]), row[1].tolist()[:8], row[0]))


def follow_the_leader(sample: list[tuple[int, np.ndarray, np.ndarray]], classes: int, rate: float = 0.5,
                      l1: float = 0.02, l2: float = 0.02, epochs: int = EPOCHS) -> np.ndarray:
    """Weights (classes x FEATURES) by per-coordinate FTRL-proximal steps on the softmax loss."""
    z, n = np.zeros((classes, FEATURES)), np.zeros((classes, FEATURES))

    def weights(at) -> np.ndarray:
        return np.where(np.abs(z[:, at]) <= l1, 0.0,
                        -(z[:, at] - np.sign(z[:, at]) * l1) / ((1 + np.sqrt(n[:, at])) / rate + l2))

    rng = np.random.default_rng(7)
    for _ in range(epochs):
        for i in rng.permutation(len(sample)):
            label, grams, values = sample[i]
            w = weights(grams)
            error = softmax(w @ values)
            error[label] -= 1
            step = error[:, None] * values
            more = n[:, grams] + step ** 2
            z[:, grams] += step - (np.sqrt(more) - np.sqrt(n[:, grams])) / rate * w
            n[:, grams] = more
    return weights(slice(None))


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature of the least cross-entropy, from a fine grid.  Targets are smoothed as if one
    more text had been wrong, so that a small faultless sample does not give certainty."""
    if not len(labels) or scores.shape[1] < 2:
        return 1.0
    targets = np.full(scores.shape, 1 / (len(labels) + 2) / (scores.shape[1] - 1))
    targets[np.arange(len(labels)), labels] = (len(labels) + 1) / (len(labels) + 2)
    grid = np.geomspace(0.05, 20, 120)
    loss = [-(targets * np.log(softmax(scores / t) + 1e-12)).sum(1).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Model:
    """A model from ``doc_id``, ``text`` and ``lang``.  Frequencies come from all rows, weights from
    at most ``per_language`` texts of each language, a fifth of which only calibrates."""
    labelled = labelled.where(F.col("lang").isNotNull())
    sample = labelled_sample(labelled, per_language)
    languages = sorted({row[0] for row in sample})
    if not languages:
        return Model([], np.zeros((0, FEATURES), np.float32))
    frequency = document_frequency(labelled)
    rarity = 1 + np.log((frequency[-1] + 1) / (frequency[:-1] + 1))
    rows = [(languages.index(lang), grams, SCALE * shares * rarity[grams]) for lang, grams, shares in sample]
    weights = follow_the_leader([r for i, r in enumerate(rows) if i % 5], len(languages))
    held = rows[::5]
    scores = np.array([weights[:, grams] @ values for _, grams, values in held])
    known = (weights != 0).any(0)
    return Model(languages, (weights * rarity).astype(np.float32), fit_temperature(scores, np.array([r[0] for r in held])),
                 min(float(shares[known[grams]].sum()) for _, grams, shares in sample[::5]))


def predicted(model: Model, text: Column) -> Column:
    """``lang`` and ``score`` of a text column."""

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    return predict(text)


def accepted(model: Model, text: Column) -> Column:
    """Whether each text may be in a language that ``model`` has learned."""

    @F.pandas_udf("boolean")
    def accept(texts: pd.Series) -> pd.Series:
        return pd.Series([model.accepts(t) for t in texts], dtype=bool)

    return accept(text)


def training_fold(doc_id: Column) -> Column:
    """Three quarters of the documents by a checksum of their id; the rest only tests."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 != 2


def train_on_fold(docs: DataFrame) -> Model:
    return train(docs.select("doc_id", "text", "lang").where(training_fold(F.col("doc_id"))))
