"""Toxicity severity by cumulative-link ordinal regression on sparse word features.

A text has one severity on a continuous scale: the sum of the weights of the
words and word beginnings that it holds.  Ordered thresholds cut that scale
into grades, so all grades share the weights.  The result is the expected
grade.

Labels that only say whether a text is toxic are first spread over the grades:
a toxic text gets a higher grade the more words it holds that are typical of
toxic texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.samples import sampled_texts
from tarmac.llm.words import text_slices, words_of

SAMPLE_TEXTS = 4_000  # texts per label to learn from
BEGINNINGS = (4, 5, 6)  # bytes of a word that also count as features
EVIDENCE = 40.0  # G statistic a feature needs to enter the model
GRADE_FEATURES = (1, 5, 13)  # typical features (about four a word) from which a toxic text has grade 1, 2, 3
STEPS = 1_500
LEARNING_RATE = 0.05
DECAY = 1e-6
_MOST_CACHED = 300_000

_SEVERITY_SCHEMA = "doc_id long, severity double, grade int, toxic boolean"


def word_features(word: bytes) -> list[int]:
    """Hashes of a word and of its beginnings."""
    return [xxhash.xxh64_intdigest(word)] + [
        xxhash.xxh64_intdigest(word[:n], seed=n) for n in BEGINNINGS if len(word) > n]


def features_of(text: str | None) -> np.ndarray:
    """Sorted distinct feature hashes of a text."""
    return np.unique(np.array([f for w in set(words_of(text)) for f in word_features(w)], np.uint64))


def typical_features(rows: list[np.ndarray], toxic: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features whose presence depends on the label, and whether each is the more frequent in toxic texts."""
    owner = np.repeat(np.arange(len(rows)), list(map(len, rows)))
    names, place = np.unique(np.concatenate(rows), return_inverse=True)
    n = np.array([(~toxic).sum(), toxic.sum()], float)
    seen = np.stack([np.bincount(place, toxic[owner] == t, len(names)) for t in (False, True)])
    share = seen.sum(axis=0) / n.sum()
    g = np.zeros(len(names))
    for t in (0, 1):
        for got, expected in ((seen[t], n[t] * share), (n[t] - seen[t], n[t] * (1 - share))):
            g += 2 * np.where(got > 0, got * np.log(np.maximum(got, 1e-9) / np.maximum(expected, 1e-9)), 0)
    strong = g >= EVIDENCE
    return names[strong], (seen[1] / n[1] > seen[0] / n[0])[strong]


@dataclass
class OrdinalModel:
    """Feature weights shared by all grades, and the ordered thresholds between grades."""

    names: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def train(cls, rows: list[np.ndarray], toxic: np.ndarray, importance: np.ndarray) -> OrdinalModel:
        """Fit to feature rows by gradient descent on the likelihood of their grades."""
        names, typical = typical_features(rows, toxic, importance)
        held = [np.flatnonzero(np.isin(names, r, assume_unique=True)) for r in rows]
        grade = np.array([np.searchsorted(GRADE_FEATURES, max(1, typical[h].sum()), "right") if t else 0
                          for h, t in zip(held, toxic)])
        owner, place = np.repeat(np.arange(len(rows)), list(map(len, held))), np.concatenate(held)
        n_cuts = len(GRADE_FEATURES)
        share = importance / importance.sum()
        weights, cuts = np.zeros(len(names)), np.arange(1, n_cuts + 1, dtype=float)
        mean, power = [np.zeros(len(names)), np.zeros(n_cuts)], [np.zeros(len(names)), np.zeros(n_cuts)]
        for turn in range(1, STEPS + 1):
            severity = np.bincount(owner, weights[place], len(rows))
            # P(grade > k); the likelihood of a grade is the difference of two neighbours.
            reach = 1 / (1 + np.exp(np.clip(cuts - severity[:, None], -30, 30)))
            edges = np.concatenate([np.ones((len(rows), 1)), reach, np.zeros((len(rows), 1))], axis=1)
            likely = np.maximum((edges[:, :-1] - edges[:, 1:])[np.arange(len(rows)), grade], 1e-9)
            slope = reach * (1 - reach) / likely[:, None]
            touches = np.where(np.arange(n_cuts) == grade[:, None] - 1, 1.0, 0) - np.where(np.arange(n_cuts) == grade[:, None], 1.0, 0)
            flow = -share[:, None] * slope * touches
            steps = [np.bincount(place, flow.sum(axis=1)[owner], len(names)) + DECAY * weights, -flow.sum(axis=0)]
            for k, g in enumerate(steps):
                mean[k] += 0.1 * (g - mean[k])
                power[k] += 0.01 * (g * g - power[k])
                steps[k] = LEARNING_RATE * (1 - turn / STEPS) * (mean[k] / (1 - 0.9**turn)) / (
                    np.sqrt(power[k] / (1 - 0.99**turn)) + 1e-8)
            weights -= steps[0]
            cuts = np.sort(cuts - steps[1])
        return cls(names, weights, cuts)

    def reach(self, severity: np.ndarray) -> np.ndarray:
        """Probability of lying above each threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - severity[:, None], -30, 30)))


class WordWeights(dict):
    """Positions in the model of each word's features, worked out when a word is first met."""

    def __init__(self, model: OrdinalModel) -> None:
        super().__init__()
        self._at = {int(name): i for i, name in enumerate(model.names)}
        self._weights = model.weights

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        found = self[word] = tuple(self._at[f] for f in word_features(word) if f in self._at)
        return found

    def severity(self, text: str | None) -> float:
        """Sum of the weights of all features that the text holds."""
        if len(self) > _MOST_CACHED:
            self.clear()
        held = {i for found in map(self.__getitem__, set(words_of(text))) if found for i in found}
        return float(self._weights[sorted(held)].sum())


def train_model(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> OrdinalModel | None:
    """Fit to a sample of ``sample_texts`` texts per value of ``labels.toxic``; none unless both values occur."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id").cast(pa.int64()), rows.column("label").cast(pa.int64()), rows.column("weight"),
                    pa.array([features_of(t).tobytes() for t in rows.column("text").to_pylist()], pa.binary())],
                    ["doc_id", "label", "weight", "features"])

    rows = sampled_texts(docs, labels, "toxic", sample_texts).mapInArrow(
        extract, "doc_id long, label long, weight double, features binary").toPandas().sort_values(["doc_id", "features"])
    toxic = (rows["label"] > 0).to_numpy()
    if not toxic.any() or toxic.all():
        return None
    model = OrdinalModel.train([np.frombuffer(f, np.uint64) for f in rows["features"]], toxic, rows["weight"].to_numpy())
    return model if len(model.names) else None


def score_toxicity(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> DataFrame:
    """Grade the toxicity of every text of ``docs``, learning from ``toxic`` in ``labels``.

    Reads ``doc_id`` and ``text`` of ``docs``.  Returns ``doc_id``,
    ``severity`` (expected grade, 0 to 3), ``grade`` (the highest grade that
    is more likely reached than not) and ``toxic`` (grade 1 or more), one row
    per row of ``docs``.  Missing texts are scored as empty ones.  When the
    labels do not hold both kinds of text, or no word tells them apart, every
    severity is 0.  An empty table gives an empty result.
    """
    state = docs.sparkSession.sparkContext.broadcast(train_model(docs, labels, sample_texts))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = state.value
        weights = WordWeights(model) if model else None
        for batch in batches:
            for rows in text_slices(batch):
                reach = np.zeros((rows.num_rows, len(GRADE_FEATURES)))
                if model:
                    reach = model.reach(np.array([weights.severity(t) for t in rows.column("text").to_pylist()]))
                grade = (reach >= 0.5).sum(axis=1)
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id").cast(pa.int64()), pa.array(reach.sum(axis=1)), pa.array(grade, pa.int32()),
                    pa.array(grade > 0)], ["doc_id", "severity", "grade", "toxic"])

    return docs.select("doc_id", "text").mapInArrow(score, _SEVERITY_SCHEMA)
