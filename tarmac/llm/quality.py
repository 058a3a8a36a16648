"""Text quality by positive-unlabelled learning.

Trusted good texts are positives; web text without a label is a mixture of
good and bad.  With the share of good texts in that mixture (the class prior),
the risk on bad texts follows from the two samples without any bad example:
risk on the mixture minus the good texts' part of it.  That estimate may fall
below zero when a network fits its sample too well; the non-negative form then
turns back.  The network reads the texture of a text (which kinds of
characters follow each other, repetition, lengths), not its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.samples import sampled_texts
from tarmac.llm.words import text_slices

SAMPLE_TEXTS = 8_000  # texts per class, trusted and unlabelled, to learn from
HIDDEN = 24
EPOCHS = 60
BATCH = 1_000
LEARNING_RATE = 0.005
DEFAULT_PRIOR = 0.7  # share of good texts when no label says otherwise

_SCORE_SCHEMA = "doc_id long, score double"


def _byte_kinds() -> np.ndarray:
    """A number for the kind of each byte value."""
    kinds = np.zeros(256, np.uint8)
    groups = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".", b",;:", b"!?",
              b"'\"()-", b"#$%&*+=@^~_", b"|<>[]{}\\/`", bytes(range(128, 256))]
    for number, group in enumerate(groups, 1):
        kinds[list(group)] = number
    return kinds


_KINDS = _byte_kinds()
_N_KINDS = int(_KINDS.max()) + 1
_N_RATIOS = 5


def text_features(text: str | None) -> np.ndarray:
    """Frequencies of neighbouring character kinds, then measures of repetition and length; defined for any text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    kinds = _KINDS[np.frombuffer(data, np.uint8)]
    pairs = np.bincount(kinds[:-1].astype(np.int64) * _N_KINDS + kinds[1:], minlength=_N_KINDS**2)
    words, lines = data.split(), data.split(b"\n")
    n = max(1, len(words))
    ratios = [sum(map(bytes.__eq__, words[1:], words)) / n, len(set(words)) / n, len(set(lines)) / len(lines),
              np.log1p(len(data) / n), np.log1p(len(data))]
    return np.concatenate([np.sqrt(pairs / max(1, len(data))), ratios]).astype(np.float32)


@dataclass
class QualityNetwork:
    """One hidden layer over standardised features; its output is the log odds of a good text."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def _inputs(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.centre) / self.scale, -8, 8)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability that each text is good."""
        first, bias, second, last = self.weights
        return 1 / (1 + np.exp(-(np.tanh(self._inputs(features) @ first + bias) @ second + last)))

    @classmethod
    def train(cls, good: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int = 3) -> QualityNetwork:
        """Minimise the non-negative unbiased risk with logistic loss."""
        rng = np.random.default_rng(seed)
        net = cls(unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3, [
            rng.normal(0, 0.1, (good.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.1, HIDDEN), np.zeros(1)])
        good, unlabelled = net._inputs(good), net._inputs(unlabelled)
        mean, spread = [np.zeros_like(w) for w in net.weights], [np.zeros_like(w) for w in net.weights]
        steps = EPOCHS * -(-len(unlabelled) // BATCH)
        for turn in range(1, steps + 1):
            p, u = good[rng.integers(0, len(good), BATCH)], unlabelled[rng.integers(0, len(unlabelled), BATCH)]
            x = np.concatenate([p, u])
            first, bias, second, last = net.weights
            hidden = np.tanh(x @ first + bias)
            odds = hidden @ second + last
            chance = 1 / (1 + np.exp(-odds))
            # Slopes of the mean losses: a good text called good, and any text called bad.
            as_good = prior * (chance[:BATCH] - 1) / BATCH
            as_bad = np.concatenate([-prior * chance[:BATCH], chance[BATCH:]]) / BATCH
            loss = np.logaddexp(0, odds)
            if loss[BATCH:].mean() - prior * loss[:BATCH].mean() >= 0:
                slope = as_bad
                slope[:BATCH] += as_good
            else:
                slope = -as_bad
            back = np.outer(slope, second) * (1 - hidden**2)
            rate = LEARNING_RATE * (1 - (turn - 1) / steps)
            for k, g in enumerate([x.T @ back, back.sum(axis=0), hidden.T @ slope, slope.sum(keepdims=True)]):
                g = g + 1e-4 * net.weights[k]
                mean[k] += 0.1 * (g - mean[k])
                spread[k] += 0.001 * (g * g - spread[k])
                net.weights[k] = net.weights[k] - rate * (mean[k] / (1 - 0.9**turn)) / (
                    np.sqrt(spread[k] / (1 - 0.999**turn)) + 1e-8)
        return net


def _sampled_features(docs: DataFrame, marks: DataFrame, sample_texts: int) -> dict[int, np.ndarray]:
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id").cast(pa.int64()), rows.column("label").cast(pa.int64()),
                    pa.array([text_features(t).tobytes() for t in rows.column("text").to_pylist()], pa.binary())],
                    ["doc_id", "label", "features"])

    rows = sampled_texts(docs, marks, "good", sample_texts).drop("weight").mapInArrow(
        extract, "doc_id long, label long, features binary").toPandas().sort_values(["doc_id", "features"])
    return {label: np.frombuffer(b"".join(part["features"]), np.float32).reshape(len(part), -1)
            for label, part in rows.groupby("label")}


def score_quality(docs: DataFrame, labels: DataFrame, class_prior: float | None = None,
                  sample_texts: int = SAMPLE_TEXTS) -> DataFrame:
    """Score every text of ``docs``, learning from the documents that ``labels`` calls good.

    Reads ``doc_id`` and ``text`` of ``docs``; ``labels`` has ``doc_id`` and
    ``quality``.  Rows with quality 1 are trusted; documents that ``labels``
    does not name are the unlabelled text.  ``class_prior`` is the share of
    good texts; by default it is estimated as their share among the labels, or
    ``DEFAULT_PRIOR`` when only good ones are labelled.  Returns ``doc_id`` and
    ``score``, the probability of a good text, one row per row of ``docs``.
    Missing texts are scored as empty ones.  With no trusted or no unlabelled
    text, every score is the prior.  An empty table gives an empty result.
    """
    marked, good = labels.agg(F.count("quality"), F.count_if(F.col("quality") == 1)).first()
    prior = class_prior or (good / marked if 0 < good < marked else DEFAULT_PRIOR)
    ids = docs.select("doc_id")
    marks = labels.where("quality = 1").select("doc_id", F.lit(1).alias("good")).unionByName(
        ids.join(labels.select("doc_id"), "doc_id", "left_anti").select("doc_id", F.lit(0).alias("good")))
    sample = _sampled_features(docs, marks, sample_texts)
    network = QualityNetwork.train(sample[1], sample[0], prior) if {0, 1} <= sample.keys() else None
    state = docs.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                scores = np.full(rows.num_rows, prior)
                if state.value:
                    scores = state.value.score(np.stack([text_features(t) for t in rows.column("text").to_pylist()]))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id").cast(pa.int64()), pa.array(scores, pa.float64())],
                                                 ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, _SCORE_SCHEMA)
