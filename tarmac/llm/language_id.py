"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a window of bytes in both directions and gives every byte a
probability for each language; a document's probabilities are those of all its
bytes, pooled.  Texts are read whole, cut into windows one after the other.
Training is plain numpy: backpropagation through time on windows of a bounded
sample, with a label at every byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from tarmac.llm.samples import labelled_sample
from tarmac.llm.words import text_slices

WINDOW = 48
HIDDEN = 8
SAMPLE_TEXTS = 1_500  # texts per language to learn from
SAMPLE_WINDOWS = 6  # windows of each
STEPS = 250
BATCH = 512
LEARNING_RATE = 0.02
_AT_ONCE = 1024  # windows read together, fewer when there are more than _FEW languages
_FEW = 256
_PAD = 0  # fills a text's last window; counts for nothing

UNDETERMINED = "und"


def windows_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of non-empty texts as rows of ``WINDOW`` bytes, and the text that each row belongs to."""
    rows = np.array([-(-len(t) // WINDOW) for t in texts])
    padded = b"".join(t.ljust(int(n) * WINDOW, b"\0") for t, n in zip(texts, rows))
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW), np.repeat(np.arange(len(texts)), rows)


def has_letter(text: str | None) -> bool:
    """Whether a text holds a letter of any script."""
    return any(c.isalpha() for c in text or "")


class ByteNetwork:
    """Two gated recurrent layers, one per direction, under a shared output layer.

    ``inputs`` holds, per direction, what each byte value adds to the three
    gates; ``loops`` what the state adds.  Gates are in the order update,
    reset, candidate.  Arrays keep windows in their last axis, so that every
    step works on whole rows.
    """

    def __init__(self, languages: list[str], seed: int = 5) -> None:
        rng = np.random.default_rng(seed)
        self.languages = languages
        shape = {"inputs": (2, 3 * HIDDEN, 256), "loops": (2, 3 * HIDDEN, HIDDEN),
                 "outputs": (len(languages), 2 * HIDDEN), "bias": (len(languages), 1)}
        self.weights = {k: rng.normal(0, 0.3 if k != "bias" else 0, s).astype(np.float32) for k, s in shape.items()}

    def _read(self, letters: np.ndarray, way: int, states: np.ndarray, trace: list | None = None) -> None:
        """Fill ``states`` (hidden, time, window) with the state after each byte in one direction."""
        # tanh(x / 2) gives the logistic function, so one call serves both gates.
        scale = np.float32([[0.5]] * 2 * HIDDEN + [[1]] * HIDDEN)
        inputs, loops = self.weights["inputs"][way] * scale, self.weights["loops"][way] * scale
        state = np.zeros((HIDDEN, len(letters)), np.float32)
        for t in range(WINDOW) if way == 0 else range(WINDOW - 1, -1, -1):
            fed, looped = inputs.take(letters[:, t], axis=1), loops @ state
            gates, candidate = fed[:2 * HIDDEN], fed[2 * HIDDEN:]
            gates += looped[:2 * HIDDEN]
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            update, reset = gates[:HIDDEN], gates[HIDDEN:]
            candidate += reset * looped[2 * HIDDEN:]
            np.tanh(candidate, out=candidate)
            if trace is not None:
                trace.append((t, state, update, reset, candidate, looped[2 * HIDDEN:]))
            state = state - candidate
            state *= update
            state += candidate
            states[:, t] = state

    def _states(self, letters: np.ndarray, traces: tuple[list | None, list | None] = (None, None)) -> np.ndarray:
        """Both directions' states, as (both hidden, time x window)."""
        states = np.empty((2 * HIDDEN, WINDOW, len(letters)), np.float32)
        self._read(letters, 0, states[:HIDDEN], traces[0])
        self._read(letters, 1, states[HIDDEN:], traces[1])
        return states.reshape(2 * HIDDEN, -1)

    def _chances(self, states: np.ndarray) -> np.ndarray:
        chance = self.weights["outputs"] @ states + self.weights["bias"]
        chance -= chance.max(axis=0)
        np.exp(chance, out=chance)
        chance /= chance.sum(axis=0)
        return chance

    def label_bytes(self, letters: np.ndarray) -> np.ndarray:
        """Probability of each language at every byte, as (language, time, window)."""
        return self._chances(self._states(letters)).reshape(-1, WINDOW, len(letters))

    def gradients(self, letters: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss over all bytes, and its gradients by backpropagation through time."""
        traces: tuple[list, list] = ([], [])
        states = self._states(letters, traces)
        chance = self._chances(states)
        real = (letters.T != _PAD).ravel()
        target, column = np.tile(labels, WINDOW), np.arange(len(real))
        loss = -np.log(chance[target, column] + 1e-9)[real].mean()
        chance[target, column] -= 1
        chance *= (real / max(1, real.sum())).astype(np.float32)
        found = {k: np.zeros_like(v) for k, v in self.weights.items()}
        found["outputs"], found["bias"] = chance @ states.T, chance.sum(axis=1, keepdims=True)
        pushed = (self.weights["outputs"].T @ chance).reshape(2 * HIDDEN, WINDOW, len(letters))
        for way in (0, 1):
            loops = self.weights["loops"][way]
            flow = np.zeros((HIDDEN, len(letters)), np.float32)
            for t, before, update, reset, candidate, looped in reversed(traces[way]):
                flow = flow + pushed[way * HIDDEN:(way + 1) * HIDDEN, t]
                to_candidate = flow * (1 - update) * (1 - candidate**2)
                to_update = flow * (before - candidate) * update * (1 - update)
                to_reset = to_candidate * looped * reset * (1 - reset)
                fed = np.concatenate([to_update, to_reset, to_candidate])
                back = np.concatenate([to_update, to_reset, to_candidate * reset])
                np.add.at(found["inputs"][way].T, letters[:, t], fed.T)
                found["loops"][way] += back @ before.T
                flow = flow * update + loops.T @ back
        return float(loss), found

    def train(self, letters: np.ndarray, labels: np.ndarray, steps: int = STEPS, seed: int = 6) -> ByteNetwork:
        """Fit the weights with Adam on windows and the language of each."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        spread = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for turn in range(1, steps + 1):
            rows = rng.integers(0, len(letters), BATCH)
            _, found = self.gradients(letters[rows], labels[rows])
            rate = LEARNING_RATE * min(1.0, 2 * (1 - (turn - 1) / steps))
            for k, g in found.items():
                mean[k] += 0.1 * (g - mean[k])
                spread[k] += 0.01 * (g * g - spread[k])
                step = mean[k] / (1 - 0.9**turn) / (np.sqrt(spread[k] / (1 - 0.99**turn)) + 1e-8)
                self.weights[k] -= np.float32(rate) * step
        return self

    def predict(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Best language of each non-empty text and its mean probability over all bytes."""
        letters, owner = windows_of(texts)
        pooled, chosen = (np.zeros((len(texts), len(self.languages))) for _ in range(2))
        at_once = max(1, _AT_ONCE * _FEW // max(_FEW, len(self.languages)))
        for a in range(0, len(letters), at_once):
            part, rows = letters[a:a + at_once], owner[a:a + at_once]
            chance = self.label_bytes(part)
            chance *= part.T != _PAD
            np.add.at(pooled, rows, chance.sum(axis=1).T)
            chance += np.float32(1e-4)
            np.add.at(chosen, rows, np.log(chance, out=chance).sum(axis=1).T)
        best = chosen.argmax(axis=1)
        return best, pooled[np.arange(len(texts)), best] / np.maximum(pooled.sum(axis=1), 1e-9)


def train_network(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> ByteNetwork | None:
    """Fit a network on ``sample_texts`` texts per value of ``lang``; none when nothing is labelled."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                for lang, text in zip(rows.column("lang").to_pylist(), rows.column("text").to_pylist()):
                    data = text.encode("utf-8", "surrogatepass")
                    if data:
                        letters = windows_of([data])[0]
                        picked = letters[np.linspace(0, len(letters) - 1, min(SAMPLE_WINDOWS, len(letters))).astype(int)]
                        yield pa.RecordBatch.from_pydict({"lang": [lang], "letters": pa.array([picked.tobytes()], pa.binary())})

    sample = labelled_sample(labelled.select("doc_id", "text", "lang").where("text IS NOT NULL"), "lang", sample_texts)
    rows = sorted((r.lang, r.letters) for r in sample.drop("weight").mapInArrow(cut, "lang string, letters binary").collect())
    if not rows:
        return None
    languages = sorted({lang for lang, _ in rows})
    letters = np.frombuffer(b"".join(x for _, x in rows), np.uint8).reshape(-1, WINDOW)
    number = {lang: k for k, lang in enumerate(languages)}
    labels = np.repeat([number[lang] for lang, _ in rows], [len(x) // WINDOW for _, x in rows])
    return ByteNetwork(languages).train(letters, labels)


def _with_predictions(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``docs`` with ``_lang_pred``, ``_lang_score`` and ``_has_letter``; every text is read once and stays in its task."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                texts = rows.column("text").to_pylist()
                letters = [has_letter(t) for t in texts]
                names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
                at = [i for i, found in enumerate(letters) if shared.value and found]
                if at:
                    best, score = shared.value.predict([texts[i].encode("utf-8", "surrogatepass") for i in at])
                    scores[at] = score
                    for i, b in zip(at, best):
                        names[i] = shared.value.languages[b]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(names, pa.string()), pa.array(scores), pa.array(letters, pa.bool_())],
                                                 [*rows.schema.names, "_lang_pred", "_lang_score", "_has_letter"])

    schema = StructType([*docs.schema.fields, StructField("_lang_pred", StringType()), StructField("_lang_score", DoubleType()),
                         StructField("_has_letter", BooleanType())])
    return docs.mapInArrow(predict, schema)


def identify_languages(docs: DataFrame, learn: Column, sample_texts: int = SAMPLE_TEXTS) -> DataFrame:
    """Predict the language of every text, learning from ``lang`` of the rows where ``learn`` holds.

    Reads ``doc_id``, ``text`` and, to learn only, ``lang``.  Returns
    ``doc_id``, ``lang_pred`` and ``score`` (0 to 1), one row per row of
    ``docs``.  Texts that are missing or have no letter, and all texts when no
    row is labelled, get ``und`` with score 0.  Missing and repeated
    identifiers make no difference.  An empty table gives an empty result.
    """
    network = train_network(docs.where(F.coalesce(learn, F.lit(True))), sample_texts)
    found = _with_predictions(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), network)
    return found.select("doc_id", F.col("_lang_pred").alias("lang_pred"), F.col("_lang_score").alias("score"))


def keep_languages(docs: DataFrame, languages: list[str] | None = None, sample_texts: int = SAMPLE_TEXTS) -> DataFrame:
    """``docs`` without the texts that are in no language, each with a language.

    Missing texts and texts without letters go.  A missing ``lang`` becomes the
    predicted one; it stays missing when no row is labelled.  With
    ``languages``, only texts predicted to be in one of them stay.  Learns from
    every labelled row.  All other columns stay as they are.
    """
    found = _with_predictions(docs, train_network(docs, sample_texts)).where("_has_letter")
    if languages is not None:
        found = found.where(F.col("_lang_pred").isin(languages))
    return found.withColumn("lang", F.coalesce("lang", F.nullif("_lang_pred", F.lit(UNDETERMINED)))).select(docs.columns)
