"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text in windows, forwards and backwards, and gives every byte position a
probability for each language. A document's probabilities are the means over its positions. It is
trained here, by backpropagation through time in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm.rows import documents, map_batches, utf8

WINDOW = 64  # bytes the network reads in one go
UNITS = 8  # hidden units of each direction
TRAINING_TEXTS = 1500  # most labelled texts of each language it learns from
PASSAGES = 8  # places all over a text from which training draws windows
STEPS = 200
UNKNOWN = "und"


@dataclass
class Weights:
    """Of both directions (``_f``, ``_b``): each byte's share of the gate and the candidate, and the hidden state's."""

    inputs_f: np.ndarray
    state_f: np.ndarray
    inputs_b: np.ndarray
    state_b: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    @classmethod
    def drawn(cls, n_classes: int, rng: np.random.Generator, h: int = UNITS) -> Weights:
        def normal(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        directions = [a for _ in range(2) for a in (normal(2 * h, 256, scale=0.3), normal(2 * h, h, scale=h**-0.5))]
        return cls(*directions, normal(n_classes, 2 * h, scale=(2 * h) ** -0.5), np.zeros(n_classes, np.float32))

    def arrays(self) -> list[np.ndarray]:
        return [getattr(self, f.name) for f in fields(self)]


def softmax(x: np.ndarray) -> np.ndarray:
    """Over the second axis of ``x``, in place. Hidden states are at most 1, so no entry can overflow."""
    np.exp(x, out=x)
    x /= x.sum(1, keepdims=True)
    return x


def read(data: np.ndarray, inputs: np.ndarray, state: np.ndarray, trace: list | None = None) -> np.ndarray:
    """Hidden states (position, unit, text) before and after each position of ``data`` (position, text).

    A gate says how much of each unit's state is kept; the rest comes from a candidate.
    """
    h = state.shape[1]
    out = np.zeros((len(data) + 1, h, data.shape[1]), np.float32)
    both, kept = (np.empty((2 * h, data.shape[1]), np.float32) for _ in range(2))
    gate, candidate = both[:h], both[h:]
    for t, column in enumerate(data):
        np.take(inputs, column, 1, out=both, mode="clip")
        np.matmul(state, out[t], out=kept)
        both += kept
        np.tanh(both, out=both)
        gate += 1
        gate *= 0.5
        np.subtract(out[t], candidate, out=out[t + 1])
        out[t + 1] *= gate
        out[t + 1] += candidate
        if trace is not None:
            trace.append((gate.copy(), candidate.copy()))
    return out


def backpropagate(data: np.ndarray, state: np.ndarray, hidden: np.ndarray, trace: list, error: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the byte inputs and the state weights from the ``error`` at each hidden state."""
    d_state, later = np.zeros_like(state), np.zeros_like(hidden[0])
    d_both = np.empty((len(state), *data.shape), np.float32)
    for t in reversed(range(len(data))):
        gate, candidate = trace[t]
        d = later + error[t]
        now = np.concatenate([d * (hidden[t] - candidate) * 2 * gate * (1 - gate), d * (1 - gate) * (1 - candidate**2)])
        d_both[:, t] = now
        d_state += now @ hidden[t].T
        later = d * gate + state.T @ now
    return np.stack([np.bincount(data.ravel(), row.ravel(), 256) for row in d_both]).astype(np.float32), d_state


def hidden_states(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    """Both directions' states after each position, in the order of the text."""
    return np.concatenate([forward[1:], backward[:0:-1]], 1)


def position_probabilities(data: np.ndarray, w: Weights) -> np.ndarray:
    """Probability (position, language, text) of each language at each position of ``data`` (position, text)."""
    states = hidden_states(read(data, w.inputs_f, w.state_f), read(data[::-1], w.inputs_b, w.state_b))
    return softmax(w.out @ states + w.bias[:, None])


def gradients(data: np.ndarray, label: np.ndarray, w: Weights) -> list[np.ndarray]:
    """Gradients of the mean loss over all positions, in the order of the weights."""
    h, traces = w.state_f.shape[1], ([], [])
    forward = read(data, w.inputs_f, w.state_f, traces[0])
    backward = read(data[::-1], w.inputs_b, w.state_b, traces[1])
    states = hidden_states(forward, backward)
    error = softmax(w.out @ states + w.bias[:, None])
    error[:, label, np.arange(len(label))] -= 1
    error *= (data > 0)[:, None] / np.float32(data.size)
    d_states = w.out.T @ error
    d_forward = backpropagate(data, w.state_f, forward, traces[0], d_states[:, :h])
    d_backward = backpropagate(data[::-1], w.state_b, backward, traces[1], d_states[::-1, h:])
    return [*d_forward, *d_backward, np.einsum("tcb,thb->ch", error, states, optimize=True), error.sum((0, 2))]


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in rows of ``WINDOW`` bytes, the last row of each filled up with zeros, and each text's rows."""
    rows = np.array([-(-len(t) // WINDOW) for t in texts], np.int64)
    data = b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, rows.tolist()))
    return np.frombuffer(data, np.uint8).reshape(-1, WINDOW), rows


def train(texts: list[bytes], label: list[int], n_classes: int, steps: int = STEPS, seed: int = 0) -> Weights:
    """Fit by Adam on random windows, languages drawn equally often."""
    rng = np.random.default_rng(seed)
    data, rows = windows(texts)
    label = np.repeat(np.array(label), rows)
    chance = 1 / np.bincount(label, minlength=n_classes)[label]
    w = Weights.drawn(n_classes, rng)
    mean, square = ([np.zeros_like(a) for a in w.arrays()] for _ in range(2))
    for step in range(1, steps + 1):
        pick = rng.choice(len(data), 192, p=chance / chance.sum())
        batch = data[pick].T.copy()
        batch[rng.integers(8, WINDOW + 1, 192)[None, :] <= np.arange(WINDOW)[:, None]] = 0  # texts of any length
        rate = 0.02 * (1 - step / (steps + 1)) / (1 - 0.9**step) * (1 - 0.99**step) ** 0.5
        for a, g, m, s in zip(w.arrays(), gradients(batch, label[pick], w), mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            a -= rate * m / (np.sqrt(s) + 1e-8)
    return w


@dataclass
class LanguageModel:
    languages: list[str]
    weights: Weights | None

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Mean over all byte positions of each language's probability; zeros for an empty text."""
        data, rows = windows(texts)
        sums = np.zeros((len(data), len(self.languages)), np.float32)
        for first in range(0, len(data), 1024):
            part = np.ascontiguousarray(data[first : first + 1024].T)
            by_position = position_probabilities(part, self.weights)
            sums[first : first + 1024] = (by_position * (part > 0)[:, None]).sum(0).T
        ends = np.concatenate([[0], np.cumsum(rows)])
        totals = np.concatenate([np.zeros((1, sums.shape[1])), np.cumsum(sums, 0, dtype=np.float64)])
        return (totals[ends[1:]] - totals[ends[:-1]]) / np.maximum(1, [len(t) - t.count(0) for t in texts])[:, None]


def fit(labelled: DataFrame, per_language: int = TRAINING_TEXTS) -> LanguageModel:
    """Learn from ``labelled`` (``doc_id``, ``text``, ``lang``); rows without a language or text are left out.

    It learns from a bounded sample: about ``per_language`` texts of each language, drawn by a hash
    of their ids. Each whole text is cut into equal parts, and a window is drawn from every part.
    """
    rows = labelled.where("lang is not null and length(text) > 0")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], None)
    n = F.create_map(*(F.lit(x) for pair in counts.items() for x in pair))[F.col("lang")]
    draw = F.xxhash64("doc_id", F.lit("language"))
    size = F.length("text")
    places = F.transform(F.sequence(F.lit(0), F.lit(PASSAGES - 1)), lambda part: ((part * size + F.pmod(draw, size)) / PASSAGES).cast("int"))
    parts = rows.where(F.pmod(draw, n) < per_language).select("doc_id", "lang", "text", F.explode(places).alias("place"))
    taken = sorted(parts.select("doc_id", "place", "lang", F.substring("text", F.col("place") + 1, F.lit(WINDOW)).alias("text")).collect())
    return LanguageModel(languages, train([r["text"].encode() for r in taken], [languages.index(r["lang"]) for r in taken], len(languages)))


class _Predict:
    def __init__(self, model: LanguageModel):
        self.model = model

    def __call__(self, batch: pa.RecordBatch) -> dict:
        known = batch["has_letter"].to_numpy(zero_copy_only=False) & (self.model.weights is not None)
        texts = [t if k else b"" for t, k in zip(utf8(batch["text"]), known)]
        best, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
        if known.any():
            p = self.model.probabilities(texts)
            best = [self.model.languages[i] if k else UNKNOWN for i, k in zip(p.argmax(1), known)]
            score = np.clip(p.max(1), 0, 1)
        return {"doc_id": batch["doc_id"], "lang_pred": best, "score": score}


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (its probability) of every row of ``docs`` (``doc_id``, ``text``).

    A text that is null or has no letter is ``und`` with score 0, and so is every text if the model
    has learned no language. Whole texts are read; repeated rows give repeated results.
    """
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select("doc_id", "text", has_letter.alias("has_letter"))
    return map_batches(rows, _Predict(model), "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; the rest is held out."""
    docs = documents(spark, tables_dir)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    found = identify_languages(docs, fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
