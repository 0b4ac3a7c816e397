"""Document quality by the votes of the most similar labelled documents.

A text is described by the pattern of its characters and by repeated words, and projected on the main
directions of a sample (latent-semantic analysis). Its cosine with every labelled vector is computed
exactly, in blocks; the nearest vote for their labels, weighted by similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm.rows import documents, labels, map_batches, utf8
from mailsift.llm.shingles import Shingler

LABELLED = 4000  # most labelled documents that vote
DIRECTIONS = 48
NEIGHBOURS = 25
SHARPNESS = 8  # a neighbour's weight is its cosine to this power

# Characters by kind; all others count as letters.
KINDS = ["", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\r\n", ".", ",", "!?", "|", "#*", "$%&", "<>", "()[]{}", "-_/\\", "\"'`:;=", "@+~^"]
_KIND_OF = np.zeros(256, np.uint16)
for _i, _characters in enumerate(KINDS):
    _KIND_OF[list(_characters.encode())] = _i
N_PATTERNS = len(KINDS) ** 3
WORD_BITS = 12  # words share this many bits' worth of terms
N_TERMS = N_PATTERNS + 3 + (1 << WORD_BITS)


class Terms:
    """Weights of a text's terms: three kinds of characters in a row, words that come again, and the words themselves."""

    def __init__(self) -> None:
        self.words = Shingler()

    def of(self, text: bytes) -> np.ndarray:
        kind = _KIND_OF[np.frombuffer(text, np.uint8)]
        out = np.zeros(N_TERMS, np.float32)
        if len(kind) > 2:
            n = len(KINDS)
            out[:N_PATTERNS] = np.bincount((kind[:-2] * n + kind[1:-1]) * n + kind[2:], minlength=N_PATTERNS)
        words = self.words.words(text)
        for gap in (1, 2, 3):
            out[N_PATTERNS + gap - 1] = 8 * np.count_nonzero(words[gap:] == words[:-gap])
        out[N_PATTERNS + 3 :] = np.bincount((words >> np.uint64(64 - WORD_BITS)).astype(np.int64), minlength=1 << WORD_BITS)
        return np.sqrt(out / max(1.0, out.sum()))


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class Voters:
    """What every task gets: term weights, directions, and the vectors and labels of the labelled texts."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    label: np.ndarray

    def project(self, terms: np.ndarray) -> np.ndarray:
        return unit((terms * self.weights) @ self.directions).astype(np.float32)

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """Weighted share of neighbours with label 1, for each row of ``terms``."""
        cosine = self.project(terms) @ self.vectors.T
        k = min(NEIGHBOURS, cosine.shape[1])
        near = np.argpartition(-cosine, k - 1, 1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosine, near, 1), 1e-3) ** SHARPNESS
        return (weight * self.label[near]).sum(1) / weight.sum(1)


class _TermLists:
    def start(self) -> None:
        self.terms = Terms()

    def __call__(self, batch: pa.RecordBatch) -> dict:
        found = [self.terms.of(t) for t in utf8(batch["text"])]
        places = [np.flatnonzero(f).astype(np.int32) for f in found]
        return {"doc_id": batch["doc_id"], "label": batch["label"], "places": places, "weights": [f[p] for f, p in zip(found, places)]}


def fit(labelled: DataFrame, most: int = LABELLED, directions: int = DIRECTIONS) -> Voters | None:
    """Learn from ``labelled`` (``doc_id``, ``text``, ``label`` 0 or 1); None if there is no such row.

    It uses a bounded sample: about ``most`` rows, drawn by a hash of their ids.
    """
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(1, labelled.count()))) < most)
    found = map_batches(drawn.select("doc_id", "text", "label"), _TermLists(), "doc_id long, label int, places array<int>, weights array<float>")
    rows = sorted(found.collect())
    if not rows:
        return None
    terms = np.zeros((len(rows), N_TERMS), np.float32)
    for row, r in zip(terms, rows):
        row[r["places"]] = r["weights"]
    rarity = np.log(1 + len(rows) / (1 + np.count_nonzero(terms, 0))).astype(np.float32)
    # Main directions by subspace iteration.
    basis = np.random.default_rng(0).normal(size=(N_TERMS, min(directions, N_TERMS))).astype(np.float32)
    for _ in range(6):
        basis = np.linalg.qr((terms * rarity).T @ ((terms * rarity) @ basis))[0]
    voters = Voters(rarity, basis, np.empty(0), np.array([r["label"] for r in rows], np.float32))
    voters.vectors = voters.project(terms)
    return voters


class _Vote:
    def __init__(self, voters: Voters | None):
        self.voters = voters

    def start(self) -> None:
        self.terms = Terms()

    def __call__(self, batch: pa.RecordBatch) -> dict:
        texts, score = utf8(batch["text"]), np.full(batch.num_rows, 0.5)
        for first in range(0, len(texts) if self.voters else 0, 256):
            score[first : first + 256] = self.voters.scores(np.stack([self.terms.of(t) for t in texts[first : first + 256]]))
        return {"doc_id": batch["doc_id"], "score": np.clip(score, 0, 1)}


def vote(docs: DataFrame, voters: Voters | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row of ``docs`` (``doc_id``, ``text``).

    A null text counts as empty; an empty text has no terms, so it gets the share of arbitrary
    neighbours. Without any labelled text all scores are 0.5.
    """
    return map_batches(docs.select("doc_id", "text"), _Vote(voters), "doc_id long, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones; the rest is held out."""
    docs = documents(spark, tables_dir)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    usable = labels(spark, tables_dir).where("quality is not null").where(~held_out)
    n = max(1, usable.count())
    chosen = usable.where(F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(n)) < LABELLED)
    # The hash draws about LABELLED rows, however many there are, so the chosen labels are small.
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", F.col("quality").alias("label"))), "doc_id")
    scored = vote(docs, fit(labelled))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
