"""Spelling variants: words of a corpus that differ by one letter, each led to its most usual form.

Two words within one edit share their first or their last half. So words are laid out by both halves,
and only neighbours in such a group are compared. The comparison is dense: the words of a group fill
tiles, matrices of padded code points. A pair of tiles gives the length of the common prefix and suffix
of every pair of their words at once. Where both together reach the longer length less one, a single
edit leads from one word to the other.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.rows import written
from mailsift.session import broadcast_if_small, ship_package

LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

TILE = 1024  # words in a tile
TILE_LETTERS = 1 << 24  # and their letters, where words are very long
TASK_WORDS = 20_000  # words of the vocabulary for each task
BLOCK = 16_384  # most words of a group that one task compares with each other

NEAR = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form_n", pa.int64()), ("form", pa.string())])


def text_words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of letters in ``docs`` (``doc_id``, ``text``), A-Z as a-z. A null text has none."""
    folded = F.translate("text", UPPER, LOWER)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(folded, F.lit(LETTERS), F.lit(0))).alias("word"))


class Tile:
    """Words as two matrices of code points, flush left and flush right."""

    def __init__(self, words: Sequence[str], counts: Sequence[int]):
        self.words, self.counts = np.array(words, object), np.array(counts, np.int64)
        self.lengths = np.array([len(word) for word in words])
        wide = np.array(words, f"U{max(1, self.lengths.max())}")
        self.left = wide.view(np.uint32).reshape(len(words), -1)
        if self.left.max() < 256:
            self.left = self.left.astype(np.uint8)
        width = self.left.shape[1]
        shift = (np.arange(width) - (width - self.lengths[:, None])) % width
        self.right = np.take_along_axis(self.left, shift, 1)
        # Of several near words the most frequent is the form, and of those the first in order.
        self.rank = np.empty(len(words), np.int64)
        self.rank[sorted(range(len(words)), key=lambda i: (-counts[i], words[i]))] = np.arange(len(words))


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many first columns of each row of ``a`` equal those of each row of ``b``."""
    same = np.ones((len(a), len(b)), bool)
    size = np.zeros((len(a), len(b)), np.min_scalar_type(2 * a.shape[1] + 1))
    for x, y in zip(a.T, b.T):
        same &= x[:, None] == y[None, :]
        if not same.any():
            break
        size += same
    return size


def near_pairs(a: Tile, b: Tile, length: int, first_half: bool) -> np.ndarray:
    """Which words of ``a`` and ``b`` are one edit apart, the longer one having ``length`` letters.

    Every pair shares at least one half. One that shares the first counts only with ``first_half``, so
    that no pair is found twice.
    """
    prefix = _common(a.left, b.left)
    suffix = _common(a.right[:, ::-1], b.right[:, ::-1])
    longest = (a.lengths == length)[:, None] | (b.lengths == length)[None, :]
    return longest & (prefix + suffix >= length - 1) & (prefix < length) & ((prefix >= length // 2) == first_half)


def _found(a: Tile, b: Tile, near: np.ndarray) -> list[tuple]:
    """For each word of ``a`` with a near one in ``b``: how many there are, and the best."""
    rows, columns = np.nonzero(near)
    if not len(rows):
        return []
    best = np.full(len(a.words), len(b.words))
    np.minimum.at(best, rows, b.rank[columns])
    by_rank = np.argsort(b.rank)
    some = np.flatnonzero(best < len(b.words))
    chosen = by_rank[best[some]]
    return list(zip(a.words[some], near.sum(1)[some].tolist(), b.counts[chosen].tolist(), b.words[chosen]))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the words of each group in a partition sorted by group.

    Small groups share a tile, and a large one goes on over several. A task holds the tiles of one group.
    """
    kept: list[tuple[Tile, np.ndarray, np.ndarray]] = []
    place, group, number = None, None, 0
    rows: list[tuple] = []

    def close() -> list[tuple]:
        nonlocal kept, rows
        if not rows:
            return []
        words, counts, numbers, blocks = zip(*rows)
        first_half, length, across = place
        tile, numbers, blocks = Tile(words, counts), np.array(numbers), np.array(blocks)
        # Only tiles whose last group goes on in this one can hold near words.
        kept = [old for old in kept if old[1][-1] == numbers[0]]
        kept.append((tile, numbers, blocks))
        out, rows = [], []
        for other, other_numbers, other_blocks in kept:
            near = near_pairs(tile, other, length, first_half) & (numbers[:, None] == other_numbers[None, :])
            if across:
                near &= blocks[:, None] != other_blocks[None, :]
            out += _found(tile, other, near)
            if other is not tile:
                out += _found(other, tile, near.T)
        return out

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), NEAR)], schema=NEAR)

    for batch in batches:
        columns = (batch[c].to_pylist() for c in ("first_half", "length", "across", "half", "task", "word", "n", "block"))
        for first_half, length, across, half, task, word, n, block in zip(*columns):
            if (first_half, length, across) != place or len(rows) >= min(TILE, 1 + TILE_LETTERS // length):
                if found := close():
                    yield batch_of(found)
                place = (first_half, length, across)
            if (place, half, task) != group:
                group, number = (place, half, task), number + 1
            rows.append((word, n, number, block))
    if found := close():
        yield batch_of(found)


def near_words(vocabulary: DataFrame, block: int = BLOCK) -> DataFrame:
    """``word``, ``n_near``, ``form_n`` and ``form`` for each word of ``vocabulary`` (``word``, ``n``) with a near one.

    ``form`` is the most frequent near word; of equally frequent ones, the first in code-point order.
    Groups of more than ``block`` words are cut into blocks, and each pair of blocks meets in a task
    of its own. ``vocabulary`` has distinct words and is read three times.
    """
    ship_package(vocabulary.sparkSession)
    # A word is the longer one in some pairs and the shorter one in others.
    size = F.char_length("word")
    sides = vocabulary.select("word", "n", F.explode(F.array(size, size + 1)).alias("length"))
    sides = sides.select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("first_half"))
    half = F.floor(F.col("length") / 2).cast("int")
    sides = sides.withColumn("half", F.when(F.col("first_half"), F.left("word", half)).otherwise(F.right("word", half)))
    group = ["first_half", "length", "half"]
    large = sides.groupBy(*group).agg(F.count(F.lit(1)).alias("_size")).where(F.col("_size") > block)
    large = written(large.select(*group, F.ceil(F.col("_size") * 2 / block).alias("_blocks")), "large-groups")
    placed = sides.join(broadcast_if_small(large), group, "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1).cast("long")))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("word"), F.col("_blocks")))
    placed = placed.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
    task = F.least("block", "_other") * F.col("_blocks") + F.greatest("block", "_other")
    met = placed.select(*group, (F.col("block") != F.col("_other")).alias("across"), task.alias("task"), "block", "word", "n")
    unit = ["first_half", "length", "across", "half", "task"]
    # Few bytes make much work here, so the number of tasks follows the number of words.
    tasks = max(vocabulary.sparkSession.sparkContext.defaultParallelism, -(-vocabulary.count() // TASK_WORDS))
    found = met.repartition(tasks, *unit).sortWithinPartitions(*unit).mapInArrow(_compare, "word string, n_near long, form_n long, form string")
    # The greatest count and then the first word: the least of both with the count turned round.
    best = F.min(F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("form")))
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return found.select("word", "n_near", (-F.col("best.n")).alias("form_n"), "best.form")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where ``forms`` (``word``, ``form``) lead from each word to its last form.

    Each round doubles the steps taken, and forms are never circular.
    """
    steps = written(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = written(steps.join(broadcast_if_small(onward), "root", "left").select("word", F.coalesce("_next", "root").alias("root"), "_next"), "forms")
        steps = moved.select("word", "root")
        if moved.where("_next is not null").isEmpty():
            return steps


def spelling_variants(words: DataFrame, least_length: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """Group the words of ``words``, one row per occurrence in the column ``word``.

    Only words of ``least_length`` code points that occur ``least_count`` times take part; each gives one
    row. ``n`` is its number of occurrences, and ``n_near`` that of words one edit away. ``form`` is the most
    frequent of these, with its count ``form_n``, if it is at least ``times`` as frequent as the word, else
    null. ``root`` follows the forms to the last, and is the word itself without one. Null words are
    left out, other columns are ignored, and an empty table gives an empty result.
    """
    if times < 2:
        raise ValueError("a form must be more frequent than its variant")
    counts = words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = written(counts.where(F.col("n") >= least_count), "vocabulary")
    near = near_words(vocabulary)
    joined = vocabulary.join(near, "word", "left")
    usual = F.col("form_n") >= times * F.col("n")
    known = joined.select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(usual, F.col("form")).alias("form"), F.when(usual, F.col("form_n")).alias("form_n")
    )
    known = written(known, "near-words")
    roots = last_forms(known.where("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
