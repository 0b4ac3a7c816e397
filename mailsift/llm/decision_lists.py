"""Quality rules as a learned decision list.

Rules are conjunctions of thresholds on text statistics. Sequential covering grows one rule after
another from labelled rows and prunes it on rows set apart. The result is readable and is
applied as one ordered conditional expression. Learning needs only the number of good and bad rows in
each cell of a grid over the statistics, which Spark counts over all labelled rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm.rows import documents, labels, written
from mailsift.llm.text_statistics import text_statistics

# What rules may test, as ratios, so that thresholds suit texts of any length.
FEATURES = {
    "symbols": "n_symbols",
    "capitals": "n_capitals",
    "digits": "n_digits",
    "stops": "n_stops",
    "repeats": "n_repeat_words",
    "length": "word_chars",
}


def feature(name: str) -> Column:
    """The statistic per word of the text."""
    return F.col(FEATURES[name]) / F.greatest(F.lit(1), F.col("n_words"))


BINS = 16  # thresholds that a statistic can have, at equal shares of the labelled rows
LEAST_PRECISION = 0.9  # share of bad rows among those that a rule rejects
LEAST_ROWS = 5  # bad rows a rule must find

Cuts = tuple[tuple[int, bool, int], ...]


@dataclass(frozen=True)
class Test:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = feature(self.feature)
        return value > self.threshold if self.above else value <= self.threshold


@dataclass
class Cells:
    """Numbers of good and bad rows whose statistics fall into the same ``bins`` (cell, feature)."""

    bins: np.ndarray
    good: np.ndarray
    bad: np.ndarray

    def where(self, met: np.ndarray) -> Cells:
        return Cells(self.bins[met], self.good[met], self.bad[met])

    def meeting(self, rule: Cuts) -> np.ndarray:
        """Which cells meet every test (feature, above, bin) of the rule."""
        met = np.ones(len(self.bins), bool)
        for feature, above, cut in rule:
            met &= (self.bins[:, feature] > cut) == above
        return met

    def counts(self, rule: Cuts = ()) -> tuple[int, int]:
        met = self.meeting(rule)
        return int(self.good[met].sum()), int(self.bad[met].sum())


def _precision(good, bad):
    return (bad + 0.5) / (good + bad + 1)


def grow(cells: Cells) -> Cuts:
    """Add the test that keeps most bad rows at the greatest gain in precision, until no good row is left."""
    rule: Cuts = ()
    while cells.good.sum():
        all_good, all_bad = cells.good.sum(), cells.bad.sum()
        best = (1e-9, None)
        for feature in range(cells.bins.shape[1]):
            good, bad = (np.cumsum(np.bincount(cells.bins[:, feature], n)) for n in (cells.good, cells.bad))
            for above, g, b in ((True, all_good - good, all_bad - bad), (False, good, bad)):
                gain = b * (_precision(g, b) - _precision(all_good, all_bad))
                best = max(best, (float(gain.max()), (feature, above, int(gain.argmax()))), key=lambda x: x[0])
        if best[1] is None:
            break
        rule = (*rule, best[1])
        cells = cells.where(cells.meeting(rule))
    return rule


def prune(rule: Cuts, cells: Cells) -> Cuts:
    """Drop last tests where that makes the rule no worse on rows it hasn't seen."""

    def worth(shorter: Cuts) -> tuple[float, int]:
        good, bad = cells.counts(shorter)
        return (bad - good) / max(1, bad + good), bad

    return max((rule[:n] for n in range(len(rule), 0, -1)), key=worth, default=())


def learn(grown_on: Cells, pruned_on: Cells) -> list[Cuts]:
    """Rules that reject, in order; each covers bad rows that the earlier ones leave."""
    rules: list[Cuts] = []
    while grown_on.bad.sum() >= LEAST_ROWS:
        rule = prune(grow(grown_on), pruned_on)
        good, bad = np.add(grown_on.counts(rule), pruned_on.counts(rule))
        if not rule or bad < LEAST_ROWS or bad < LEAST_PRECISION * (good + bad):
            break
        rules.append(rule)
        grown_on, pruned_on = (cells.where(~cells.meeting(rule)) for cells in (grown_on, pruned_on))
    return rules


def fit(statistics: DataFrame) -> list[list[Test]]:
    """Learn rules from ``statistics`` with a column ``label``: 1 for good, 0 for bad; null rows are left out."""
    rows = statistics.where("label is not null").select("doc_id", "label", *(feature(n).alias(n) for n in FEATURES))
    shares = [(i + 0.5) / BINS for i in range(BINS)]
    # Quantiles of the bad rows too: what tells them apart may be rare among all rows.
    cuts = rows.agg(*(F.percentile_approx(F.when(F.col("label") == bad, F.col(n)), shares, 1000).alias(f"{n}{bad}") for n in FEATURES for bad in (0, 1))).first()
    thresholds = {n: sorted({*(cuts[f"{n}0"] or ()), *(cuts[f"{n}1"] or ())}) for n in FEATURES}
    bins = [reduce(Column.__add__, ((F.col(n) > t).cast("int") for t in ts), F.lit(0)).alias(n) for n, ts in thresholds.items()]
    grid = rows.groupBy((F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("apart"), *bins).agg(
        F.sum("label").alias("good"), F.sum(1 - F.col("label")).alias("bad")
    )
    found = grid.collect()
    names = list(FEATURES)

    def cells(apart: bool) -> Cells:
        table = np.array([[r[c] for c in (*names, "good", "bad")] for r in found if r["apart"] == apart], np.int64).reshape(-1, len(names) + 2)
        return Cells(table[:, :-2], table[:, -2], table[:, -1])

    # A bin is the number of thresholds below a value, so "above bin i" means above threshold i.
    return [[Test(names[f], above, thresholds[names[f]][cut]) for f, above, cut in rule] for rule in learn(cells(False), cells(True))]


def rejected_by(rules: list[list[Test]]) -> Column:
    """Number of the first rule that the row meets, from 1; null if it meets none."""
    verdict = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        verdict = F.when(reduce(Column.__and__, (test.column() for test in rule)), F.lit(number)).otherwise(verdict)
    return verdict


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass a fixed floor and the rules learned from all labelled documents."""
    statistics = written(text_statistics(documents(spark, tables_dir)), "text-statistics")
    known = labels(spark, tables_dir).select("doc_id", F.col("quality").alias("label"))
    rule = rejected_by(fit(statistics.join(known, "doc_id")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    base = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return statistics.select(*base, failed.alias("base_failed"), (~failed & rule.isNull()).alias("kept"), rule.alias("rejected_by"))
