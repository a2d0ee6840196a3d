"""Learns an ordered list of threshold rules from labelled rows (sequential covering).

Each rule is a conjunction of ``feature > t`` or ``feature <= t`` tests that
picks rows of the positive class. It is grown test by test on two thirds of the
rows (the range of a feature with the highest information gain wins), pruned on the
other third, and the rows it covers are set aside before the next rule is sought.
When a rule fails on the pruning rows, one that begins with another feature is
tried; learning ends when none holds.

All counting runs in Spark over every labelled row. For each test, features are cut
at quantiles of the rows that are left to it, so rare kinds of rows come to have
thresholds of their own. One small table of counts per step, at most features x
thresholds x 2 rows, reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUANTILES = 32
# A rule must be right this often on the pruning rows, and cover this many positive rows of either part.
MIN_PRECISION = 0.8
MIN_COVER = 5


class Test(NamedTuple):
    """``feature`` > ``threshold`` if ``above``, else <=."""

    feature: str
    above: bool
    threshold: float

    def holds(self) -> Column:
        value = F.col(self.feature)
        return value > F.lit(self.threshold) if self.above else value <= F.lit(self.threshold)


def learn(rows: DataFrame, features: Sequence[str]) -> list[list[Test]]:
    """Rules for the rows whose ``positive`` is true.

    ``rows`` has the features (double, not null), ``positive`` boolean and
    ``part`` int, an even random number from 0 to 2. No positive rows: no rules.
    """
    rows = rows.select("positive", (F.col("part") == 0).alias("pruning"), *features).checkpoint()
    rules: list[list[Test]] = []
    while True:
        left = rows.filter(first_match(rules) == 0)
        failed: set[str] = set()
        rule: list[Test] = []
        while not rule:
            grown = _grow(left, features, failed)
            if not grown:
                return rules
            rule = _prune(left, grown)
            failed.add(grown[0].feature)
        rules.append(rule)


def _thresholds(rows: DataFrame, features: Sequence[str]) -> dict[str, list[float]]:
    """Per feature, the middles between neighbouring quantiles of either class, extremes included."""
    quantiles = [i / QUANTILES for i in range(QUANTILES + 1)]
    cuts = rows.groupBy("positive").agg(*[F.percentile_approx(f, quantiles, 10_000).alias(f) for f in features]).collect()
    values = {f: sorted({v for r in cuts for v in r[f] or []}) for f in features}
    return {f: [(a + b) / 2 for a, b in zip(v, v[1:])] for f, v in values.items()}


def first_match(rules: Sequence[Sequence[Test]]) -> Column:
    """The ordered conditional: number of the first rule that holds, from 1; 0 if none does."""
    if not rules:
        return F.lit(0)
    out = None
    for n, rule in enumerate(rules, 1):
        holds = _all(t.holds() for t in rule)
        out = F.when(holds, n) if out is None else out.when(holds, n)
    return out.otherwise(0)


def _counts(rows: DataFrame, bins: Sequence[Column]) -> DataFrame:
    """(line, bin, n): positive and other rows by each of the bins, two lines for each.

    Every bin has an aggregation of its own, which counts inside the tasks first, so
    no rows are made and what is shuffled does not grow with them.
    """
    counts = [rows.groupBy((F.lit(2 * place) + F.when(F.col("positive"), 0).otherwise(1)).alias("line"), found.alias("bin"))
              .agg(F.count("*").alias("n")) for place, found in enumerate(bins)]
    return reduce(DataFrame.unionAll, counts)


def added_up(rows: DataFrame, bins: Sequence[Column], size: int) -> np.ndarray:
    """The counts of rows as a matrix with ``size`` columns, one for each value of a bin."""
    total = np.zeros((2 * len(bins), size), int)
    for r in _counts(rows, bins).collect():
        total[r["line"], r["bin"]] = r["n"]
    return total


def _histograms(rows: DataFrame, features: Sequence[str], thresholds: dict[str, list[float]]) -> np.ndarray:
    """Positive and other rows per feature (two lines each) by how many of its thresholds lie below the value."""
    def below(feature: str) -> Column:
        return F.size(F.filter(F.lit(thresholds[feature]).cast("array<double>"), lambda t: t < F.col(feature)))

    return added_up(rows, [below(f) for f in features], 1 + max(map(len, thresholds.values())))


def _all(conditions) -> Column:
    out = F.lit(True)
    for c in conditions:
        out = out & c
    return out


def _grow(rows: DataFrame, features: Sequence[str], failed: set[str]) -> list[Test]:
    """The rule that grows from the best range of a feature that has not ``failed``."""
    rule: list[Test] = []
    covered = rows.filter(~F.col("pruning"))
    while True:
        thresholds = _thresholds(covered, features)
        counts = _histograms(covered, features, thresholds).tolist()
        good, bad = sum(counts[0]), sum(counts[1])
        if not good or not bad:
            return rule
        best = None
        for place, f in enumerate(features):
            if not rule and f in failed:
                continue
            cuts = thresholds[f]
            # Positive and other rows up to each cut; a range lies between two of them.
            below = [(0, 0)]
            for cut in range(len(cuts) + 1):
                below.append(tuple(below[-1][k] + counts[2 * place + k][cut] for k in (0, 1)))
            for low, high in combinations(range(len(below)), 2):
                p, q = (below[high][k] - below[low][k] for k in (0, 1))
                if p >= MIN_COVER:
                    gain = p * (math.log2(p / (p + q)) - math.log2(good / (good + bad)))
                    if gain > 1e-9 and (best is None or gain > best[0]):
                        best = gain, f, low, high
        if best is None:
            return rule
        _, f, low, high = best
        tests = [Test(f, True, thresholds[f][low - 1])] if low else []
        tests += [Test(f, False, thresholds[f][high - 1])] if high <= len(thresholds[f]) else []
        rule += tests
        covered = covered.filter(_all(t.holds() for t in tests))


def _prune(rows: DataFrame, rule: list[Test]) -> list[Test]:
    """The leading tests of the rule that do best on the pruning rows, or none."""
    heads = [_all(t.holds() for t in rule[:n]) for n in range(1, len(rule) + 1)]
    counted = rows.filter("pruning").agg(*[F.count_if(h & (F.col("positive") == positive)).alias(f"{n}{positive}")
                                           for n, h in enumerate(heads) for positive in (True, False)]).first()
    worth = [((p - q) / (p + q) if p + q else -1.0, -n) for n in range(len(heads))
             for p, q in [(counted[f"{n}True"], counted[f"{n}False"])]]
    value, n = max(worth)
    enough = counted[f"{-n}True"] >= MIN_COVER
    return rule[:1 - n] if enough and (value + 1) / 2 >= MIN_PRECISION else []
