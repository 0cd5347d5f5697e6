"""Quality classifier: a sparse ensemble of rules over text statistics.

Small regression trees, each fitted to what the ones before it got wrong, propose rules: the path to
every node is a conjunction of thresholds. A logistic model with a lasso penalty then weighs the rules and
drops most of them. What is left is compiled into one Spark column, so scoring is a plain projection.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.statistics import with_statistics
from sluice.llm.training import SAMPLE_ROWS, labelled

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_marks", "n_upper", "n_digits", "n_dup_lines", "n_distinct")

#: One threshold: (feature, True for greater than and False for at most, value).
Condition = tuple[str, bool, float]


def features(stats: Column) -> dict[str, Column]:
    """What rules may test: sizes, and counts as shares so that they don't depend on a text's length."""
    words, chars = F.greatest(stats["n_words"], F.lit(1)), F.greatest(stats["word_chars"], F.lit(1))
    return {
        "words": stats["n_words"].cast("double"),
        "word_length": stats["word_chars"] / words,
        "symbols": stats["n_symbols"] / words,
        "marks": stats["n_marks"] / words,
        "capitals": stats["n_upper"] / chars,
        "digits": stats["n_digits"] / chars,
        "repeated_lines": stats["n_dup_lines"] / words,
        "different_words": stats["n_distinct"] / words,
    }


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules and an intercept, in log odds of label 1."""

    intercept: float
    rules: tuple[tuple[float, tuple[Condition, ...]], ...]

    def score(self, values: dict[str, Column]) -> Column:
        """The probability of label 1 as one expression over feature columns."""
        total = F.lit(self.intercept)
        for weight, path in self.rules:
            met = F.lit(True)
            for name, above, value in path:
                met = met & ((values[name] > value) if above else (values[name] <= value))
            total = total + F.when(met, F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def _met(x: dict[str, np.ndarray], path: tuple[Condition, ...]) -> np.ndarray:
    met = np.ones(len(next(iter(x.values()))), bool)
    for name, above, value in path:
        met &= (x[name] > value) == above
    return met


def _paths(x: dict[str, np.ndarray], cuts: dict[str, np.ndarray], rest: np.ndarray, depth: int, least: int,
           path: tuple[Condition, ...] = ()) -> list[tuple[Condition, ...]]:
    """Paths to all nodes of the tree that halves the squared error of `rest` greedily."""
    here = _met(x, path)
    n, total, best = here.sum(), rest[here].sum(), (1e-9, None, 0.0)
    for name, values in cuts.items():
        place = np.searchsorted(values, x[name][here])  # how many cuts lie below a value
        count = np.bincount(place, minlength=len(values) + 1).cumsum()[:-1]
        summed = np.bincount(place, rest[here], minlength=len(values) + 1).cumsum()[:-1]
        fits = (count >= least) & (n - count >= least)
        gain = np.where(fits, summed**2 / np.maximum(count, 1) + (total - summed)**2 / np.maximum(n - count, 1), 0)
        if fits.any() and (g := gain.max() - total**2 / n) > best[0]:
            best = (g, name, float(values[gain.argmax()]))
    if depth == 0 or best[1] is None:
        return []
    sides = [(*path, (best[1], above, best[2])) for above in (False, True)]
    return sides + [p for side in sides for p in _paths(x, cuts, rest, depth - 1, least, side)]


def _lasso(met: np.ndarray, y: np.ndarray, penalty: float, steps: int = 400) -> tuple[float, np.ndarray]:
    """Intercept and weights of a logistic model with an L1 penalty on weights, by accelerated proximal steps."""
    a = np.hstack([np.ones((len(y), 1)), met])
    step = 4 / (np.linalg.norm(a, 2)**2 / len(y))
    w = ahead = np.zeros(a.shape[1])
    for k in range(steps):
        to = ahead - step * (a.T @ (1 / (1 + np.exp(-a @ ahead)) - y)) / len(y)
        to[1:] = np.sign(to[1:]) * np.maximum(np.abs(to[1:]) - step * penalty, 0)
        w, ahead = to, to + k / (k + 3) * (to - w)
    return float(w[0]), w[1:]


def fit(x: dict[str, np.ndarray], y: np.ndarray, trees: int = 12, depth: int = 3, penalty: float = 5e-4) -> RuleEnsemble:
    """Learns an ensemble from feature values and 0/1 labels.

    Without rows every text scores 0.5. If only one label occurs, every text gets nearly that label.
    """
    if len(y) == 0 or y.min() == y.max():
        return RuleEnsemble(0.0 if len(y) == 0 else (4.0 if y[0] else -4.0), ())
    cuts = {name: np.unique(np.quantile(v, np.linspace(0.01, 0.99, 64), method="lower")) for name, v in x.items()}
    odds, paths, least = np.zeros(len(y)), {}, max(3, len(y) // 500)
    for _ in range(trees):
        rest = y - 1 / (1 + np.exp(-odds))
        grown = _paths(x, cuts, rest, depth, least)
        paths |= dict.fromkeys(grown)
        for path in grown:
            if not any(len(p) > len(path) and p[:len(path)] == path for p in grown):  # a leaf
                met = _met(x, path)
                odds[met] += 2 * rest[met].mean()
    if not paths:
        return RuleEnsemble(float(np.log(y.mean() / (1 - y.mean()))), ())
    intercept, weights = _lasso(np.column_stack([_met(x, p) for p in paths]).astype(float), y, penalty)
    return RuleEnsemble(intercept, tuple((float(w), p) for w, p in zip(weights, paths, strict=True) if w))


def learn(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = SAMPLE_ROWS) -> RuleEnsemble:
    """Learns from the documents that `labels` marks, at most about `rows` of them.

    Only their feature values reach the driver: eight numbers a row.
    """
    sample = with_statistics(labelled(docs, labels, label, rows), STATISTICS)
    got = sample.select("label", *[c.alias(k) for k, c in features(F.col("stats")).items()]).toPandas()
    names = [c for c in got.columns if c != "label"]
    return fit({k: got[k].to_numpy(float) for k in names}, got["label"].to_numpy(float))


def with_score(docs: DataFrame, model: RuleEnsemble, name: str = "score") -> DataFrame:
    """`docs` with the probability of label 1, from 0 to 1, in column `name`, which replaces one of that name.

    Null and empty texts are scored like a text without words. No row is dropped, and nothing is shuffled.
    """
    scored = with_statistics(docs, STATISTICS)
    return scored.select(*[c for c in docs.columns if c not in (name, "stats")],
                         model.score(features(F.col("stats"))).alias(name))
