"""Quality rules: a decision list learned from labelled text statistics, as one Spark expression.

Sequential covering finds one rule after another. A rule grows, condition by condition, on two thirds of
the labelled rows still uncovered, is pruned on the other third, and then takes away the rows that it
covers. Counting is done by Spark aggregates over a small table; the driver sees a few hundred counts.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.statistics import with_statistics
from sluice.llm.training import SAMPLE_ROWS, labelled
from sluice.session import work_dir

BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LEAST_WORDS, MOST_REPEATED = 50, 50  # words; repeated words in percent
CUTS = 32

#: One threshold: (feature, True for greater than and False for at most, value).
Condition = tuple[str, bool, float]


def features(stats: Column) -> dict[str, Column]:
    words = F.greatest(stats["n_words"], F.lit(1))
    return {"words": stats["n_words"].cast("double"), "word_length": stats["word_chars"] / words,
            "symbols": stats["n_symbols"] / words, "repeated_lines": stats["n_dup_lines"] / words,
            "repeated_words": stats["n_repeat_words"] / words}


def base_failed(stats: Column) -> Column:
    """True for texts that are too short, or of which more than half the words stand in repeated windows."""
    return (stats["n_words"] < LEAST_WORDS) | (100 * stats["n_repeat_words"] > MOST_REPEATED * stats["n_words"])


def _all(rule: list[Condition], values: dict[str, Column]) -> Column:
    tests = [(values[name] > value) if above else (values[name] <= value) for name, above, value in rule]
    return reduce(lambda a, b: a & b, tests, F.lit(True))


def _place(name: str, cuts: list[float]) -> Column:
    """How many of the cuts lie below a value."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < F.col(name)))


def _grow(rows: DataFrame, cuts: dict[str, list[float]], longest: int) -> list[Condition]:
    """Adds the condition with the highest information gain for label 0 until none is left to exclude."""
    values, rule = {k: F.col(k) for k in cuts}, []
    places = F.array(*[F.struct(F.lit(k).alias("name"), _place(k, v).alias("place")) for k, v in cuts.items()])
    while len(rule) < longest:
        counted = (rows.where(_all(rule, values)).select("label", F.inline(places)).groupBy("name", "place")
                   .agg(F.sum(1 - F.col("label")).alias("bad"), F.sum("label").alias("good")).collect())
        by = {name: [(0, 0)] * (len(cuts[name]) + 1) for name in cuts}
        for r in counted:
            by[r["name"]][r["place"]] = (r["bad"], r["good"])
        bad, good = (sum(x[i] for x in next(iter(by.values()))) for i in (0, 1))
        if not bad or not good:
            break
        best = (0.0, None)
        for name, counts in by.items():
            below_bad = below_good = 0
            for cut, (b, g) in zip(cuts[name], counts, strict=False):
                below_bad, below_good = below_bad + b, below_good + g
                for above, p, q in ((False, below_bad, below_good), (True, bad - below_bad, good - below_good)):
                    gain = p * (math.log2(p / (p + q)) - math.log2(bad / (bad + good))) if p else 0.0
                    best = max(best, (gain, (name, above, cut)), key=lambda x: x[0])
        if best[1] is None:
            break
        rule.append(best[1])
    return rule


def _pruned(rows: DataFrame, rule: list[Condition], values: dict[str, Column]) -> tuple[list[Condition], int, int]:
    """The beginning of the rule that tells the labels apart best on rows it wasn't grown on, and its counts on all."""
    lengths = range(1, len(rule) + 1)
    sums = [F.sum(F.when(_all(rule[:n], values) & side, F.abs(F.col("label") - miss)).otherwise(0)).alias(f"{at}{miss}_{n}")
            for n in lengths for miss in (0, 1) for at, side in (("new", ~F.col("grows")), ("all", F.lit(True)))]
    got = rows.agg(*sums).first().asDict()
    count = lambda at, label, n: got[f"{at}{1 - label}_{n}"] or 0  # |label - 1| counts label 0
    worth = lambda n: (count("new", 0, n) - count("new", 1, n)) / max(count("new", 0, n) + count("new", 1, n), 1)
    n = max(lengths, key=lambda n: (worth(n), -n))
    return rule[:n], count("all", 0, n), count("all", 1, n)


def learn(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = SAMPLE_ROWS, rules: int = 8,
          longest: int = 3, precision: float = 0.95, least: int = 5) -> list[list[Condition]]:
    """Rules in order, each of which rejects a text that meets all its conditions; texts that meet none stay.

    A rule must be right on `precision` of the labelled rows it covers, and cover `least` with label 0. Without
    labelled rows, or with only one label, the list is empty. Texts that fail the base checks teach nothing:
    they are rejected before the list is asked.
    """
    sample = with_statistics(labelled(docs, labels, label, rows), BASE).where(~base_failed(F.col("stats")))
    path = work_dir(docs.sparkSession, "labelled-statistics")
    sample.select("label", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0).alias("grows"),
                  *[c.alias(k) for k, c in features(F.col("stats")).items()]).write.parquet(path)
    left = docs.sparkSession.read.parquet(path)
    names = [c for c in left.columns if c not in ("label", "grows")]
    values = {k: F.col(k) for k in names}
    steps = [i / CUTS for i in range(CUTS + 1)]
    found = left.groupBy("label").agg(*[F.percentile_approx(k, steps, 10_000).alias(k) for k in names]).collect()
    cuts, learned = {k: sorted({x for r in found for x in r[k]}) for k in names} if len(found) == 2 else {}, []
    if not cuts:
        return []
    while len(learned) < rules:
        rule = _grow(left.where("grows"), cuts, longest)
        if not rule:
            break
        rule, bad, good = _pruned(left, rule, values)
        if bad < least or bad < precision * (bad + good):
            break
        learned.append(rule)
        left = left.where(~_all(rule, values))
    return learned


def with_verdict(docs: DataFrame, rules: list[list[Condition]]) -> DataFrame:
    """`docs` with `stats` (the fields of BASE), `base_failed` and `kept`, which replace columns of those names.

    A null or empty text has no words and so fails the base checks. No row is dropped.
    """
    judged = with_statistics(docs, BASE)
    stats, values = F.col("stats"), features(F.col("stats"))
    verdict = F.when(base_failed(stats), F.lit(False))
    for rule in rules:
        verdict = verdict.when(_all(rule, values), F.lit(False))
    own = ("stats", "base_failed", "kept")
    return judged.select(*[c for c in docs.columns if c not in own], "stats", base_failed(stats).alias("base_failed"),
                         verdict.otherwise(F.lit(True)).alias("kept"))
