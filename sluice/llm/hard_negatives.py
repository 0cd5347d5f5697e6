"""Hard negatives by threshold joins: for each anchor and positive, the best rows of other labels in a window of scores.

A join finds all rows whose inner product with an anchor reaches a threshold. Its inverted index lists, for each
stretch of dimensions, the vectors that have it indexed. A vector's leading dimensions are left out as long as their norm
says that they can't reach the threshold by themselves. Scores are summed up list by list, and what the remaining norms can't lift
to the threshold is dropped before the left-out dimensions are looked at. Thresholds begin high and are lowered, only for
anchors whose windows aren't full yet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from sluice.session import work_dir

#: Dimensions in one stretch; how a threshold is lowered; and anchors that are scored together.
STRETCH, LOWER, TOGETHER = 8, 0.7, 64
#: Vectors, and anchors, that meet in one task at most, up to chance.
ROW_BLOCK, ANCHOR_BLOCK = 32_768, 16_384
#: One in so many rows is searched first, to know from which score on the others matter.
FIRST = 16


class Index:
    """Inverted index of vectors for thresholds of at least `least` times an anchor's length."""

    def __init__(self, vectors: np.ndarray, least: float) -> None:
        begins = np.arange(0, vectors.shape[1], STRETCH)
        squares = np.concatenate([np.zeros((len(vectors), 1)), np.cumsum(vectors**2, axis=1)], axis=1)
        leading = np.sqrt(squares[:, [*begins[1:], vectors.shape[1]]])
        skipped = (leading < least - 1e-6).sum(axis=1)  # stretches that are not indexed
        self.order = np.argsort(skipped, kind="stable")
        self.vectors, self.skipped = vectors[self.order], skipped[self.order]
        self.rest = np.sqrt(squares[self.order, np.minimum(self.skipped * STRETCH, vectors.shape[1])])
        #: the first so many vectors are in the list of each stretch
        self.lists = [(slice(b, b + STRETCH), int(np.searchsorted(self.skipped, i, "right"))) for i, b in enumerate(begins)]

    def reach(self, anchors: np.ndarray, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """anchor, vector and score of all pairs whose score reaches the anchor's threshold."""
        scores = np.zeros((len(anchors), len(self.vectors)))
        for stretch, n in self.lists:
            scores[:, :n] += anchors[:, stretch] @ self.vectors[:n, stretch].T
        squares = np.concatenate([np.zeros((len(anchors), 1)), np.cumsum(anchors**2, axis=1)], axis=1)
        found = []
        for skipped in np.unique(self.skipped):
            own, left = np.flatnonzero(self.skipped == skipped), slice(0, skipped * STRETCH)
            norms = np.sqrt(squares[:, min(skipped * STRETCH, anchors.shape[1])])
            i, j = np.nonzero(scores[:, own] + norms[:, None] * self.rest[own] >= thresholds[:, None] - 1e-3)
            j = own[j]
            exact = scores[i, j] + np.einsum("ij,ij->i", anchors[i, left], self.vectors[j, left])
            enough = exact >= thresholds[i]
            found.append((i[enough], self.order[j[enough]], exact[enough]))
        return tuple(map(np.concatenate, zip(*found, strict=True)))


def _written(rows: DataFrame, name: str) -> DataFrame:
    path = work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1).astype(float)


def _best(asked: pa.Table, rows: pa.Table, k: int, same_label: bool) -> Iterator[tuple[int, int, int, int]]:
    """anchor_id, window, vec_id and score of the `k` best rows in each window, ties to the smaller vec_id."""
    rows = rows.sort_by("vec_id")
    ids, labels, vectors, anchors = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["v"]), _matrix(asked["v"])
    own, own_labels, windows = asked["vec_id"].to_numpy(), asked["label"].to_numpy(), asked["windows"].to_pylist()
    lengths, longest = np.linalg.norm(anchors, axis=1), np.linalg.norm(vectors, axis=1).max()
    lows = np.array([min(w["low"] for w in some) for some in windows])
    thresholds = np.minimum(lengths * longest, [max(w["high"] for w in some) for some in windows]) * LOWER
    waiting = np.arange(len(anchors))
    while len(waiting):
        # near zero nothing is left to gain by a threshold
        thresholds = np.where(thresholds < 0.05 * lengths * longest, -np.inf, thresholds)
        thresholds = np.maximum(thresholds, lows)
        reached = thresholds[waiting] / np.maximum(lengths[waiting], 1e-9)
        index, open_ones = Index(vectors, reached.min()), []
        for at in range(0, len(waiting), TOGETHER):
            some = waiting[at:at + TOGETHER]
            i, j, scores = index.reach(anchors[some], thresholds[some])
            order = np.lexsort((j, -scores, i))
            i, j, scores = i[order], j[order], scores[order]
            ends = np.searchsorted(i, np.arange(len(some) + 1))
            for n, anchor in enumerate(some):
                near, score = j[ends[n]:ends[n + 1]], scores[ends[n]:ends[n + 1]]
                fits = (labels[near] == own_labels[anchor]) == same_label
                fits &= ids[near] != own[anchor]
                near, score = near[fits], score[fits]
                chosen = [(w["id"], np.flatnonzero((score >= w["low"]) & (score <= w["high"]))[:k]) for w in windows[anchor]]
                if thresholds[anchor] > lows[anchor] and any(len(x) < k for _, x in chosen):
                    open_ones.append(anchor)
                    continue
                for window, places in chosen:
                    yield from ((int(own[anchor]), window, int(ids[near[p]]), int(score[p])) for p in places)
        waiting = np.array(open_ones, np.int64)
        thresholds[waiting] *= LOWER


def _search(asked: DataFrame, rows: DataFrame, blocks: int, parts: int, k: int, same_label: bool) -> DataFrame:
    """The `k` best rows in each window: anchor_id, window, vec_id, score and rank."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found = list(_best(left, right, k, same_label)) if len(left) and len(right) else []
        return pa.table(list(zip(*found, strict=True)) or [[]] * 4, schema=pa.schema([(c, pa.int64()) for c in ("anchor_id", "window", "vec_id", "score")]))

    # one of the two copies is dealt out by the other's key, so that each anchor meets each row once
    left = asked.toDF(*asked.columns).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts))).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    found = left.groupBy("part", "block").cogroup(right.groupBy("part", "block")).applyInArrow(run, "anchor_id long, window long, vec_id long, score long")
    rank = F.row_number().over(W.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _filled(asked: DataFrame, rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """`_search` over all rows, after a search of a few has raised the windows' lower ends.

    What k of a few rows reach in a window, the k best of all rows reach as well. So the blocks return few rows that are not
    among the best, however many blocks there are.
    """
    total, anchors = rows.count(), asked.count()
    parts = anchors // ANCHOR_BLOCK + 1
    if total > ROW_BLOCK:
        few = rows.where(F.pmod(F.xxhash64(F.lit("first"), "vec_id"), F.lit(FIRST)) == 0)
        reached = _search(asked, few, total // FIRST // ROW_BLOCK + 1, parts, k, same_label).where(F.col("rank") == k).groupBy("anchor_id").agg(
            F.map_from_entries(F.collect_list(F.struct("window", F.col("score").cast("double")))).alias("reached"))
        raised = F.transform("windows", lambda w: F.struct(
            w["id"].alias("id"), F.greatest(w["low"], F.try_element_at("reached", w["id"])).alias("low"), w["high"].alias("high")))
        asked = asked.join(reached, F.col("vec_id") == F.col("anchor_id"), "left").select("vec_id", "label", "v", raised.alias("windows"))
    return _search(asked, rows, total // ROW_BLOCK + 1, parts, k, same_label)


def mined(vectors: DataFrame, positives: int = 5, negatives: int = 10, least: float = 0.3, most: float = 0.9) -> DataFrame:
    """anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    `vectors` has vec_id, label, `v` (array<bigint> without nulls) and is_anchor. An anchor's positives are the other rows of
    its label with the highest inner product, and a positive's negatives are the rows of other labels whose score is
    highest within `least` to `most` times the positive's; the shares count in whole hundredths. Ties go to the smaller
    vec_id. Where there are fewer rows, all are returned, so a positive with a negative score has none. Rows with a null
    id, label or vector take no part; repeated rows count once, and an id must not have different vectors or labels. Shorter
    vectors are filled up with zeros. Inner products must stay below 2^46, where all of this is exact.

    Every anchor is compared with every row, in blocks. So the work grows with the number of both.
    """
    rows = vectors.where("vec_id is not null and label is not null and v is not null")
    width = rows.agg(F.max(F.size("v"))).first()[0] or 1
    filled = F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("v")))
    rows = _written(rows.groupBy("vec_id", F.col("label").cast("long").alias("label"), filled.alias("v")).agg(
        F.max("is_anchor").alias("is_anchor")), "labelled-vectors")
    asked, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")
    low, high = round(100 * least), round(100 * most)
    window = lambda id, low, high: F.struct(id.alias("id"), low.cast("double").alias("low"), high.cast("double").alias("high"))
    whole = F.array(window(F.lit(0).cast("long"), F.lit("-Infinity"), F.lit("Infinity")))
    best = _written(_filled(asked.withColumn("windows", whole), rows, positives, True).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    scores = best.where("positive_score >= 0").groupBy("anchor_id").agg(F.collect_list(window(
        F.col("positive_id"), F.ceil(F.col("positive_score") * low / 100), F.floor(F.col("positive_score") * high / 100))).alias("windows"))
    found = _filled(asked.join(scores, F.col("vec_id") == F.col("anchor_id")).select("vec_id", "label", "v", "windows"), rows, negatives, False)
    return found.withColumnRenamed("window", "positive_id").join(best, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
