"""Exact top-k search by a Voronoi join: every query against every vector, but copied only to where they may matter.

Pivots divide queries and data into cells. Small tables describe the cells: how near each query cell's queries
come to each pivot's direction, and the smallest distances of data to their pivot. They give a score that the k-th best
partner of every query in a cell reaches for certain, and an upper bound for each vector's score with any query of the cell.
Vectors go only to the cells where that bound reaches that score. There, blocks of vectors meet blocks of queries in
one matrix product, and the blocks' best are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from sluice.session import work_dir

#: Cells; and how many vectors, and how many queries of one cell, meet in one task at most, up to chance.
PIVOTS, DATA_BLOCK, QUERY_BLOCK = 12, 65_536, 4_096


def quantized(embedding: Column, levels: int = 256) -> Column:
    """Each component times `levels`, rounded down: whole numbers, so that scores are exact and ties are real."""
    return F.transform(embedding, lambda x: F.floor(x.cast("double") * levels).cast("long"))


def usable(embedding: Column) -> Column:
    """False for vectors that are null, or hold null, NaN or infinite components."""
    bad = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(embedding.isNotNull() & ~bad, F.lit(False))


def _stack(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width; missing components of shorter vectors count as zero."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def _with_cells(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Adds the nearest pivot, the distance to it, the length, and the inner product with each pivot."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            x = _stack(rows["v"], pivots.shape[1])
            dots, size = x @ pivots.T, (x**2).sum(1)
            apart = np.sqrt(np.maximum(size[:, None] - 2 * dots + (pivots**2).sum(1), 0))
            cell = apart.argmin(1)
            yield rows.assign(cell=cell.astype("int32"), distance=apart[np.arange(len(x)), cell], norm=np.sqrt(size), dots=list(dots))

    return vectors.select("vec_id", "is_query", "v").mapInPandas(
        run, "vec_id long, is_query boolean, v array<bigint>, cell int, distance double, norm double, dots array<double>")


def _best(left: pd.DataFrame, right: pd.DataFrame, width: int, k: int) -> pd.DataFrame:
    """The k best vectors of `right` for each query of `left`, ties to the smaller id."""
    right = right.sort_values("vec_id")
    ids, data, found = right["vec_id"].to_numpy(), _stack(right["v"], width), []
    for at in range(0, len(left), 64):
        some = left.iloc[at:at + 64]
        scores = _stack(some["v"], width) @ data.T
        own = some["vec_id"].to_numpy()
        for query, row in zip(own, scores, strict=True):
            others = np.flatnonzero(ids != query)
            values = row[others]
            if len(values) > k:
                lowest = np.partition(values, len(values) - k)[len(values) - k]
                above, equal = np.flatnonzero(values > lowest), np.flatnonzero(values == lowest)
                chosen = np.concatenate([above, equal[:k - len(above)]])
                others, values = others[chosen], values[chosen]
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[others], "score": values.astype("int64")}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")


def top_k(vectors: DataFrame, k: int = 5, pivots: int = PIVOTS) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k vectors with the highest inner product for each query.

    `vectors` has vec_id, `v` (array<bigint>, no nulls) and is_query. A query is no partner of its own id. Repeated
    rows count once, and an id must not have different vectors. Equal
    scores go to the smaller vec_id. With fewer than k other vectors, all are returned; an empty table gives no rows. Inner
    products must stay below 2^53, where they are exact.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("vec_id", "is_query", "v").where("vec_id is not null")
    chosen = vectors.select("v").distinct().orderBy(F.xxhash64("v")).limit(pivots).collect()
    width = vectors.agg(F.max(F.size("v"))).first()[0] or 1
    centres = _stack(pd.Series([r["v"] for r in chosen], dtype=object), width) if chosen else np.zeros((1, width))
    path = work_dir(spark, "cells")
    _with_cells(vectors.groupBy("vec_id", "v").agg(F.max("is_query").alias("is_query")), centres).write.parquet(path)
    placed = spark.read.parquet(path)

    queries, dots = placed.where("is_query"), [F.col("dots")[j] for j in range(len(centres))]
    cells = queries.groupBy("cell").agg(F.count("*").alias("n"), F.max("norm").alias("norm"), F.array(*map(F.min, dots)).alias("low"),
                                        F.array(*map(F.max, dots)).alias("high")).collect()
    # the k + 1 smallest distances of each data cell: one of them may be the query itself
    near = placed.select("cell", "distance", F.row_number().over(W.partitionBy("cell").orderBy("distance")).alias("i")).where(
        F.col("i") <= k + 1).collect()
    bounds = []
    for c in cells:
        sure = sorted((c["low"][r["cell"]] - c["norm"] * r["distance"] for r in near), reverse=True)
        bounds.append((c["cell"], sure[k] - 1 if len(sure) > k else float("-inf"), c["norm"], c["high"], c["n"] // QUERY_BLOCK + 1))
    blocks = placed.count() // DATA_BLOCK + 1
    goes = [F.when(F.element_at(F.array(*map(F.lit, high)), F.col("cell") + 1) + norm * F.col("distance") >= sure, F.struct(
        F.lit(cell).alias("to"), F.lit(parts).alias("parts"))) for cell, sure, norm, high, parts in bounds]
    none = F.array().cast("array<struct<to:int,parts:int>>")
    data = placed.select("vec_id", "v", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.inline(
        F.array_compact(F.array(*goes)).cast("array<struct<to:int,parts:int>>") if goes else none)).select(
        "vec_id", "v", "block", "to", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    parts = F.element_at(F.create_map(*[F.lit(x) for b in bounds for x in (b[0], b[4])]), F.col("cell")) if bounds else F.lit(1)
    asked = queries.select("vec_id", "v", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.col("cell").alias("to"),
                           F.pmod(F.xxhash64("vec_id"), parts).cast("int").alias("part"))
    keys = ("to", "part", "block")
    found = asked.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInPandas(
        lambda left, right: _best(left, right, width, k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
