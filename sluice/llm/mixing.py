"""Mixing sources to target weights: a token budget dealt out over a tree of domains, languages and sources.

A node's budget goes to its children by weight. A child that hasn't enough tokens gives the rest to its siblings; only
what all of them together can't take goes to their parent's siblings. Each leaf then takes whole
epochs of its documents, and of one more epoch, in that epoch's seeded order, the beginning that fills its budget.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from sluice.session import work_dir

LEVELS = ("domain", "lang", "source")
#: Bits of an epoch's order by which documents are summed up before single ones are looked at.
COARSE = 12


def _labels(domain: Column) -> list[Column]:
    return [F.coalesce(value, F.lit("")).alias(level) for level, value in zip(LEVELS, (domain, F.col("lang"), F.col("source")), strict=True)]


def _dealt(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Deals `budget` of each parent out to its nodes (weight, room): as much per weight as exhausts the budget.

    In order of room per weight, nodes that fill up come first. What each next one would get per weight rises up to
    the first that doesn't fill up and falls from there on, so its highest value is the one that holds.
    """
    siblings = W.partitionBy(*parent) if parent else W.partitionBy(F.lit(0))
    order = siblings.orderBy(F.col("room") / F.col("weight"), *[c for c in LEVELS if c in nodes.columns])
    before = F.coalesce(F.sum("room").over(order.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(order.rowsBetween(0, W.unboundedFollowing))
    each = nodes.withColumn("each", (F.col("budget") - before) / left)
    return each.withColumn("budget", F.least("room", F.greatest(F.col("weight") * F.max("each").over(siblings), F.lit(0.0)))).drop("each")


def budgets(sizes: DataFrame, weights: Mapping[str, Mapping[str, float]], share: float, epochs: int) -> DataFrame:
    """`sizes` (LEVELS, tokens) with the tokens that each leaf is to give: `budget`.

    `weights` has the weight of values by level; others weigh 1. All leaves together give `share` of all tokens, if
    `epochs` repetitions of the right documents allow it.
    """
    leaves = sizes.where("tokens > 0").withColumn("room", F.col("tokens") * float(epochs))
    nodes = leaves.agg((F.sum("tokens") * share).alias("budget"))
    for depth, level in enumerate(LEVELS):
        path = list(LEVELS[:depth + 1])
        weight = F.lit(1.0)
        for value, w in weights.get(level, {}).items():
            weight = F.when(F.col(level) == value, F.lit(float(w))).otherwise(weight)
        children = leaves.groupBy(*path).agg(F.sum("room").alias("room")).withColumn("weight", weight).where("weight > 0")
        above = nodes.select(*path[:-1], "budget")
        nodes = _dealt(children.join(above, path[:-1]) if depth else children.join(F.broadcast(above)), path[:-1])
    return sizes.join(nodes.select(*LEVELS, "budget"), list(LEVELS))


def _place(seed: int, epoch: Column) -> Column:
    """Where a document stands in an epoch's order, as a number of 63 bits."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, "doc_id"), 1)


def mixed(docs: DataFrame, domain: Column, weights: Mapping[str, Mapping[str, float]], tokens: Column, share: float = 1.0, epochs: int = 4,
          seed: int = 42) -> DataFrame:
    """The chosen rows of `docs`, with all their columns, and `epoch`, which replaces a column of that name.

    `tokens` is the size of a row. The mix has as many tokens as `docs`, times `share`. Leaves with fewer than their weight asks
    for repeat their documents, up to `epochs` times; others leave out what exceeds their budget. A leaf exceeds its budget by
    less than a document. Null labels are a label of their own. Rows without tokens take no budget; they come along
    where their place in the order is within the part taken. Rows with the same `doc_id`, or none, share a place and are taken
    together. Rows come in no order; to keep a document's repetitions apart, write the mix by `epoch`.

    Sizes are computed once, and budgets follow from sums over all documents. The plan has one row for each leaf and is written
    first, so Spark broadcasts it only if it is small; texts are read once more to choose, and never shuffled.
    """
    spark = docs.sparkSession

    def written(rows: DataFrame, name: str) -> DataFrame:
        path = work_dir(spark, name)
        rows.write.parquet(path)
        return spark.read.parquet(path)

    leaf = list(LEVELS)
    counted = written(docs.select("doc_id", *_labels(domain), tokens.alias("n")), "token-counts")
    sizes = counted.groupBy(*leaf).agg(F.sum("n").alias("tokens"))
    whole = F.floor(F.col("budget") / F.col("tokens"))
    plan = written(budgets(sizes, weights, share, epochs).select(
        *leaf, whole.alias("whole"), (F.col("budget") - whole * F.col("tokens")).alias("rest")), "mixing-budgets")

    placed = counted.join(plan, leaf).select(*leaf, "n", "rest", _place(seed, F.col("whole")).alias("place")).withColumn(
        "coarse", F.shiftright("place", 63 - COARSE))
    before = lambda *by: F.coalesce(F.sum("n").over(W.partitionBy(*leaf).orderBy(*by).rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    sums = placed.groupBy(*leaf, "coarse", "rest").agg(F.sum("n").alias("n")).withColumn("before", before("coarse"))
    last = sums.where("before < rest and before + n >= rest").select(*leaf, "coarse", "before")
    ends = placed.join(last, [*leaf, "coarse"]).withColumn("own", before("place")).where(F.col("before") + F.col("own") < F.col("rest"))
    ends = written(plan.join(ends.groupBy(*leaf).agg(F.max("place").alias("last")), leaf, "left"), "mixing-plan")

    place = _place(seed, F.col("whole"))
    times = F.col("whole") + F.when(place <= F.col("last"), 1).otherwise(0)
    taken = docs.select(F.struct("*").alias("row"), "doc_id", *_labels(domain)).join(ends, leaf).withColumn("times", times).where("times > 0")
    return taken.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "epoch"],
                        F.explode(F.sequence(F.lit(0), F.col("times").cast("int") - 1)).alias("epoch"))
