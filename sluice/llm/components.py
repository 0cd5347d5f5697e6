"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import work_dir


def components(links: DataFrame, most_rounds: int = 60) -> DataFrame:
    """For every node in `links` (a, b: long), the smallest node it can reach: columns node, component.

    Each round links all neighbours of a node to the smallest of them, first the larger neighbours and then
    the smaller ones, until every component is a star. That takes a number of rounds that grows with the logarithm
    of the longest chain. Rounds are written to the shared work folder, so a lost executor costs one round.
    Links from a node to itself and repeated links are fine; links with a null take no part.
    """
    spark = links.sparkSession

    def written(rows: DataFrame) -> DataFrame:
        path = work_dir(spark, "components")
        rows.write.parquet(path)
        return spark.read.parquet(path)

    edges = written(links.where("a is not null and b is not null").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    before = None
    for _ in range(most_rounds):
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        edges = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            low.select("a", F.col("low").alias("b")))
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = edges.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(low.select("a", "low")).distinct()
        edges = written(edges)
        now = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == before:
            return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
        before = now
    raise RuntimeError(f"components are still changing after {most_rounds} rounds")
