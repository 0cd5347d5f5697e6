"""Tables laid out for their reads: bucketed by a key and sorted within buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame


def create_clustered(df: DataFrame, table: str, path: str, bucket_col: str, sort_col: str,
                     buckets: int) -> None:
    """Create `table` at `path`, bucketed by `bucket_col` and sorted by `sort_col`, if it does not exist.

    Later joins and aggregations on the bucket column read co-located data
    without a shuffle; the sort order lets range filters on the sort column
    skip row groups.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        return
    (df.repartition(buckets, bucket_col)
       .write.format("parquet").mode("errorifexists")
       .option("path", path)
       .bucketBy(buckets, bucket_col).sortBy(sort_col)
       .saveAsTable(table))
