"""Transport-record decoding jobs: strict and lenient, with failures routed aside."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import records as D
from sluice.session import ensure_utc, work_dir
from sluice.sinks.load_folder import LoadFolder
from sluice.sources.tables import read_table

DEFAULT_AS_OF = "2025-03-29T00:00:00Z"


def decode_delivery_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decode every new record into the load folder `out`, and return all decoded ones.

    Ok lines go to `delivered`, failures with their data to `errors`, the counts of each result to `result_counts`, and every
    record's outcome to `decoded`, by which the next run knows what is done.
    """
    ensure_utc(spark)
    folder = LoadFolder(spark, out or work_dir(spark, "delivery"))
    records = folder.untaken(read_table(spark, root, "delivery_records"), "record_id", "decoded")
    decoded = D.decode_strict(records).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        folder.commit({
            "delivered": decoded.where(F.col("result") == "Ok").select("record_id", "out_data"),
            "errors": decoded.where(F.col("result") == "ProcessingFailed").select("record_id", F.lit("transform").alias("error_kind"), "data"),
            "result_counts": decoded.groupBy("result").count(),
            "decoded": decoded.select("record_id", "result", "lines", "out_data"),
        })
    finally:
        decoded.unpersist()
    return folder.read("decoded")


def decode_delivery_lenient(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Decode every new record as far as possible and append it to `lenient` in the load folder `out`.

    The table has what is delivered in `output`, objects stamped with `processed_at`; failures keep their `data`.
    """
    ensure_utc(spark)
    folder = LoadFolder(spark, out or work_dir(spark, "delivery"))
    decoded = D.decode_lenient(folder.untaken(read_table(spark, root, "delivery_records"), "record_id", "lenient"), as_of)
    folder.commit({"lenient": decoded.withColumn("data", F.when(F.col("result") != "Ok", F.col("data")))})
    return folder.read("lenient").select("record_id", "result", "kind", "text")
