"""Named Parquet tables under one root folder: `<root>/<name>.parquet`."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table `name` from `root`; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}.parquet")
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(path))


def read_if_there(spark: SparkSession, path: str, form: str = "parquet", schema: str | None = None, **options: bool) -> DataFrame | None:
    """The table at `path`, or None if nothing was written there yet. Any other failure to read is raised."""
    try:
        return spark.read.load(path, form, schema, **options)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def not_in(rows: DataFrame, written: DataFrame | None, keys: list[str]) -> DataFrame:
    """The rows whose keys are not among those already written; a null key equals a null key."""
    if written is None:
        return rows
    names = [f"written_{k}" for k in keys]
    there = written.select(*keys).distinct().toDF(*names)
    same = reduce(lambda a, b: a & b, [rows[k].eqNullSafe(there[n]) for k, n in zip(keys, names, strict=True)])
    return rows.join(there, same, "left_anti")
