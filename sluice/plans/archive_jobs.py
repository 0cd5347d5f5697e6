"""Profiling jobs over the whole alert archive (every document, no file cap)."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from sluice.operators import profile as Q
from sluice.session import ensure_utc, work_dir
from sluice.sources.tables import read_table


def _records(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return Q.archive_records(read_table(spark, root, "alert_archive"))


def field_presence(spark: SparkSession, root: str) -> DataFrame:
    records = _records(spark, root)
    return Q.field_presence(records, records.count())


def field_types(spark: SparkSession, root: str) -> DataFrame:
    return Q.field_types(_records(spark, root))


def value_distribution(spark: SparkSession, root: str) -> DataFrame:
    records = _records(spark, root)
    return Q.value_distribution(records, records.count())


def missing_required(spark: SparkSession, root: str) -> DataFrame:
    records = _records(spark, root)
    return Q.missing_required(records, records.count())


def sample_per_type(spark: SparkSession, root: str) -> DataFrame:
    return Q.sample_per_type(_records(spark, root))


def alert_archive_profile(spark: SparkSession, root: str) -> DataFrame:
    """All profile sections in one report, made from one parse of the archive and written to the work folder."""
    path, records = work_dir(spark, "archive-profile"), _records(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        Q.profile_report(read_table(spark, root, "alert_archive"), records, records.count()).write.parquet(path)
    finally:
        records.unpersist()
    return spark.read.parquet(path)
