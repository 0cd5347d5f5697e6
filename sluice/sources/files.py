"""File-level sources: landed file inventories and gzip JSON batch files."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import json_values as J


def relative_path(full: F.Column, root: str) -> F.Column:
    """A file's path relative to `root`, from the URI Spark reports."""
    return F.regexp_replace(full, r"^.*?" + re.escape(root.rstrip("/").lstrip("/") + "/"), "")


def file_inventory(spark: SparkSession, root: str, prefix_pattern: str = r"^(.*?day=\d{2}/)") -> DataFrame:
    """Files with sizes per folder prefix: file count, total and largest size, newest path.

    Only file metadata is read (the binaryFile source skips the content
    column when it is not selected). Empty files are not listed.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select(relative_path(F.col("path"), root).alias("file_path"), "length")
             .where(F.col("length") > 0))
    return (files.groupBy(F.regexp_extract("file_path", prefix_pattern, 1).alias("prefix"))
            .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"),
                 F.max("length").alias("largest_file"), F.max("file_path").alias("newest_file"))
            .orderBy("prefix"))


def gzip_json_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of gzip-compressed NDJSON files (`*.gz`), decompressed by the reader, with their file name.

    Gzip files cannot be split, so each file is one task; batches are small
    by construction (they are flushed at a few megabytes).
    """
    return (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.gz").text(root)
            .select(F.regexp_extract(F.col("_metadata.file_name"), r"^(.*?)(\.json)?\.gz$", 1).alias("file"),
                    F.col("value").alias("line")))


def scan_gzip_batches(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(rows of the JSON-object lines, one-row error count) from gzip batch files under `root`."""
    lines = gzip_json_lines(spark, root).where(F.trim("line") != "")
    v = J.parse(F.col("line"))
    parsed = lines.select("file", v.alias("v"))
    rows = parsed.where(J.is_object(F.col("v"))).select(
        F.col("file").alias("record_id"),
        F.try_variant_get("v", "$.lambda_request_id", "string").alias("lambda_request_id"),
        F.try_variant_get("v", "$.timestamp", "string").alias("timestamp"))
    errors = parsed.agg(F.count_if(~J.is_object(F.col("v"))).alias("errors"))
    return rows, errors
