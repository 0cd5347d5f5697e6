"""A table partitioned by day that changes are merged into: only days with a changed row are written again.

A merge writes each changed day anew, beside its older versions, and the merge log says which version of a day counts. So readers
see a merge as a whole or not at all, one that stopped can be repeated, and days without changes are never touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import work_dir
from sluice.sinks.load_folder import LoadFolder

DAY = ["year", "month", "day"]


def read_merged(folder: LoadFolder, table: str, columns: list[str]) -> DataFrame | None:
    """The table as of the last merge, or None before the first. The driver sees one row of the log for each day."""
    log = folder.read("merge_log", with_commit=True)
    days = log.groupBy(*DAY).agg(F.max_by(F.struct("commit", "stored"), "run").alias("last")).where("last.stored > 0").collect() if log is not None else []
    if not days:
        return None
    base = f"{folder.path}/{table}"
    paths = [f"{base}/year={r.year}/month={r.month}/day={r.day}/commit={r.last.commit}" for r in days]
    return folder.spark.read.option("basePath", base).parquet(*paths).select(*columns)


def merge_changes(folder: LoadFolder, table: str, changes: DataFrame, beside: dict[str, DataFrame] | None = None) -> int:
    """Merge `changes` into the table: new ids are inserted, and a stored row is replaced by a later modified one. Returns the run's number.

    `changes` has one row for each id, with modified_on, year, month and day, none of them null. `merge_log` gets a row for
    each day whose rows change: those inserted, those put in place of an older row wherever that lay, those that moved to
    another day, and all stored there afterwards. `beside` has other tables that belong to the run. Of the rows in place, only ids and times are read, except for changed days.
    """
    spark, columns, run = folder.spark, changes.columns, folder.next_run
    stored = read_merged(folder, table, columns)
    was = [F.col(c).alias(f"was_{c}") for c in ("modified_on", *DAY)]
    if stored is None:
        stored = changes.limit(0)
    path = work_dir(spark, "merge")
    new = changes.join(stored.select("id", *was).hint("merge"), "id", "left").where("was_modified_on is null or modified_on > was_modified_on")
    new.write.parquet(path)
    new = spark.read.parquet(path)
    same_day = F.struct(*DAY).eqNullSafe(F.struct(*[F.col(f"was_{c}").alias(c) for c in DAY]))
    put = new.select(*DAY, F.col("was_modified_on").isNull().cast("int").alias("inserted"), F.col("was_modified_on").isNotNull().cast("int").alias("replaced"),
                     F.lit(0).alias("moved_out"))
    moved = new.where(~same_day & F.col("was_modified_on").isNotNull()).select(
        *[F.col(f"was_{c}").alias(c) for c in DAY], F.lit(0).alias("inserted"), F.lit(0).alias("replaced"), F.lit(1).alias("moved_out"))
    counts = put.union(moved).groupBy(*DAY).agg(*[F.sum(c).alias(c) for c in ("inserted", "replaced", "moved_out")])
    changed = counts.select(*DAY)
    # ids grow with the table, so no task may hold all of them; days are few
    kept = stored.join(F.broadcast(changed), DAY, "left_semi").join(new.select("id").hint("merge"), "id", "left_anti").select(*columns)
    rows = kept.unionByName(new.select(*columns)).hint("rebalance", *DAY)  # a task sorts what it writes: a day, or a part of a large one
    before = stored.select(*DAY).join(changed, DAY, "left_semi").groupBy(*DAY).agg(F.count("*").alias("before"))
    # a replaced row that stays in its day takes nothing away; one from elsewhere adds to its new day
    stays = new.where(same_day).groupBy(*DAY).agg(F.count("*").alias("stays"))
    known = lambda c: F.coalesce(c, F.lit(0))
    log = counts.join(before, DAY, "left").join(stays, DAY, "left").select(
        F.lit(run).alias("run"), *DAY, "inserted", "replaced", "moved_out",
        (known("before") + F.col("inserted") + F.col("replaced") - known("stays") - F.col("moved_out")).alias("stored"))
    return folder.commit({table: rows, "merge_log": log, **(beside or {})}, feeds={table: ("parquet", DAY)})
