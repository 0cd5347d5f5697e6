"""Writing one staged alert load: the table, rejections, notices, counts and the history of inputs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators import alerts as A
from sluice.sinks.load_folder import LoadFolder
from sluice.sinks.name_numbers import numbered, with_ids

#: What was taken into an alert table: landed files and archived objects. A reload forgets both.
HISTORIES = ("history_file_path", "history_object_key")


def write_alert_load(source: DataFrame, stage: Callable[[DataFrame], A.AlertLoad], key: str, out: str, replaces: bool = False,
                     transform: Callable[[DataFrame], DataFrame] | None = None) -> LoadFolder:
    """Load what is new in `source` into the tables of `out`, from one parse of it by `stage`.

    Each input file or object, which `key` names, is taken once: `history_<key>` has those of earlier runs, with the run and
    their lines by outcome, also of files without a loadable line. A load that replaces takes everything, in place of all earlier
    runs. Ids are made from the number that an input has in `numbers_<key>`, which a reload keeps, and the line. `transform` gets the rows of the alert table before they are written, and returns rows with the same columns.

    The staged rows are persisted without their VARIANT columns (only what the outputs need), so the input is parsed once; a
    lost executor simply recomputes its partitions from the source.
    """
    folder = LoadFolder(source.sparkSession, out)
    names = source.select(key).distinct()
    numbers = numbered(names if replaces else folder.untaken(names, key, f"history_{key}"), f"{folder.path}/numbers_{key}")
    load = stage(with_ids(source, numbers, key, "line_no" if "line_no" in source.columns else None))
    version, _ = A.schema_version(F.col("alert"))
    kinds = F.array_compact(F.array(
        F.when(A.J.is_object(F.col("record")) & (version == "unknown"), F.lit("unknown_schema")),
        F.when(A.J.is_object(F.col("record")) & A.flatten_problem(F.col("alert")), F.lit("flatten_error")),
    ))
    keep = [*load.keys, "status", "column_name", "reason",
            F.when(F.col("status") == "rejected", F.col("record_text")).alias("original"),
            *A.TABLE_COLUMNS, kinds.alias("_notice_kinds")]
    staged, status = load.staged.select(*keep).persist(StorageLevel.MEMORY_AND_DISK), F.col("status")
    table = staged.where(status == "loaded").select(*A.TABLE_COLUMNS)
    counts = [F.count_if(status == s).alias(s) for s in ("loaded", "skipped", "rejected")]
    try:
        folder.commit({
            "table": table if transform is None else transform(table).select(*A.TABLE_COLUMNS),
            "rejections": staged.where(status == "rejected").select(*load.keys, "column_name", "reason", "original"),
            "notices": staged.select(*load.keys, F.explode("_notice_kinds").alias("kind"), F.col("payload_json").alias("payload")),
            "load_counts": staged.agg(*counts, F.count(F.lit(1)).alias("total"), F.current_timestamp().alias("written_at")),
            f"history_{key}": staged.groupBy(key).agg(
                F.lit(folder.next_run).alias("load_run"), F.count(F.lit(1)).alias("lines"), *counts, F.current_timestamp().alias("loaded_at")),
        }, replaces, empties=tuple(h for h in HISTORIES if replaces and h != f"history_{key}"))
    finally:
        staged.unpersist()
    return folder
