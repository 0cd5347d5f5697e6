"""Labelled rows to learn from: a bounded sample, chosen by id so that every run takes the same rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How many labelled documents a classifier learns from at most, up to chance: each is taken with the same probability.
SAMPLE_ROWS = 20_000


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo `folds`. A null id is in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0)).cast("int")


def taken(doc_id: Column, share: float) -> Column:
    """True for about `share` of ids, spread evenly by hash."""
    return F.pmod(F.xxhash64(F.lit("sample"), doc_id), F.lit(1 << 30)) < int(min(1.0, share) * (1 << 30))


def labelled(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """Documents with their 0/1 `label`, about `rows` of them at most.

    The sample's ids and labels are what is broadcast, so the documents are scanned in place and never
    shuffled. Null labels and ids take no part. An id labelled more than once counts once, by its lowest label.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    share = rows / max(known.count(), 1)
    sample = known.where(taken(F.col("doc_id"), share)).groupBy("doc_id").agg(F.min(label).alias("label"))
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
