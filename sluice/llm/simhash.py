"""SimHash near-duplicates: one fingerprint for each text, and an exact search for fingerprints that differ in few bits.

Different fingerprints are laid out in tiles. A tile holds fingerprints with the same number of ones in each
part of their bits. Two fingerprints within the radius can't differ by more than the radius in these counts,
summed over the parts, so most pairs of tiles are never compared. The others are compared whole, by exclusive-or and bit
counts in numpy. Equal fingerprints are one entry from the start, however many texts share them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.components import components
from sluice.session import work_dir

SHINGLE_WORDS, RADIUS = 3, 2
#: Parts of the 64 bits whose ones are counted for tiles. More parts skip more pairs and copy tiles more often.
PARTS = 4
#: Fingerprints in one tile at most; fuller tiles become several.
TILE_ROWS = 2048


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as an unsigned 64-bit number.

    A to Z are lower-cased. Words end at space and the control characters 9 to 13. Each shingle of so many
    words, repeats included, votes with its XXH64 (seed 42) on every bit; a bit is 1 if over half the votes are. A
    shorter text is one shingle, and a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])[: len(words) - size + 1].tolist()
    ends, digest, ones = (ends[size - 1:] - 1).tolist(), xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), 1 << 16):  # a slice at a time, so that memory doesn't follow a text's length
        votes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[at:at + (1 << 16)], ends[at:at + (1 << 16)], strict=True)],
                         dtype="<u8")
        ones += np.unpackbits(votes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, a hash of `text`, and its fingerprint as the signed long with the same bits."""

    @F.arrow_udf("long")
    def bits(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), bits("text").alias("bits"))


def _forest(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Those of the links (a[i], b[i]) that join what earlier ones leave apart: as connected, and never more than nodes."""
    top: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := top.get(x, x)) != x:
            top[x] = x = top.get(up, up)
        return x

    kept = []
    for x, y in zip(a.tolist(), b.tolist(), strict=True):
        p, q = root(x), root(y)
        if p != q:
            top[p] = q
            kept.append((x, y))
    return kept


def near_links(tiles: pd.DataFrame, radius: int) -> pd.DataFrame:
    """Links within and between the pairs of tiles in the rows (left, right: arrays of fingerprints), thinned to forests."""
    a, b = [], []
    for x, y in zip(tiles["left"], tiles["right"], strict=True):
        hits = [[], []]
        for at in range(0, len(x), 256):
            i, j = np.nonzero(np.bitwise_count(x[at:at + 256, None] ^ y[None, :]) <= radius)
            hits[0].append(x[at:at + 256][i])
            hits[1].append(y[j])
        for p, q in _forest(np.concatenate(hits[0]), np.concatenate(hits[1])):
            a.append(p)
            b.append(q)
    return pd.DataFrame({"a": np.array(a, np.int64), "b": np.array(b, np.int64)})


def _links(fingerprints: DataFrame, radius: int, parts: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints (distinct `bits`) within the radius of each other."""
    width = 64 // parts
    mask = (1 << width) - 1
    counts = F.array(*[F.bit_count(F.shiftrightunsigned("bits", width * i).bitwiseAND(F.lit(mask))).cast("int") for i in range(parts)])
    # how far a neighbouring tile's counts may lie; of two opposite steps one is enough
    steps = [s for s in product(range(-radius, radius + 1), repeat=parts) if sum(map(abs, s)) <= radius and s >= (0,) * parts]
    counted = fingerprints.withColumn("counts", counts)
    pieces = counted.groupBy("counts").agg((F.count("*") / TILE_ROWS).cast("int").alias("more"))
    tiles = (counted.join(pieces, "counts")
             .withColumn("piece", F.pmod(F.xxhash64("bits"), F.col("more") + 1))
             .groupBy("counts", "piece").agg(F.collect_list("bits").alias("bits")))
    near = tiles.select(F.explode(F.array(*[F.array(*map(F.lit, s)) for s in steps])).alias("step"), "*").select(
        F.zip_with("counts", "step", lambda a, b: a + b).alias("counts"), F.col("counts").alias("own"),
        F.col("piece").alias("own_piece"), F.col("bits").alias("left"))
    pairs = near.join(tiles.withColumnRenamed("bits", "right"), "counts").where("own != counts or own_piece <= piece")
    return pairs.select("left", "right").mapInPandas(
        lambda batches: (near_links(rows, radius) for rows in batches), "a long, b long")


def _grouped(docs: DataFrame, shingle_words: int, radius: int, parts: int) -> DataFrame:
    """`with_fingerprint` of every document with its group: `component`, a fingerprint in it, and component_id."""
    path = work_dir(docs.sparkSession, "fingerprints")
    with_fingerprint(docs, shingle_words).write.parquet(path)
    all_bits = docs.sparkSession.read.parquet(path)
    classes = all_bits.groupBy("bits").agg(F.min("doc_id").alias("low"))
    found = components(_links(classes.select("bits"), radius, parts))
    members = classes.join(found, F.col("bits") == F.col("node"), "left").select(
        "bits", "low", F.coalesce("component", "bits").alias("component"))
    lowest = members.groupBy("component").agg(F.min("low").alias("component_id"))
    return all_bits.join(members.join(lowest, "component").select("bits", "component", "component_id"), "bits")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS, parts: int = PARTS) -> DataFrame:
    """doc_id, bits (the fingerprint) and component_id of every document.

    Documents are linked if their fingerprints differ in at most `radius` bits. component_id is the smallest
    doc_id that a document reaches over links, its own included. Null and empty texts have fingerprint 0 and are linked
    like any others. Repeated ids stay repeated. Columns other than doc_id and text are ignored.
    """
    return _grouped(docs, shingle_words, radius, parts).select("doc_id", "bits", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """`docs` with one row of each group of near-duplicates: the one with the smallest doc_id.

    A row without an id stays only where its whole group has none. Where different texts share an id, each is judged
    by itself, and of repeated rows one stays.
    """
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "kept-documents")
    same = _grouped(docs, shingle_words, radius, PARTS).groupBy("component", "doc_id", "text_hash").agg(F.count("*").alias("copies"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "copies"))
    same.groupBy("component").agg(first.alias("first")).select(
        F.col("first.doc_id").alias("kept_id"), F.col("first.text_hash").alias("kept_hash"), "first.copies").write.parquet(path)
    kept = spark.read.parquet(path)
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id"), F.xxhash64("text").alias("own_hash"))
    this = F.col("own_id").eqNullSafe(F.col("kept_id")) & (F.col("own_hash") == F.col("kept_hash"))
    # only repeated rows, few as a rule, are shuffled to leave one of them
    once = rows.join(kept.where("copies = 1"), this, "left_semi")
    repeated = rows.join(kept.where("copies > 1"), this, "left_semi").dropDuplicates(["own_id", "own_hash"])
    return once.union(repeated).select("row.*")
