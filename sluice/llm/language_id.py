"""Language identification by nearest centroid over character n-grams.

A text becomes a vector of hashed runs of one to three letters, weighted by TF-IDF and scaled to length one. Each
language has several centroids, found by clustering, so that different kinds of text in it have one each. The
prediction is the language of the centroid with the highest cosine; a text farther from it than nearly
all texts it was made of is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import work_dir

#: Length of vectors; documents to learn from in each language, up to chance; centroids for each language.
BUCKETS, PER_LANGUAGE, CENTROIDS = 8192, 400, 3
UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def grams(text: str) -> np.ndarray | None:
    """How often each bucket's n-grams occur in the whole text, or None if it has no letter. Case doesn't matter.

    Everything between letters counts as one space.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    letter = _letters()[codes]
    if not letter.any():
        return None
    kept = letter.copy()
    kept[1:] |= letter[:-1]  # a letter, or the first character after one
    codes = np.concatenate([[32], np.where(letter, codes, 32)[kept], [32]]).astype(np.uint32)
    found, mixed = np.zeros(BUCKETS, np.int64), np.zeros(len(codes), np.uint32)
    for n in range(3):
        mixed = mixed[:len(codes) - n] * np.uint32(0x01000193) + codes[n:] + np.uint32(n)
        found += np.bincount((mixed * np.uint32(0x9E3779B1)) >> np.uint32(19), minlength=BUCKETS)
    return found


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.log1p(counts) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)


def clustered(x: np.ndarray, most: int = CENTROIDS, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of unit vectors by cosine, and the cosine that all but one in a hundred members reach.

    Starts from the mean and then from the vectors farthest from what there is, so the result is always the same.
    """
    centres = x.mean(0, keepdims=True)
    while len(centres) < min(most, len(x)):
        centres = np.vstack([centres, x[(x @ centres.T).max(1).argmin()]])
    for _ in range(rounds):
        own = (x @ centres.T).argmax(1)
        centres = np.vstack([x[own == i].mean(0) for i in range(len(centres)) if (own == i).any()])
        centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    near = x @ centres.T
    own = near.argmax(1)
    reach = [np.quantile(near[own == i, i], 0.01) if (own == i).any() else 1.0 for i in range(len(centres))]
    return centres, np.array(reach)


class Centroids:
    """What was learned: one row of `vectors` for each centroid, with its language and the cosine its members reach."""

    def __init__(self, languages: list[str], vectors: np.ndarray, reach: np.ndarray, idf: np.ndarray) -> None:
        self.languages, self.vectors, self.reach, self.idf = languages, vectors, reach, idf

    def predict(self, texts: Iterable[str | None]) -> Iterator[tuple[str, float, bool]]:
        """Language, cosine and whether it is rejected, for each text."""
        for some in batched(texts, 128, strict=False):
            found = [grams(t) if t else None for t in some]
            known = [x for x in found if x is not None]
            near = iter(_vectors(np.array(known), self.idf) @ self.vectors.T if known and self.languages else [])
            for x in found:
                if x is None or not self.languages:
                    yield UNDETERMINED, 0.0, True
                else:
                    best = (row := next(near)).argmax()
                    yield self.languages[best], float(min(max(row[best], 0.0), 1.0)), bool(row[best] < self.reach[best])


def learn(docs: DataFrame, per_language: int = PER_LANGUAGE) -> Centroids:
    """Learns from `text` and `lang` of about `per_language` documents in each language; null ones take no part.

    Vectors are made and clustered in Spark tasks, one language in each. The driver gets the centroids, whose number
    follows that of the languages and not that of the documents.
    """
    spark, known = docs.sparkSession, docs.select("doc_id", "lang", "text").where("lang is not null and text is not null")
    sizes = known.groupBy("lang").count().collect()
    share = F.lit(0.0)
    for r in sizes:
        share = F.when(F.col("lang") == r["lang"], F.lit(min(1.0, per_language / r["count"]))).otherwise(share)
    sample = known.where(F.pmod(F.xxhash64(F.lit("language"), "doc_id"), F.lit(1 << 30)) < share * (1 << 30)).withColumn(
        "doc_id", F.coalesce("doc_id", F.lit(-1)))  # pandas would turn ids beside a null into floats

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [(lang, doc_id, x) for lang, doc_id, t in zip(rows["lang"], rows["doc_id"], rows["text"], strict=True)
                     if (x := grams(t)) is not None]
            if found:
                yield pd.DataFrame({"lang": [f[0] for f in found], "doc_id": [f[1] for f in found],
                                    "bucket": [np.flatnonzero(f[2]) for f in found], "n": [f[2][f[2] > 0] for f in found]})

    path = work_dir(spark, "language-grams")
    sample.mapInPandas(count, "lang string, doc_id long, bucket array<int>, n array<int>").write.parquet(path)
    counted = spark.read.parquet(path)
    total, having = counted.count(), np.zeros(BUCKETS)
    for r in counted.select(F.explode("bucket").alias("bucket")).groupBy("bucket").count().collect():
        having[r["bucket"]] = r["count"]
    idf = np.log((1 + total) / (1 + having)) + 0.1

    def cluster(rows: pd.DataFrame) -> pd.DataFrame:
        x = np.zeros((len(rows), BUCKETS))
        for i, (bucket, n) in enumerate(zip(rows["bucket"], rows["n"], strict=True)):
            x[i, bucket] = n
        centres, reach = clustered(_vectors(x[np.argsort(rows["doc_id"], kind="stable")], idf))
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centre": list(centres), "reach": reach})

    found = counted.groupBy("lang").applyInPandas(cluster, "lang string, centre array<float>, reach double").orderBy("lang", "reach").collect()
    return Centroids([r["lang"] for r in found], np.array([r["centre"] for r in found], np.float32).reshape(-1, BUCKETS),
                     np.array([r["reach"] for r in found]), idf)


def with_language(docs: DataFrame, model: Centroids) -> DataFrame:
    """doc_id, lang_pred, score (the cosine, 0 to 1) and rejected of every document, from its whole text.

    Null texts and texts without a letter are `und`, with score 0. Nothing is shuffled.
    """

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pa.Array) -> pa.Array:
        found = list(model.predict(t.as_py() for t in texts))
        return pa.StructArray.from_arrays([pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))],
                                          ["lang_pred", "score", "rejected"])

    return docs.select("doc_id", predict.asNondeterministic()("text").alias("found")).select("doc_id", "found.*")
