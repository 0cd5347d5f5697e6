"""From raw documents to packed training sequences, one stage after another.

Each stage takes the session, the documents that the stages before it kept and the folder of tables, and returns
a DataFrame. Between stages the documents are written to the shared work folder, so a failure costs one stage.
All but the last stage return the columns of `documents`.

    from corpus_pipeline import run
    run(spark, "/data/landed").write.parquet("/shared/packed")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import jobs, mixing, quality_classifier, quality_rules, simhash, slack_packing
from sluice.llm.tokens import token_count, vocabulary_path
from sluice.session import work_dir

#: Documents with a lower quality score go.
LEAST_SCORE = 0.3


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the rule ensemble, learned from the labelled ones, takes for low quality."""
    model = quality_classifier.learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_classifier.with_score(docs, model, "quality_score").where(F.col("quality_score") >= LEAST_SCORE).drop("quality_score")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the base checks or meet a rule of the decision list.

    The list is learned from all labelled documents, as most bad ones are gone from `docs` by now.
    """
    rules = quality_rules.learn(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_rules.with_verdict(docs, rules).where("kept").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group with nearly the same fingerprint."""
    return simhash.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mixes as many tokens as there are to the target weights; documents of short sources return up to four times."""
    return mixing.mixed(docs, jobs.source_domain(), jobs.MIX, token_count(F.col("text"), vocabulary_path())).drop("epoch")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in sequences of one length: a row for each part of a document."""
    return slack_packing.pack(docs, vocabulary_path())


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_quality_rules),
    ("SimHash near-dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to `documents` and returns what the last one made."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        path = work_dir(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
