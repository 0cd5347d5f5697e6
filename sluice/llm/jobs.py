"""Jobs over the corpus tables of a folder: each reads `<root>/<table>.parquet` and applies one operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import best_fit_packing, conversations, decontamination, hard_negatives, language_id, manifest, mixing, page_text, quality_classifier, quality_rules, simhash, slack_packing, voronoi_search
from sluice.llm.tokens import token_count, vocabulary_path
from sluice.llm.training import fold
from sluice.session import work_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, by a rule ensemble learned from labelled documents outside the held-out fifth."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    model = quality_classifier.learn(docs, labels.where(fold(F.col("doc_id"), 5) != 0))
    return quality_classifier.with_score(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def apply_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Base statistics of every document, and whether the base checks and the learned decision list keep it."""
    docs = _table(spark, root, "documents")
    rules = quality_rules.learn(docs, _table(spark, root, "labels"))
    return quality_rules.with_verdict(docs.select("doc_id", "text"), rules).select(
        "doc_id", "stats.*", "base_failed", "kept")


def find_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document: three-word shingles, two bits apart at most."""
    return simhash.near_duplicates(_table(spark, root, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector, over all others, exactly."""
    vectors = _table(spark, root, "embeddings").where(voronoi_search.usable(F.col("embedding"))).select(
        "vec_id", voronoi_search.quantized(F.col("embedding")).alias("v"), (F.col("vec_id") % 50 == 0).alias("is_query"))
    return voronoi_search.top_k(vectors)


def pack_with_least_slack(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token sequences of 2,048 ids: where each part of a document lies, with a checksum of its ids."""
    parts = slack_packing.pack(_table(spark, root, "documents"), vocabulary_path())
    return parts.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_matrices(spark: SparkSession, root: str) -> DataFrame:
    """All documents as rows of a token-id matrix, 2,048 wide, with segment ends and positions."""
    return best_fit_packing.matrices(_table(spark, root, "documents"), vocabulary_path())


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, by centroids learned from the documents outside the held-out third."""
    docs = _table(spark, root, "documents")
    model = language_id.learn(docs.where(fold(F.col("doc_id"), 3) != 1))
    return language_id.with_language(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "lang_pred", "score", "rejected")


def extract_page_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    return page_text.with_main_text(_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def format_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Every logged conversation that doesn't begin a longer one, as chat-formatted text."""
    return conversations.formatted(_table(spark, root, "conversations"))


#: Shares that a mix aims at: half of it in English, and the large crawl no more than the other sources together.
MIX = {"lang": {"en": 3.0}, "domain": {"crawl": 1.0, "collections": 1.0}}


def source_domain() -> Column:
    """The domain of a document: the large crawl, or one of the smaller collections."""
    return F.when(F.col("source") == "src0", "crawl").otherwise("collections")


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """As many tokens as the corpus has, mixed to target weights: each document taken, once for each epoch that takes it."""
    path = work_dir(spark, "document-sizes")
    _table(spark, root, "documents").select("doc_id", source_domain().alias("domain"), "lang", "source", token_count(F.col("text"), vocabulary_path()).alias("tokens")).write.parquet(path)
    return mixing.mixed(spark.read.parquet(path), F.col("domain"), MIX, F.col("tokens"))


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document lie in passages of the benchmark, and a digest of the items they come from."""
    found = decontamination.with_hits(_table(spark, root, "documents").select("doc_id", "text"), _table(spark, root, "benchmark"))
    items = F.array_join(F.array_sort(F.transform("hits.items", lambda x: x.cast("string"))), ",")
    return found.select("doc_id", "hits.n_words", "hits.n_hit", F.size("hits.items").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), (F.col("hits.n_hit") > 0).alias("contaminated"))


def prove_documents(spark: SparkSession, root: str) -> DataFrame:
    """Merkle manifest of all documents, and whether each document's proof still gives the root.

    In a fifth of the documents, chosen by id, the text's capital letters are made small before the check, which has to notice it.
    """
    docs = _table(spark, root, "documents")
    digest = lambda text: manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.when(fold(F.col("doc_id"), 5) == 0, digest(small))
    rows = docs.select("doc_id", "source", digest(F.col("text")).alias("leaf"), changed.alias("changed"))
    proved = manifest.with_proofs(rows, "source", "leaf", ["doc_id"])
    beside = F.array_join(F.transform("proof", lambda level: F.concat(level["before"], level["after"])), "")
    return proved.select("row.doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"),
                         manifest.folded(F.coalesce("row.changed", "leaf"), F.col("proof")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def mine_hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every hundredth embedding. A seventh of the labels are shifted by one, as a mislabelled table has them."""
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _table(spark, root, "embeddings").where(voronoi_search.usable(F.col("embedding"))).select(
        "vec_id", shifted.alias("label"), voronoi_search.quantized(F.col("embedding")).alias("v"), (F.col("vec_id") % 100 == 0).alias("is_anchor"))
    return hard_negatives.mined(vectors).select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")
