"""Corpus jobs over whole stored tables: each takes ``(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vesseltrack.llm import bpe, clusters, embeddings, filters, jaccard, language, lm, mixing, pii, quality, topk


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A stored table, ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def fold(folds: int) -> Column:
    """Fold of a document by the checksum of its id; a null id counts as an empty one."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels outside the held-out fifth."""
    docs = read(spark, base_dir, "documents")
    model = quality.learn_quality(docs, read(spark, base_dir, "labels").where(fold(5) != 0))
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted")


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data spans of every document."""
    return pii.find_personal_data(read(spark, base_dir, "documents"))


def document_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learnt from the labelled ones outside the held-out third."""
    docs = read(spark, base_dir, "documents")
    found = language.identify_language(docs, language.learn_languages(docs.where(fold(3) != 1)))
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")


def token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of every document and the digest of their decoding."""
    return bpe.encode_documents(read(spark, base_dir, "documents"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document in a mix whose sources weigh 1, 2, 3 in turn."""
    docs = read(spark, base_dir, "documents")
    return mixing.mix_sources(docs, mixing.cycled_weights(docs)).drop("source")


def near_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate vectors over all embeddings."""
    return embeddings.near_vectors(read(spark, base_dir, "embeddings"))


def near_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share most of their word shingles."""
    return jaccard.near_copies(read(spark, base_dir, "documents"))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document, learnt outside the held-out fifth."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    return lm.score_documents(docs, "crc32(cast(coalesce(cast(doc_id AS string), '') AS binary)) % 5 <> 1")


def vector_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sixteen exact clusters of the embeddings with 64 components, after three rounds."""
    vectors = clusters.integer_vectors(read(spark, base_dir, "embeddings"), "embedding", 64, size=64)
    return clusters.cluster_vectors(vectors, clusters=16, rounds=3)


def highest_vector_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five highest inner products with all embeddings, for each fiftieth id."""
    return topk.highest_products(read(spark, base_dir, "embeddings"), "vec_id % 50 = 0")


def filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each text filter removes from each source, in every order of the filters."""
    rows = filters.failed_filters(read(spark, base_dir, "documents"), read(spark, base_dir, "labels"))
    return filters.filter_interactions(rows, "".join(filters.TEXT_FILTERS) + filters.REPEATED)
