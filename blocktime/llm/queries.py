"""Predefined queries that take ``(spark, data_dir)`` and apply each operator to a full table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, sha2, size

from blocktime.llm.bpe import Vocabulary, round_trip
from blocktime.llm.corpus import assign_fold, read_corpus_table
from blocktime.llm.exact_dedup import find_exact_duplicates
from blocktime.llm.language import fit_language_profiles, identify_languages
from blocktime.llm.lsh_forest import LSHForest
from blocktime.llm.mixing import mix_sources, compute_sampling_rates
from blocktime.llm.near_dedup import find_near_duplicates
from blocktime.llm.neighbours import build_index, find_nearest_neighbours
from blocktime.llm.quality import fit_quality_model, score_quality
from blocktime.llm.shingles import ShingleSimilarity
from blocktime.llm.substring_dedup import remove_duplicate_substrings
from blocktime.llm.toxicity import (
    fit_toxicity_model,
    grade_by_density,
    sample_examples,
    score_toxicity,
    select_terms,
)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    neighbours = find_nearest_neighbours(
        build_index(vectors), vectors.filter(col("vec_id") % 50 == 0)
    )
    return neighbours.orderBy("query_id", "rank")


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 100-byte substrings that have occurred earlier."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.85 on three-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(
        docs, LSHForest(ShingleSimilarity(words=3, threshold=0.85))
    ).drop("row_key")


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's severity from 0 to 3. Labels are binary, so grades use term density."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").withColumnRenamed(
        "toxic", "grade"
    )
    examples = sample_examples(docs, labels)
    terms = select_terms(examples)
    model = fit_toxicity_model(grade_by_density(examples, terms), terms)
    return score_toxicity(docs, model).select(
        "doc_id", "toxic", "p_toxic", "grade", "severity"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return round_trip(docs, Vocabulary.load()).select(
        "doc_id",
        expr("octet_length(packed_ids) DIV 4").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one that is kept from its group of exact duplicates."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents")).drop(
        "row_key"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mix_sources(docs, compute_sampling_rates(docs))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language using profiles fitted on a 75% training split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    docs = docs.withColumn("held_out", assign_fold(4).eqNullSafe(2))
    profiles = fit_language_profiles(docs.filter("NOT held_out"))
    return identify_languages(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of a 20% holdout."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = assign_fold(5).eqNullSafe(0)
    positives = (
        read_corpus_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .filter(~held_out)
    )
    scored = score_quality(docs, fit_quality_model(docs, positives))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
