"""Corpus jobs over a data folder with the tables documents, labels, benchmark
and embeddings. Each takes the session and the folder and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.bpe import encode_texts
from tripmart.llm.clustering import cluster_vectors, fingerprint
from tripmart.llm.contamination import find_contamination
from tripmart.llm.labelled import remainder
from tripmart.llm.language_model import score_texts
from tripmart.llm.licenses import scan_licenses
from tripmart.llm.near_duplicates import near_duplicates
from tripmart.llm.packing import pack_documents
from tripmart.llm.quality import fit_quality, score_quality
from tripmart.llm.repeats import remove_repeats
from tripmart.llm.sharding import assign_shards
from tripmart.llm.similar_vectors import similar_vectors
from tripmart.llm.toxicity import fit_toxicity, with_toxicity


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from two thirds of the labels."""
    docs, held_out = _table(spark, data_dir, "documents"), remainder("doc_id", 3) == 1
    model = fit_quality(docs, _table(spark, data_dir, "labels"), ~held_out)
    scores = score_quality(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold test items, with the items."""
    return find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 words or more that
    occur earlier, as counts and a fingerprint."""
    kept = remove_repeats(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of every document, exact and with typing errors."""
    found = scan_licenses(_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", "n_words", F.col("n_exact").alias("n_base"), "first_word", "last_word",
        F.array_join("exact_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score", "spans",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document, by models of nine tenths of them."""
    held_out = remainder("doc_id", 10) == 0
    scores = score_texts(_table(spark, data_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document's token ids and of their decoding."""
    encoded = encode_texts(_table(spark, data_dir, "documents"))
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels."""
    docs, held_out = _table(spark, data_dir, "documents").select("doc_id", "text"), remainder("doc_id", 5) == 0
    scores = with_toxicity(docs, fit_toxicity(docs, _table(spark, data_dir, "labels"), ~held_out), score_column="score")
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard among 24, and where one more shard would put it."""
    return assign_shards(_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their 4-word shingles."""
    return near_duplicates(_table(spark, data_dir, "documents"), shingle=4)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.95 or more."""
    return similar_vectors(_table(spark, data_dir, "embeddings"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row for each piece."""
    pieces = pack_documents(_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in 16 clusters, by three rounds of exact k-means."""
    placed = cluster_vectors(_table(spark, data_dir, "embeddings"))
    return placed.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", fingerprint("centroid").alias("centroid_sha256"))
