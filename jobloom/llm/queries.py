"""Queries that run each corpus operator on full tables from a data directory, returning hashes instead of text."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.llm.decontamination import flag_contamination
from jobloom.llm.embedding_dedup import group_similar_embeddings
from jobloom.llm.language_id import train_language_identifier
from jobloom.llm.near_dedup import SimilarityConfig, group_near_duplicates
from jobloom.llm.packing import pack_documents
from jobloom.llm.substring_dedup import remove_repeated_words
from jobloom.llm.suffix_dedup import remove_repeated_bytes
from jobloom.llm.toxicity import train_toxicity_model
from jobloom.sources.tables import table_location

TOXICITY_THRESHOLD = 0.3


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of the named input table."""
    return spark.read.parquet(table_location(spark, data_dir, table_name).path)


def tokenizer_file(tokenizer_dir: str | None = None) -> Path:
    """Return the path of the byte-level BPE vocabulary in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out() -> Column:
    """Flag documents in the 25% holdout split, whose labels must not be used for training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def _removed_length() -> Column:
    return F.aggregate(
        "repeats", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows and return each document's removed word count and remaining text hash."""
    deduped = remove_repeated_words(
        read_corpus_table(spark, data_dir, "documents"), window=20
    )
    return deduped.select(
        "doc_id",
        "n_words",
        _removed_length().alias("n_removed"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-byte substrings across documents and return removed byte counts and hashes of what remains."""
    deduped = remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=50
    )
    return deduped.select(
        "doc_id",
        "n_bytes",
        _removed_length().alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates, by a Jaccard similarity of 0.8 over shingles of four words."""
    return group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=4),
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group embeddings using a cosine similarity threshold of 0.9."""
    return group_similar_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    )
    scored = docs.select("doc_id", held_out(), model.score().alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag rejected predictions. Training excludes the holdout split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_language_identifier(docs.filter(~held_out()))
    predictions = model.with_verdicts(docs.select("doc_id", "text")).select(
        "doc_id", held_out(), "verdict.*"
    )
    return predictions.withColumnRenamed("lang", "lang_pred").drop("surprise")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report the closest match."""
    return flag_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the placement of each chunk."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pack_documents(
        docs, tokenizer_file(tokenizer_dir), capacity=2048, end_id=0, with_ids=False
    )
