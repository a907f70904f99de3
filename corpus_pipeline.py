"""Corpus pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one, and all but the last preserve the ``documents`` schema. Each
stage's output is written to the session's shared directory before the next stage reads it, so losing an executor
only requires recomputing the current stage.

All stages process texts of any length without truncation and return an empty result for empty input. All but the
last pass extra columns through unchanged, including their nulls, regardless of column name.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.functions.text import column
from jobloom.llm.decontamination import drop_contaminated
from jobloom.llm.language_id import train_language_identifier
from jobloom.llm.near_dedup import drop_near_duplicates
from jobloom.llm.packing import pack_documents
from jobloom.llm.queries import read_corpus_table, tokenizer_file
from jobloom.llm.suffix_dedup import remove_repeated_bytes
from jobloom.sources.scratch import new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the document labels and drop documents that match no known language.

    Texts that are null or contain no letters are always dropped. If no document is labelled, that is the only filter.
    Rows with a null label or id are classified normally, and duplicate rows are kept or dropped together.
    """
    identifier = train_language_identifier(docs)
    if not identifier.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    prediction_col = f"verdict_{uuid4().hex}"
    return (
        identifier.with_verdicts(docs, prediction_col)
        .filter(~F.col(prediction_col).rejected)
        .drop(prediction_col)
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of near-duplicates (similarity threshold 0.8 over five-word shingles).

    Rows with a null id or a null or blank text never match and are kept. Rows that share an id are kept or dropped
    together.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50 bytes or more that occur in an earlier document, dropping documents this empties.

    ``n_chars`` is recomputed. Null texts become empty strings, and texts that were already empty are kept. Rows that
    share an id are not deduplicated against each other.
    """
    passthrough_cols = [column(name) for name in docs.columns if name != "text"]
    deduped_df = remove_repeated_bytes(docs, carry=F.struct(*passthrough_cols)).filter(
        "size(repeats) = 0 OR text != ''"
    )
    updated_cols = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return deduped_df.select(
        [
            updated_cols.get(name, F.col("carried")[name]).alias(name)
            for name in docs.columns
        ]
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Null and empty texts are kept. Each row is checked on its own text, even if its id is null or duplicated.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document chunk and its position in a 2,048-token sequence.

    A null or empty text yields only the end-of-text token. Every row is packed, even if its id is null or duplicated,
    and chunks of equal length are placed in id order. Other columns are dropped.
    """
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to ``<out_dir>/<stage name>``."""
    out_dir = out_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out_dir}/{name}")
        docs = spark.read.parquet(f"{out_dir}/{name}")
    return docs
