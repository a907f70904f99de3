"""Multinomial naive Bayes classifier for the first domain level, trained on hashed tokens from labelled postings.

Training is a single aggregation and prediction is a projection. The model is a sparse count table that scales with
the number of training tokens rather than labels, so a noisy label column affects neither its schema nor its size bound.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.functions.placeholders import clean
from jobloom.operators.columns import conform_to_schema

# Serialize the scorer by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of buckets for feature hashing.
FEATURES = 1 << 14

# The model is shipped to executors with the job, so cap the number of training examples to bound its size.
MAX_EXAMPLES = 50_000

# Each token counts once per field. Title tokens get this weight because the title best predicts the domain.
TITLE_WEIGHT = 3
SMOOTHING = 0.1

# Reserved feature, counted once per example and used to compute the class priors.
_EXAMPLE_COUNT_FEATURE = FEATURES
_MAX_SCORES_PER_BATCH = 1 << 14


def _distinct_tokens(name: str) -> Column:
    text = F.lower(F.coalesce(clean(name), F.lit("")))
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}+#]+"), 0)
    )


def _hashed_features() -> Column:
    title_tokens = F.flatten(F.array_repeat(_distinct_tokens("title"), TITLE_WEIGHT))
    tokens = F.concat(
        title_tokens, *map(_distinct_tokens, ("skills", "industry", "description"))
    )
    return F.transform(tokens, lambda token: F.pmod(F.hash(token), F.lit(FEATURES)))


def train_domain_model(
    examples: DataFrame, label_col: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Train the model by counting the hashed title, skills, industry and description features per label.

    Inputs larger than ``max_examples`` are downsampled deterministically by the hash of ``global_key``.
    """
    key_hash = F.xxhash64("global_key")
    hash_cutoff = (
        examples.select(key_hash.alias("draw"))
        .orderBy("draw")
        .limit(max_examples)
        .agg(F.max("draw"))
        .scalar()
    )
    features = F.explode(
        F.array_append(_hashed_features(), _EXAMPLE_COUNT_FEATURE)
    ).alias("feature")
    sampled = examples.filter(key_hash <= hash_cutoff).select(
        F.col(label_col).alias("label"), features
    )
    return sampled.groupBy("label", "feature").count()


class _Scorer:
    """Naive Bayes scorer with sparse log probabilities: a baseline per label plus an offset per observed feature."""

    def __init__(self, counts: pa.Table):
        label_counts = counts.filter(
            pc.field("feature") == _EXAMPLE_COUNT_FEATURE
        ).sort_by("label")
        token_counts = counts.filter(
            pc.field("feature") != _EXAMPLE_COUNT_FEATURE
        ).sort_by("feature")
        self.names = label_counts["label"].combine_chunks()
        self.priors = np.log(label_counts["count"].to_numpy())
        self.label = pc.index_in(token_counts["label"], self.names).to_numpy()
        count = token_counts["count"].to_numpy()
        self.floor = np.log(
            SMOOTHING
            / (np.bincount(self.label, count, len(self.names)) + SMOOTHING * FEATURES)
        )
        self.gain = np.log1p(count / SMOOTHING)
        self.first = np.searchsorted(
            token_counts["feature"].to_numpy(), np.arange(FEATURES + 1)
        )

    def judge(self, features: pa.ListArray) -> pa.StructArray:
        feature_idx = features.flatten().to_numpy()
        row_idx = features.value_parent_indices().to_numpy()
        sizes = self.first[feature_idx + 1] - self.first[feature_idx]
        num_labels = len(self.names)
        entry_idx = np.repeat(
            self.first[feature_idx] - np.cumsum(sizes) + sizes, sizes
        ) + np.arange(sizes.sum())
        score_idx = np.repeat(row_idx, sizes) * num_labels + self.label[entry_idx]
        gains = np.bincount(
            score_idx, self.gain[entry_idx], len(features) * num_labels
        ).reshape(-1, num_labels)
        scores = self.priors + np.outer(features.value_lengths(), self.floor) + gains
        confidence = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        predictions = self.names.take(scores.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [predictions, confidence], ["predicted_domain", "confidence"]
        )


def predict_domains(postings: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_domain`` and ``confidence``. Both are null if the model had no training examples."""
    counts = model.toArrow()
    output_schema = "predicted_domain string, confidence double"
    if not len(counts):
        return conform_to_schema(postings, output_schema)
    scorer = _Scorer(counts)
    chunk_size = max(_MAX_SCORES_PER_BATCH // len(scorer.names), 1)

    @F.arrow_udf(output_schema)
    def predict(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                scorer.judge(batch.slice(start, chunk_size))
                for start in range(0, len(batch), chunk_size)
            ]
        )

    return postings.withColumn("_verdict", predict(_hashed_features())).select(
        *postings.columns, "_verdict.*"
    )
