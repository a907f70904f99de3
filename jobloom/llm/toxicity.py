"""Toxicity scoring with a linear classifier trained by weak supervision.

1. Voters (labeling functions) are handwritten word lists and patterns, plus lexicons mined from any labeled texts.
2. The voters are applied to every document. Only the count of each distinct vote bitmask is collected to the
   driver, where the label model estimates the voters' accuracies and correlations.
3. The label model's posterior assigns soft labels to a sample of the corpus. Terms associated with those labels
   become the features of a logistic regression. The training set is augmented with copies that mask the voters'
   own words, so the classifier generalizes beyond them.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.llm.label_model import LabelModel
from jobloom.llm.terms import NO_TERMS, TermBatch, select_discriminative_terms
from jobloom.llm.texts import map_texts, text_bytes
from jobloom.llm.voters import (
    Voter,
    build_mined_voters,
    build_vocabulary,
    vote,
    build_rule_based_voters,
)
from jobloom.session import configure_arrow_batch_size
from jobloom.sources.scratch import cached, checkpoint

# Bounds the number of distinct vote bitmasks collected to the driver.
MAX_VOTERS = 18

_L2_PENALTY = 0.3
_TRAINING_STEPS = 600


def _extract_features(
    vocabulary: np.ndarray, texts: list[bytes], hidden: np.ndarray = NO_TERMS
) -> pa.ListArray:
    """Return each text's length-normalized term frequencies. An occurrence has weight 1 in a 100-word text."""
    term_batch = TermBatch(texts)
    text_idx, term_idx, term_freq = term_batch.uses(vocabulary, hidden)
    values = term_freq * np.sqrt(120 / (term_batch.word_counts[text_idx] + 20))
    entries = pa.StructArray.from_arrays(
        [term_idx.astype(np.int32), values.astype(np.float32)], ["term", "value"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text_idx, np.arange(len(texts) + 1)), entries
    )


class _DesignMatrix:
    """A sparse feature matrix. The weight vector holds one weight per term, a weight shared by all terms, then the bias."""

    def __init__(self, features: pa.ListArray):
        self.rows = len(features)
        self.row = features.value_parent_indices().to_numpy()
        self.term, self.value = (
            field.to_numpy() for field in features.flatten().flatten()
        )

    def predict(self, weights: np.ndarray) -> np.ndarray:
        margin = (
            np.bincount(
                self.row, self.value * (weights[self.term] + weights[-2]), self.rows
            )
            + weights[-1]
        )
        return np.exp(-np.logaddexp(0, -margin))

    def fit(self, labels: np.ndarray, num_terms: int) -> np.ndarray:
        """Fit an L2-regularized logistic regression to soft labels using Adam-style gradient descent."""
        weights = np.append(np.zeros(num_terms + 1), -2.0)
        penalty = np.append(np.full(num_terms + 1, _L2_PENALTY), 0)
        first_moment = second_moment = 0
        for step in range(1, _TRAINING_STEPS + 1):
            error = self.predict(weights) - labels
            term_gradient = np.bincount(
                self.term, self.value * error[self.row], num_terms
            )
            gradient = (
                np.append(term_gradient, [term_gradient.sum(), error.sum()])
                + penalty * weights
            )
            first_moment = 0.9 * first_moment + 0.1 * gradient
            second_moment = 0.99 * second_moment + 0.01 * gradient**2
            weights -= (
                0.2
                * (1 - step / _TRAINING_STEPS)
                * first_moment
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
        return weights


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier, with the voters and label model used to train it."""

    voters: list[Voter]
    label_model: LabelModel
    vocabulary: np.ndarray
    weights: np.ndarray

    def score(self, text_col: Column | str = "text") -> Column:
        """Return the probability that each text is toxic. Texts are not truncated, and null is treated as empty."""
        return map_texts(
            lambda texts: pa.array(
                _DesignMatrix(_extract_features(self.vocabulary, texts)).predict(
                    self.weights
                )
            ),
            "double",
            text_col,
        )


def _sample_examples(
    docs: DataFrame, labels: DataFrame | None, limit: int
) -> DataFrame:
    """Sample up to ``limit`` distinct corpus texts and up to ``limit`` labeled texts, deterministically by hash."""
    texts = docs.select("doc_id", text_bytes())
    text_hash = F.xxhash64("text").alias("draw")
    cutoff = (
        texts.select(text_hash)
        .distinct()
        .orderBy("draw")
        .limit(limit)
        .agg(F.max("draw"))
        .first()[0]
    )
    if labels is None:
        texts = texts.withColumn("label", F.lit(None).cast("double"))
    else:
        doc_labels = (
            labels.groupBy("doc_id")
            .agg(F.avg(F.col("toxic").cast("double")).alias("label"))
            .dropna()
        )
        texts = texts.join(
            F.broadcast(doc_labels.orderBy(F.xxhash64("doc_id")).limit(limit)),
            "doc_id",
            "left",
        )
    sampled = texts.filter(F.col("label").isNotNull() | (text_hash <= F.lit(cutoff)))
    return checkpoint(sampled.groupBy("text").agg(F.avg("label").alias("label")))


def _fit_label_model(
    docs: DataFrame, labeled: DataFrame, vote_mask: Column, num_voters: int
) -> LabelModel:
    corpus_votes = docs.select(vote_mask, F.lit(None).cast("double").alias("label"))
    label = F.col("label")
    agg_exprs = [
        F.count_if(label.isNull()),
        F.zeroifnull(F.sum(label)),
        F.zeroifnull(F.sum(1 - label)),
    ]
    counts = (
        corpus_votes.union(labeled.select(vote_mask, label))
        .groupBy("ballot")
        .agg(*agg_exprs)
        .toArrow()
    )
    return LabelModel.fit(
        num_voters, *(column.to_numpy() for column in counts.sort_by("ballot").columns)
    )


def _fit_classifier(
    training_data: DataFrame, vocabulary: np.ndarray, voter_terms: np.ndarray
) -> np.ndarray:
    """Fit on the examples, plus a copy with ``voter_terms`` masked wherever that removes some but not all features."""
    unmasked, masked = (
        map_texts(
            partial(_extract_features, vocabulary, hidden=masked_terms),
            "array<struct<term: int, value: float>>",
        )
        for masked_terms in (NO_TERMS, voter_terms)
    )
    features = training_data.select(
        F.xxhash64("text").alias("draw"),
        "label",
        unmasked.alias("whole"),
        masked.alias("masked"),
    )
    masked_copy = F.when(
        F.size("masked").between(1, F.size("whole") - 1), F.col("masked")
    )
    augmented = F.posexplode(F.array_compact(F.array("whole", masked_copy))).alias(
        "view", "features"
    )
    rows = (
        features.select("draw", "label", augmented)
        .toArrow()
        .sort_by([("draw", "ascending"), ("view", "ascending")])
    )
    return _DesignMatrix(rows["features"].combine_chunks()).fit(
        rows["label"].to_numpy(), len(vocabulary)
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[Voter] | None = None,
    max_examples: int = 20_000,
    max_terms: int = 1_000,
) -> ToxicityModel:
    """Train a model on ``docs`` (``doc_id``, ``text``) and optional ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    ``voters`` overrides the default rule-based voters. The label model is fitted on the votes for all documents.
    Lexicons are mined from at most ``max_examples`` labeled documents, and the classifier is fitted on those plus up
    to ``max_examples`` others. Each term selection pass keeps the top ``max_terms``.

    Null text is treated as empty. Null labels and labels with no matching document are ignored. Duplicate texts are
    merged into one example with their mean label. Other columns are ignored. Empty input produces a model that gives
    every text a low score.
    """
    configure_arrow_batch_size(docs.sparkSession)
    examples = _sample_examples(docs, labels, max_examples)
    labeled = examples.filter("label IS NOT NULL")
    voters = [
        *(build_rule_based_voters() if voters is None else voters),
        *build_mined_voters(select_discriminative_terms(labeled, max_terms)),
    ]
    if len(voters) > MAX_VOTERS:
        raise ValueError(
            f"There are {len(voters)} voters with the mined ones, but at most {MAX_VOTERS} are supported"
        )
    vote_mask = map_texts(partial(vote, voters), "long").alias("ballot")
    label_model = _fit_label_model(docs, labeled, vote_mask, len(voters))

    posterior = map_texts(
        lambda texts: pa.array(label_model.posterior(vote(voters, texts).to_numpy())),
        "double",
    )
    with cached(
        examples.withColumn("label", F.coalesce("label", posterior))
    ) as training_data:
        vocabulary = build_vocabulary(
            [
                *voters,
                *build_mined_voters(
                    select_discriminative_terms(training_data, max_terms)
                ),
            ]
        )
        weights = _fit_classifier(training_data, vocabulary, build_vocabulary(voters))
    return ToxicityModel(voters, label_model, vocabulary, weights)
