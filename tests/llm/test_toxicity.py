"""Test the weakly supervised toxicity classifier on held-out documents. All toxic content is synthetic."""

import random

import numpy as np
import pytest

from jobloom.llm.label_model import LabelModel
from jobloom.llm.toxicity import train_toxicity_model
from jobloom.llm.voters import vote, build_rule_based_voters
from tests.llm.corpora import create_documents_df, generate_text

LISTED_TOXIC_WORDS = "idiot moron pathetic trash".split()
UNLISTED_TOXIC_WORDS = [
    stem + suffix
    for stem in ("grobz", "wexlu")
    for suffix in ("a", "en", "ig", "os", "ette")
]
LABELS_SCHEMA = "doc_id long, toxic int"


def generate_corpus(seed, num_docs, *lexicons):
    """Yield (doc_id, text, label) rows. Every sixth document is toxic and includes a few words from one lexicon."""
    rng = random.Random(seed)
    for doc_id in range(num_docs):
        words = generate_text(rng, rng.randint(15, 250)).split()
        if is_toxic := doc_id % 6 == 0:
            words += rng.choices(rng.choice(lexicons), k=3 + len(words) // 40)
        yield doc_id, " ".join(rng.sample(words, len(words))), int(is_toxic)


def score_texts(spark, model, texts):
    return np.array(
        [
            row[0]
            for row in create_documents_df(spark, list(enumerate(texts)))
            .select(model.score())
            .collect()
        ]
    )


def compute_accuracy(spark, model, rows):
    _, texts, labels = zip(*rows)
    return ((score_texts(spark, model, texts) >= 0.3) == labels).mean()


@pytest.fixture(scope="module")
def model(spark):
    rows = list(generate_corpus(0, 900, LISTED_TOXIC_WORDS, UNLISTED_TOXIC_WORDS))
    docs = [
        *(row[:2] for row in rows),
        rows[0][:2],
        (None, "text"),
        (900, None),
        (901, ""),
    ]
    labels = [
        *(row[::2] for row in rows[:300]),
        (0, 1),
        (None, 1),
        (301, None),
        (5000, 1),
        (900, 0),
    ]
    return train_toxicity_model(
        create_documents_df(spark, docs),
        create_documents_df(spark, labels, LABELS_SCHEMA),
    )


def test_classifies_held_out_documents(spark, model):
    assert (
        compute_accuracy(
            spark,
            model,
            generate_corpus(1, 600, LISTED_TOXIC_WORDS, UNLISTED_TOXIC_WORDS),
        )
        >= 0.99
    )


def test_empty_texts_score_low_and_long_texts_are_not_truncated(spark, model):
    long_text = generate_text(random.Random(2), 300_000)
    null_score, empty_score, clean_score, toxic_score = score_texts(
        spark,
        model,
        [None, "", f"{long_text} trash", long_text + " IDIOT, moron!" * 300],
    )
    assert 0 <= null_score == empty_score < 0.3 and clean_score < 0.3 < toxic_score <= 1


def test_generalizes_beyond_voter_lexicons_without_labels(spark):
    docs_df = create_documents_df(
        spark,
        [
            row[:2]
            for row in generate_corpus(
                3, 1500, LISTED_TOXIC_WORDS * 4 + UNLISTED_TOXIC_WORDS
            )
        ],
    )
    assert (
        compute_accuracy(
            spark,
            train_toxicity_model(docs_df, max_examples=1000),
            generate_corpus(4, 300, UNLISTED_TOXIC_WORDS),
        )
        >= 0.97
    )


def test_handles_empty_tables(spark):
    model = train_toxicity_model(
        create_documents_df(spark, []), create_documents_df(spark, [], LABELS_SCHEMA)
    )
    assert (
        score_texts(spark, model, ["text"]) < 0.3
        and len(score_texts(spark, model, [])) == 0
    )


@pytest.mark.parametrize(
    "text, names",
    [
        ("A classic trashcan.", []),
        ("You're such an IDIOT", ["insults", "name-calling"]),
        ("shut up, sh*t", ["dismissal", "masked profanity"]),
        ("SCHEISSE WAS IST DAS!!", ["profanity", "shouting"]),
    ],
)
def test_rule_based_voters(text, names):
    vote_mask = vote(build_rule_based_voters(), [text.encode()])[0].as_py()
    assert [
        voter.name
        for bit, voter in enumerate(build_rule_based_voters())
        if vote_mask >> bit & 1
    ] == names


def test_label_model_estimates_accuracies_without_double_counting_duplicate_voter():
    rng = np.random.default_rng(0)
    true_labels = rng.random(200_000) < 0.2
    recalls = [0.8, 0.7, 0.7, 0.6, 0.5]
    false_positive_rates = [0.01, 0.02, 0.03, 0.02, 0.1]
    votes = rng.random((len(true_labels), 5)) < np.where(
        true_labels[:, None], recalls, false_positive_rates
    )
    votes = np.column_stack([votes, votes[:, 4]])
    vote_masks, counts = np.unique_counts(votes @ (1 << np.arange(6)))
    model = LabelModel.fit(6, vote_masks, counts, 0 * counts, 0 * counts)
    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert list(model.accuracies()) == pytest.approx(
        [true_labels[flagged].mean() for flagged in votes.T], abs=0.05
    )
    assert (
        model.correlations()[:, 4, 5].min() > 0.99
        and np.abs(model.correlations()[:, 0, 1]).max() < 0.1
    )
    assert model.posterior(np.array([0b110000]))[0] < 0.05
