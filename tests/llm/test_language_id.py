"""Tests for language identification against a recursive Kneser-Ney reference and on held-out texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from jobloom.llm.kneser_ney import CharacterModel, character_ngrams, code_lengths
from jobloom.llm.language_id import train_language_identifier
from tests.llm.corpora import SYLLABLES, create_documents_df, generate_text

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def extract_char_ngrams(text):
    padded = "   " + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
    return [padded[start : start + 4] for start in range(len(padded) - 3)]


def smoothed_probability(ngram, counts):
    if not ngram:
        return 2**-16
    lower_order_prob = smoothed_probability(
        ngram[1:], Counter(observed[1:] for observed in counts)
    )
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = min(max((n1 + 1) / (n1 + 2 * n2 + 2), 0.1), 0.9)
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def test_code_lengths_match_reference_implementation():
    rng = random.Random(0)
    training_texts = [generate_text(rng, 40, "bb"), "Über 12 Brücken,  gehen!"]
    model = CharacterModel.estimate(
        *np.unique_counts(
            character_ngrams([text.encode() for text in training_texts])[0]
        )
    )
    counts = Counter(
        ngram for text in training_texts for ngram in extract_char_ngrams(text)
    )
    texts = [generate_text(rng, 8, "bb"), "...Жук  ein", "x"]
    expected = [
        sum(
            -math.log2(smoothed_probability(ngram, counts))
            for ngram in extract_char_ngrams(text)
        )
        for text in texts
    ]
    bits = code_lengths(
        [model],
        *character_ngrams([text.encode() for text in [texts[0], "12", *texts[1:], ""]]),
    )
    assert list(bits[:, 0]) == pytest.approx(
        [expected[0], 0, *expected[1:], 0], rel=1e-5
    )


def generate_labelled_rows(seed, rows_per_language):
    rng = random.Random(seed)
    return [
        (doc_id, generate_text(rng, rng.randint(3, 80), lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * rows_per_language)
    ]


def verdicts(spark, identifier, texts):
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    return (
        docs_df.select(identifier.identify().alias("verdict"))
        .select("verdict.*")
        .collect()
    )


@pytest.fixture(scope="module")
def identifier(spark):
    edge_case_rows = [
        (None, "kalo mi", "aa"),
        (1, None, "dd"),
        (2, "123", "dd"),
        (3, "only one", None),
        (3, "only one", None),
    ]
    return train_language_identifier(
        create_documents_df(
            spark, generate_labelled_rows(0, 150) + edge_case_rows, LABELLED_SCHEMA
        )
    )


def test_identifies_and_accepts_held_out_texts(spark, identifier):
    _, texts, languages = zip(*generate_labelled_rows(1, 50))
    predictions = verdicts(spark, identifier, [*texts, texts[1].upper() + " 4711 !!!"])
    assert identifier.languages == sorted(SYLLABLES) and [
        row.lang for row in predictions
    ] == [*languages, languages[1]]
    assert not any(row.rejected for row in predictions) and all(
        0.9 < row.score <= 1 for row in predictions
    )


def test_rejects_unknown_languages_and_marks_non_alphabetic_text_undetermined(
    spark, identifier
):
    unknown_language_texts = [
        "съешь же ещё этих мягких булок да выпей чаю",
        "𠀀𠀁" * 20,
        "the quick brown fox jumps over the lazy dog",
    ]
    predictions = verdicts(
        spark, identifier, [*unknown_language_texts, None, "", " 12 %\n", "́"]
    )
    assert all(row.rejected for row in predictions) and all(
        row.lang in SYLLABLES for row in predictions[:3]
    )
    assert {(row.lang, row.score) for row in predictions[3:]} == {("und", 0)}


def test_rejection_rate_approximates_configured_rate(spark):
    strict_identifier = train_language_identifier(
        create_documents_df(spark, generate_labelled_rows(3, 1500), LABELLED_SCHEMA),
        reject_rate=0.2,
    )
    rejected = [
        row.rejected
        for row in verdicts(
            spark,
            strict_identifier,
            [sample[1] for sample in generate_labelled_rows(4, 400)],
        )
    ]
    assert 0.1 < np.mean(rejected) < 0.25


def test_scores_long_text_without_truncation(spark, identifier):
    rng = random.Random(2)
    assert (
        verdicts(
            spark,
            identifier,
            [generate_text(rng, 20_000) + generate_text(rng, 200_000, "cc")],
        )[0].lang
        == "cc"
    )


def test_max_grams_limits_model_size(spark):
    pruned_identifier = train_language_identifier(
        create_documents_df(spark, generate_labelled_rows(0, 50), LABELLED_SCHEMA),
        max_grams=300,
    )
    _, texts, languages = zip(*generate_labelled_rows(1, 20))
    assert (
        sum(len(model.discounted.hashes) for model in pruned_identifier.models)
        <= 4 * 300
    )
    assert (
        tuple(row.lang for row in verdicts(spark, pruned_identifier, texts))
        == languages
    )


def test_table_backed_and_broadcast_models_give_same_predictions(spark):
    train_df = create_documents_df(
        spark,
        [*generate_labelled_rows(0, 50), (None, "한국어 𠀀𠀁 글자", "ko")],
        LABELLED_SCHEMA,
    )
    texts = [
        *(row[1] for row in generate_labelled_rows(1, 10)),
        "the quick brown fox",
        "한국 𠀀",
        "a",
        "a",
        None,
        "",
        "12",
    ]
    test_df = create_documents_df(spark, list(enumerate(texts)))
    broadcast_identifier = train_language_identifier(train_df, 0.3)
    table_identifier = train_language_identifier(train_df, 0.3, max_shipped=300)
    assert (table_identifier.languages, table_identifier.limits) == (
        broadcast_identifier.languages,
        broadcast_identifier.limits,
    )
    assert (
        table_identifier.models.common.count() * len(table_identifier.languages)
        <= 300
        < table_identifier.models.discounted.count()
    )
    predictions = (
        table_identifier.with_verdicts(test_df)
        .orderBy("doc_id")
        .select("verdict.*")
        .collect()
    )
    for actual, expected in zip(
        predictions, verdicts(spark, broadcast_identifier, texts), strict=True
    ):
        assert (actual.lang, actual.rejected) == (expected.lang, expected.rejected)
        assert (actual.score, actual.surprise or -1) == pytest.approx(
            (expected.score, expected.surprise or -1), rel=1e-9
        )


def test_ties_break_alphabetically_and_empty_training_set_predicts_undetermined(spark):
    tied_identifier = train_language_identifier(
        create_documents_df(
            spark, [(1, "same text", "zz"), (2, "same text", "yy")], LABELLED_SCHEMA
        )
    )
    assert verdicts(spark, tied_identifier, ["same"])[0][:2] == ("yy", 0.5)
    untrained_identifier = train_language_identifier(
        create_documents_df(spark, [], LABELLED_SCHEMA)
    )
    assert tuple(verdicts(spark, untrained_identifier, ["text"])[0]) == (
        "und",
        0,
        None,
        True,
    )
    assert verdicts(spark, tied_identifier, []) == []
