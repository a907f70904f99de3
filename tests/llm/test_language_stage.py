"""Tests for the corpus pipeline's language filter with table-backed models, using synthetic text."""

from functools import partial

import corpus_pipeline
from jobloom.llm.language_id import train_language_identifier
from tests.llm.corpora import create_documents_df
from tests.llm.test_language_id import LABELLED_SCHEMA, generate_labelled_rows
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows


def test_table_backed_and_broadcast_models_keep_same_documents(spark, monkeypatch):
    labelled_rows = generate_labelled_rows(0, 40)
    rows = [
        *labelled_rows,
        labelled_rows[0],
        (None, labelled_rows[1][1], None),
        (900, None, "aa"),
        (901, "съешь ещё этих булок " * 5, None),
    ]
    docs_df = create_documents_df(
        spark, [(*row, "kept") for row in rows], f"{LABELLED_SCHEMA}, verdict string"
    )
    broadcast_result_df = corpus_pipeline.keep_known_languages(spark, docs_df, "")
    assert get_physical_plan(broadcast_result_df).count("each_slice(") == 1
    expected = collect_rows(broadcast_result_df)
    train_table_backed = partial(train_language_identifier, max_shipped=1)
    monkeypatch.setattr(
        corpus_pipeline, "train_language_identifier", train_table_backed
    )
    table_result_df = corpus_pipeline.keep_known_languages(spark, docs_df, "")
    assert (
        table_result_df.columns == docs_df.columns
        and len(expected) == len(labelled_rows) + 2
    )
    assert_same_rows(table_result_df, expected)
