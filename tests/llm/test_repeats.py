"""Tests for substring and suffix-array deduplication against a brute-force sliding-window reference."""

import math
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobloom.llm import arrays
from jobloom.llm.shards import ShardingConfig
from jobloom.llm.substring_dedup import remove_repeated_words
from jobloom.llm.suffix_dedup import remove_repeated_bytes
from jobloom.llm.suffix_sort import sort_suffixes
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    generate_repetitive_rows,
)

SMALL = ShardingConfig(shard_bytes=6000, hot=8)
RELAYED = ShardingConfig(shard_bytes=3000, hot=30, fan_out=4)


def remove_repeats_brute_force(rows, tokenize, window_size, within_documents):
    """Yield the document ID, token count, removed spans and retained tokens for each row."""
    rows = [(doc_id, tokenize((text or "").encode())) for doc_id, text in rows]

    def iter_windows(doc_id, tokens):
        for start in range(len(tokens) - window_size + 1):
            position = (
                math.inf if doc_id is None else doc_id,
                start * within_documents,
            )
            yield start, tuple(tokens[start : start + window_size]), position

    first_occurrence = {}
    for row in rows:
        for _, ngram, position in iter_windows(*row):
            first_occurrence[ngram] = min(
                position, first_occurrence.get(ngram, position)
            )
    for doc_id, tokens in rows:
        duplicate_starts = [
            start
            for start, ngram, position in iter_windows(doc_id, tokens)
            if first_occurrence[ngram] < position
        ]
        removed_indices = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        removed_runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(tokens)), removed_indices.__contains__
            )
            if is_removed
        ]
        retained = [
            token for index, token in enumerate(tokens) if index not in removed_indices
        ]
        yield doc_id, len(tokens), tuple(
            (run[0], run[-1] + 1) for run in removed_runs
        ), retained


@pytest.mark.parametrize(
    "window, spread",
    [
        (20, ShardingConfig()),
        (20, SMALL),
        (20, RELAYED),
        (7, SMALL),
        (1, ShardingConfig()),
    ],
)
def test_word_deduplication_matches_brute_force(spark, window, spread):
    rows = generate_repetitive_rows(window)
    result_rows = remove_repeated_words(
        create_documents_df(spark, rows), window, spread
    ).collect()
    expected = [
        (*metadata, b" ".join(retained).decode())
        for *metadata, retained in remove_repeats_brute_force(
            rows, bytes.split, window, True
        )
    ]
    assert Counter(
        (r.doc_id, r.n_words, tuple(map(tuple, r.repeats)), r.text) for r in result_rows
    ) == Counter(expected)


@pytest.mark.parametrize(
    "length, spread",
    [
        (50, ShardingConfig()),
        (50, SMALL),
        (50, RELAYED),
        (13, SMALL),
        (1, ShardingConfig()),
    ],
)
def test_byte_deduplication_matches_brute_force(spark, length, spread):
    rows = generate_repetitive_rows(length)
    result_rows = remove_repeated_bytes(
        create_documents_df(spark, rows), length, spread=spread
    ).collect()
    expected = [
        (*metadata, bytes(retained))
        for *metadata, retained in remove_repeats_brute_force(rows, list, length, False)
    ]
    actual = [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.repeats)), bytes(r.kept))
        for r in result_rows
    ]
    assert Counter(actual) == Counter(expected)


def test_drops_partial_utf8_character_and_preserves_passthrough_columns(spark):
    shared_text = generate_text(random.Random(0), 20)
    docs_df = create_documents_df(
        spark, [(1, f"{shared_text}é one"), (2, f"two {shared_text}è three")]
    )
    second_doc = (
        remove_repeated_bytes(docs_df, carry=F.struct("kept", "shard"))
        .filter("doc_id = 2")
        .first()
    )
    assert (bytes(second_doc.kept), second_doc.text) == (
        b"two \xa8 three",
        "two  three",
    )
    assert second_doc.carried.asDict() == {"kept": "other", "shard": "other"}


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_removes_duplicate_at_end_of_long_text(spark, remove):
    unique_text = " ".join(f"w{i}" for i in range(400_000))
    shared_text = generate_text(random.Random(1), 60)
    rows = (
        remove(
            create_documents_df(
                spark,
                [(1, f"first {shared_text}"), (2, f"{unique_text} {shared_text}")],
            )
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == [f"first {shared_text}", unique_text]


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_handles_empty_table_and_null_text(spark, remove):
    assert remove(create_documents_df(spark, [])).collect() == []
    assert [
        (row.repeats, row.text)
        for row in remove(create_documents_df(spark, [(1, None)])).collect()
    ] == [([], "")]


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_text_is_shuffled_once(spark, sample_dir, remove):
    result_df = remove(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == 1


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 97, 97, 97, 255]), max_size=300),
    st.integers(1, 40),
    st.integers(0, 20),
)
def test_sorts_suffixes_lexicographically(byte_values, prefix_length, shallow_depth):
    text = bytes(byte_values)
    starts = np.arange(max(len(text) - prefix_length + 1, 0))
    sorted_starts, differs_from_previous = sort_suffixes(
        arrays.pad_bytes(text), starts, prefix_length, shallow_depth
    )
    prefixes = [text[start : start + prefix_length] for start in sorted_starts]
    assert sorted(sorted_starts) == list(starts) and prefixes == sorted(prefixes)
    assert list(differs_from_previous) == [
        previous != prefix for previous, prefix in zip([None, *prefixes], prefixes)
    ]
