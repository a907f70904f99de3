"""Tests for benchmark decontamination against a brute-force sliding-window reference."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from jobloom.llm import arrays
from jobloom.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_benchmark_items,
    flag_contamination,
)
from jobloom.llm.simhash import HammingIndex, BitVotePrefixSums
from tests.llm.corpora import create_documents_df, apply_random_edits, generate_text

BENCHMARK_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("width", [1, 12, 63, 64, 900])
def test_sliding_fingerprints_match_weighted_majority_vote(width):
    features = arrays.mix64(np.arange(1000) // 2)
    weights = np.random.default_rng(0).integers(1, 5, 1000)
    features[500:], weights[500:] = features[500], 4
    bits = (features[:, None] >> np.arange(64, dtype=np.uint64) & 1).astype(int)
    windows = [slice(start, start + width) for start in range(1001 - width)]
    majority_bits = [
        np.flatnonzero(weights[window] @ (2 * bits[window] - 1) > 0).tolist()
        for window in windows
    ]
    expected = [sum(1 << bit for bit in set_bits) for set_bits in majority_bits]
    assert (
        BitVotePrefixSums(features, weights, 4 * width)
        .fingerprints(slice(-width), slice(width, None))
        .tolist()
        == expected
    )


@pytest.mark.parametrize("radius", [0, 3, 9, 11])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = random.Random(radius)
    entries = arrays.mix64(np.arange(200) // 2)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 13)))
        for _ in range(4000)
    ]
    queries = np.tile(entries, 20) ^ np.array(flip_masks, np.uint64)
    within_radius = np.bitwise_count(queries[:, None] ^ entries) <= radius
    assert set(zip(*HammingIndex(entries, radius).search(queries))) == set(
        zip(*np.nonzero(within_radius))
    )


def shingles(text):
    words = re.findall(r"[^\W_]+", text.casefold())
    return [tuple(words[start : start + 5]) for start in range(len(words) - 4)]


def max_window_similarity(doc, item):
    item_counts = Counter(item)
    windows = (
        Counter(doc[start : start + len(item)])
        for start in range(max(len(doc) - len(item), 0) + 1)
    )
    return max(
        (window & item_counts).total() / (window | item_counts).total()
        for window in windows
    )


@pytest.mark.parametrize(
    "radius, block_bytes, recall", [(11, 1 << 20, 0.9), (23, 5000, 1)]
)
def test_matches_agree_with_brute_force(spark, radius, block_bytes, recall):
    rng = random.Random(0)
    items = [generate_text(rng, rng.randint(8, 130), "bb") for _ in range(30)]
    leaks = [
        apply_random_edits(rng, item, num_edits)
        for item in items
        for num_edits in (0, 1, 1, 2, 5)
    ]
    texts = [
        f"{generate_text(rng, rng.randrange(200))} {leak} {generate_text(rng, rng.randrange(3))}"
        for leak in leaks
    ]
    texts += [item.partition(" ")[2] for item in items] + [
        generate_text(rng, 100, "bb") for _ in range(20)
    ]
    pairs = product(enumerate(map(shingles, texts)), enumerate(map(shingles, items)))
    similarities = {
        (doc_id, item_id): max_window_similarity(doc, item)
        for (doc_id, doc), (item_id, item) in pairs
        if set(doc) & set(item)
    }
    expected = {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }

    tables = create_documents_df(spark, list(enumerate(texts))), create_documents_df(
        spark, list(enumerate(items)), BENCHMARK_SCHEMA
    )
    rows = find_benchmark_items(
        *tables, MatchConfig(radius=radius), block_bytes
    ).collect()
    actual = {(row.doc_id, row.item_id): row.similarity for row in rows}
    assert actual.items() <= expected.items() and len(rows) == len(
        actual
    ) >= recall * len(expected)
    assert {
        pair for pair, similarity in expected.items() if similarity == 1
    } <= actual.keys()


def test_handles_edge_case_rows_and_reformatted_copies(spark):
    rng = random.Random(1)
    item = "Große Straße: " + generate_text(rng, 20, "cc")
    prefix, suffix = item[:60], item[60:]
    items = [
        (7, item),
        (5, item),
        (None, "an item that has no id"),
        (1, None),
        (2, " ?! "),
        (3, "two words"),
    ]
    clean_rows = [
        (1, None),
        (2, ""),
        (3, prefix),
        (4, suffix),
        (5, "more than two words here"),
        (None, "fine"),
        (9, "fine"),
    ]
    contaminated_rows = [
        (6, f"{generate_text(rng, 300_000)} «{item.upper().replace(' ', ',\n')}»", 5),
        (7, "Two words!", 3),
        (8, "An item that has no id.", None),
        (None, item, 5),
        (9, item, 5),
        (9, item, 5),
    ]
    docs_df = create_documents_df(
        spark, clean_rows + [row[:2] for row in contaminated_rows]
    ).coalesce(1)
    benchmark_df = create_documents_df(spark, items, BENCHMARK_SCHEMA)
    expected = [(doc_id, False, 0, None, 0) for doc_id, _ in clean_rows] + [
        (doc_id, True, 1, item_id, 1) for doc_id, _, item_id in contaminated_rows
    ]
    assert Counter(
        map(tuple, flag_contamination(docs_df, benchmark_df).collect())
    ) == Counter(expected)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and {
        row[:2] for row in clean_df.collect()
    } == set(clean_rows)


def test_shared_instructions_are_not_flagged_as_contamination(spark):
    rng = random.Random(2)
    instructions = generate_text(rng, 80)
    benchmark_df = create_documents_df(
        spark,
        [
            (item_id, f"{instructions} {generate_text(rng, 8, 'bb')}")
            for item_id in range(12)
        ],
        BENCHMARK_SCHEMA,
    )
    docs_df = create_documents_df(
        spark,
        [
            (1, f"{instructions} {generate_text(rng, 8, 'cc')}"),
            (2, benchmark_df.first().text),
        ],
    )
    assert [
        row[1:3] for row in find_benchmark_items(docs_df, benchmark_df).collect()
    ] == [(2, 0)]


def test_handles_empty_tables(spark):
    docs_df = create_documents_df(spark, [(1, "a b c d e f")])
    benchmark_df = create_documents_df(spark, [(1, "a b c d e f")], BENCHMARK_SCHEMA)
    assert flag_contamination(docs_df.limit(0), benchmark_df).collect() == []
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 1
    assert (
        drop_contaminated(
            docs_df, create_documents_df(spark, [(1, None)], BENCHMARK_SCHEMA)
        ).count()
        == 1
    )
