"""Tests for embedding deduplication against a brute-force pairwise comparison."""

import math
from collections import Counter

import numpy as np
import pytest

from jobloom.llm.embedding_dedup import group_similar_embeddings
from jobloom.llm.quantiser import HEAD_BYTES, Quantiser, to_unit_vectors, learn_rotation
from tests.llm.corpora import create_documents_df, find_connected_components

SCHEMA = "vec_id long, embedding array<double>"


def generate_clustered_vectors(seed, cluster_std, cluster_sizes, shift=0.0):
    rng = np.random.default_rng(seed)
    centres = np.repeat(
        rng.standard_normal((len(cluster_sizes), 32)) + shift, cluster_sizes, axis=0
    )
    return rng.permutation(centres + cluster_std * rng.standard_normal(centres.shape))


def build_adjacency_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def run(spark, vectors, **options):
    embeddings_df = create_documents_df(
        spark, list(enumerate(vectors.tolist())), SCHEMA
    )
    return (
        group_similar_embeddings(embeddings_df, **options).orderBy("vec_id").collect()
    )


def test_link_counts_and_components_are_exact_for_close_vectors_with_tiling(spark):
    vectors = generate_clustered_vectors(0, 0.08, [150, 20, 3, 2, *[1] * 200])
    vectors = np.concatenate([vectors, vectors[:40], 3 * vectors[:5]])
    adjacency = build_adjacency_matrix(vectors)
    component_ids = find_connected_components(zip(*np.nonzero(np.triu(adjacency))))
    expected = [
        (i, count, component_ids.get(i, i), component_ids.get(i, i) == i)
        for i, count in enumerate(adjacency.sum(axis=1))
    ]
    assert list(map(tuple, run(spark, vectors, bucket_rows=20))) == expected


@pytest.mark.parametrize("spread, shift", [(0.33, 0.0), (0.6, 1.5)])
def test_high_recall_near_threshold_without_false_positives(spark, spread, shift):
    vectors = generate_clustered_vectors(1, spread, [4] * 400, shift)
    expected = build_adjacency_matrix(vectors).sum(axis=1)
    actual = np.array([row.n_links for row in run(spark, vectors, bucket_rows=32)])
    assert (
        expected.sum() > 1000
        and (actual <= expected).all()
        and actual.sum() >= 0.97 * expected.sum()
    )


def test_handles_edge_case_vectors(spark):
    valid_vector = [1.0, 2.0, 3.0]
    unmatched_vectors = [
        None,
        [],
        [0.0] * 3,
        [0.0] * 3,
        [*valid_vector, 0.0],
        *([1.0, invalid, 3.0] for invalid in (None, math.nan, math.inf)),
    ]
    rows = [
        (1, valid_vector),
        (1, valid_vector),
        (2, [1e300, 2e300, 3.1e300]),
        (None, valid_vector),
        (3, [1.0, 2.0]),
        (4, [2.0, 4.1]),
    ]
    actual = group_similar_embeddings(
        create_documents_df(spark, [*rows, *enumerate(unmatched_vectors, 10)], SCHEMA)
    ).collect()
    expected_matches = [
        (1, 1, 1, True),
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 1, 3, True),
        (4, 1, 3, False),
    ]
    assert Counter(map(tuple, actual)) == Counter(
        [*expected_matches, *((i, 0, i, True) for i in [None, *range(10, 18)])]
    )


def test_counts_each_pair_once_when_codes_exceed_prefix_length(spark):
    vectors = generate_clustered_vectors(3, 0.1, [5] * 300)
    quantiser = Quantiser.fit(
        to_unit_vectors(vectors, 32),
        buckets=len(vectors) / 2,
        cosine=0.9,
        recall=0.9999,
    )
    assert quantiser.bits * quantiser.tables > 8 * HEAD_BYTES + 2 * quantiser.bits
    actual = run(spark, vectors, bucket_rows=2, recall=0.9999)
    assert [row.n_links for row in actual] == build_adjacency_matrix(vectors).sum(
        axis=1
    ).tolist()


def test_handles_empty_table(spark):
    assert (
        group_similar_embeddings(create_documents_df(spark, [], SCHEMA)).collect() == []
    )


def test_rotation_reduces_quantisation_error_and_bits_are_balanced():
    rng = np.random.default_rng(2)
    points = rng.standard_normal((2000, 8)) * np.geomspace(1, 0.05, 8)
    rotation = learn_rotation(points, rng)
    assert np.allclose(rotation @ rotation.T, np.eye(8))
    assert np.abs(points @ rotation).sum() > 1.2 * np.abs(points).sum()

    sample = to_unit_vectors(points + 2, 8)
    keys = Quantiser.fit(sample, buckets=64, cosine=0.995, recall=0.95).keys(sample)
    assert np.abs((keys & 1).mean(axis=0) - 0.5).max() < 0.12
