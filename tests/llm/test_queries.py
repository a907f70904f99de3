"""Tests for the named corpus queries on sample tables and for the pipeline on synthetic documents."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from jobloom.llm import queries, sql
from tests.llm import test_embedding_dedup, test_repeats
from tests.llm.corpora import create_documents_df, apply_random_edits, generate_text
from tests.support.compare import (
    assert_same_rows,
    collect_column,
    collect_rows,
    run_sql,
)
from tests.support.tables import read_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.substring_dedup, sql.WORDS_WITHOUT_REPEATS_SQL),
        (queries.minhash_near_dedup, sql.NEAR_DUPLICATE_GROUPS_SQL),
    ],
    ids=["substrings", "near duplicates"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    assert_same_rows(
        query(spark, sample_dir), run_sql(sample_dir, statement).to_pylist()
    )


def test_suffix_array_digests_match_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    expected = {
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(bytes(retained_bytes)).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in test_repeats.remove_repeats_brute_force(
            rows, list, 50, False
        )
    }
    assert (
        set(map(tuple, queries.suffix_array_dedup(spark, sample_dir).collect()))
        == expected
    )


def test_embedding_link_counts_match_brute_force(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    adjacency = test_embedding_dedup.build_adjacency_matrix(
        np.array([row["embedding"] for row in rows])
    )
    result_df = queries.embedding_near_dedup(spark, sample_dir).orderBy("vec_id")
    assert collect_column(result_df, "n_links") == adjacency.sum(axis=1).tolist()


def test_detects_all_verbatim_benchmark_items(spark, larger_dir):
    items = [row["text"].casefold() for row in read_rows(larger_dir, "benchmark")]
    texts = {
        row["doc_id"]: row["text"].casefold()
        for row in read_rows(larger_dir, "documents")
    }
    contaminated_df = queries.benchmark_decontamination(spark, larger_dir).filter(
        "contaminated"
    )
    assert set(collect_column(contaminated_df, "doc_id")) == {
        doc_id for doc_id in texts if any(map(texts[doc_id].count, items))
    }


@pytest.mark.parametrize(
    "query, table, truth, guess, accuracy",
    [
        (queries.language_id, "documents", "lang", "lang_pred", 0.99),
        (queries.toxicity_scores, "labels", "toxic", "predicted", 0.95),
    ],
)
def test_accuracy_on_held_out_documents(
    spark, larger_dir, query, table, truth, guess, accuracy
):
    labels_df = queries.read_corpus_table(spark, larger_dir, table).select(
        "doc_id", truth
    )
    rows = collect_rows(
        query(spark, larger_dir).filter("held_out").join(labels_df, "doc_id")
    )
    assert np.mean([row[truth] == row[guess] for row in rows]) >= accuracy


def write_inputs(spark, input_dir, rows, benchmark_text):
    docs_df = create_documents_df(
        spark, [(*row, "web", len(row[1] or "")) for row in rows], DOCUMENTS_SCHEMA
    )
    docs_df.write.parquet(f"{input_dir}/documents.parquet")
    spark.createDataFrame(
        [(1, benchmark_text)], "item_id long, text string"
    ).write.parquet(f"{input_dir}/benchmark.parquet")


def test_each_pipeline_stage_affects_only_targeted_documents(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = {
        doc_id: generate_text(rng, 30_000 if doc_id == 5 else 150)
        for doc_id in range(60)
    }
    benchmark_text = generate_text(rng, 30)
    shared_passage = clean_texts[1][100:600]
    unique_text = generate_text(rng, 100)
    rows = [(doc_id, text, "aa") for doc_id, text in clean_texts.items()] + [
        (100, "съешь же ещё этих мягких французских булок", None),
        (101, None, "aa"),
        (102, "", "aa"),
        (110, clean_texts[0], "aa"),
        (111, apply_random_edits(rng, clean_texts[0], 1), "aa"),
        (120, f"{unique_text}|{shared_passage}", "aa"),
        (121, shared_passage, None),
        (130, f"{generate_text(rng, 80)} {benchmark_text}", "aa"),
        (2, clean_texts[2], "aa"),
        (None, "kalo mi", "aa"),
    ]
    write_inputs(spark, tmp_path, rows, benchmark_text)
    packed_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    before, dropped_ids = pq.read_table(f"{tmp_path}/documents.parquet"), []
    for stage_name, _ in corpus_pipeline.STAGES[:-1]:
        after = pq.read_table(f"{tmp_path}/out/{stage_name}")
        assert (after.schema.names, after.schema.types) == (
            before.schema.names,
            before.schema.types,
        )
        dropped_ids.append(
            set(before["doc_id"].to_pylist()) - set(after["doc_id"].to_pylist())
        )
        before = after
    assert dropped_ids == [{100, 101, 102}, {110, 111}, {121}, {130}]
    assert all(
        row["n_chars"] == len(row["text"]) and row["kept"] == "other"
        for row in before.to_pylist()
    )

    tokenizer = Tokenizer.from_file(str(queries.tokenizer_file()))
    token_ids_by_doc = {}
    for row in (
        packed_df.select("doc_id", "piece", "ids").distinct().orderBy("piece").collect()
    ):
        token_ids_by_doc.setdefault(row.doc_id, []).extend(row.ids)
    decoded = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert decoded == clean_texts | {120: f"{unique_text}|", None: "kalo mi"}


def make_edge_case_documents():
    rng = random.Random(1)
    duplicate_text = generate_text(rng, 60)
    long_text = generate_text(rng, 40_000)
    null_id_text = generate_text(rng, 60)
    rows = [
        (1, duplicate_text, "aa"),
        (1, duplicate_text, "aa"),
        (2, long_text, "aa"),
        (None, null_id_text, None),
        (3, "", "aa"),
    ]
    return [*((*row, None, len(row[1])) for row in rows), (4, None, None, "web", None)]


@pytest.mark.parametrize(
    "stage, textless",
    [
        (corpus_pipeline.keep_known_languages, []),
        (
            corpus_pipeline.keep_one_of_near_duplicates,
            [(3, "", "aa", None, 0), (4, None, None, "web", None)],
        ),
        (
            corpus_pipeline.cut_repeated_passages,
            [(3, "", "aa", None, 0), (4, "", None, "web", 0)],
        ),
        (
            corpus_pipeline.drop_benchmark_leaks,
            [(3, "", "aa", None, 0), (4, None, None, "web", None)],
        ),
    ],
)
def test_filter_stage_handles_nulls_duplicates_and_conflicting_columns(
    spark, sample_dir, stage, textless
):
    rows = make_edge_case_documents()
    docs_df = create_documents_df(spark, rows, DOCUMENTS_SCHEMA)
    filtered_df = stage(spark, docs_df, sample_dir)
    extra_values = ("other",) * (len(docs_df.columns) - 5)
    assert filtered_df.dtypes == docs_df.dtypes
    assert Counter(map(tuple, filtered_df.collect())) == Counter(
        row + extra_values for row in [*rows[:4], *textless]
    )


def test_packing_stage_handles_nulls_duplicates_and_conflicting_columns(
    spark, sample_dir
):
    packed_df = corpus_pipeline.pack_into_sequences(
        spark,
        create_documents_df(spark, make_edge_case_documents(), DOCUMENTS_SCHEMA),
        sample_dir,
    )
    first_chunks = packed_df.filter("piece = 0").collect()
    assert Counter(row.doc_id for row in first_chunks) == {
        1: 2,
        2: 1,
        3: 1,
        4: 1,
        None: 1,
    }
    assert [row.ids for row in first_chunks if row.doc_id in (3, 4)] == [[0], [0]]


def test_pipeline_handles_empty_table(spark, tmp_path):
    write_inputs(spark, tmp_path, [], "an item")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
