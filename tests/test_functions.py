"""Tests for column functions against hand-written cases and plain Python equivalents."""

import random
import re
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql import functions as F

from jobloom.functions import placeholders
from jobloom.functions.conditions import infer_work_mode, parse_experience, parse_salary
from jobloom.functions.identity import global_key
from jobloom.functions.keywords import matching_terms, title_keywords
from jobloom.functions.substrings import SearchPattern, find_pattern_indexes
from jobloom.functions.text import (
    WHITE_SPACE,
    single_line,
    split_list,
    collapse_whitespace,
    trim,
)
from jobloom.functions.urls import form_encode, resolve_url
from jobloom.functions.values import parse_number, parse_time, percentage, utc_day
from tests.support.compare import collect_column, evaluate_column_function
from tests.support.tables import create_df, make_feed_row, utc


def assert_cases(spark, function, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, list(cases))))
        == cases
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.text(WHITE_SPACE + "a!~\x7f\0é​🚀", max_size=6), min_size=30, max_size=60
    )
)
def test_trim_and_collapse_whitespace_handle_all_unicode_whitespace(spark, texts):
    results = evaluate_column_function(
        spark,
        lambda name: F.array(trim(name), trim(F.col(name)), collapse_whitespace(name)),
        texts,
    )
    assert results == [
        [text.strip(), text.strip(), " ".join(text.split())] for text in texts
    ]


@pytest.mark.parametrize(
    ("policy", "missing"),
    [
        ("upsert", [None, "", "N/A", "Non", "—", "<NA>"]),
        ("master", [None, "", " ", "N/A", "Non", "—", "NULL", "<NA>"]),
        ("series", [None, "", " ", "N/A", " N/A ", "Non", "—", "NULL", "<NA>"]),
        ("highlights", [None, "", " ", "N/A", " N/A ", "Non", "—"]),
        ("overview", [None, "", " ", "<NA>"]),
        ("backfill", [None, "", " ", "N/A", " N/A ", "n/a", "Non", "—", "<NA>"]),
        ("ensure", [None, "", " ", "N/A", " N/A ", "n/a", "Non", "NULL", "<NA>"]),
        ("sparsity", [None, "", "Non"]),
    ],
)
def test_missing_value_policies_differ_in_placeholders_and_trimming(
    spark, policy, missing
):
    values = [None, "", " ", "N/A", " N/A ", "n/a", "Non", "—", "NULL", "<NA>", "Nurse"]
    missing_policy = placeholders.POLICIES[policy]

    def build_missing_flags(name):
        return F.array(
            missing_policy.is_missing(name),
            missing_policy.value(name).isNull(),
            missing_policy.raw_value(name).isNull(),
        )

    assert evaluate_column_function(spark, build_missing_flags, values) == [
        [value in missing] * 3 for value in values
    ]


def test_missing_value_policy_supports_quotes_and_backslashes(spark):
    policy = placeholders.MissingValuePolicy(("don't know", "\\N"))
    assert_cases(
        spark, policy.label, {"don't know": "Unknown", " \\N": "Unknown", "N": "N"}
    )
    assert_cases(
        spark, policy.is_missing, {"don't know": True, " \\N": True, "N": False}
    )


def test_parse_time_parses_mixed_formats_as_utc(spark):
    cases = {
        "2026-01-05": utc(2026, 1, 5),
        " 2026-01-05 10:00:00\n": utc(2026, 1, 5, 10),
        "2026-01-05T10:00:00.5Z": utc(2026, 1, 5, 10, 0, 0, 500_000),
        "2026-01-05T01:00:00+05:45": utc(2026, 1, 4, 19, 15),
        "2026-03-08T02:30:00": utc(2026, 3, 8, 2, 30),
    }
    invalid_inputs = [
        "",
        "2026-02-30",
        "0000-01-01",
        "2026-01-05Z",
        "2026-01-05T24:00:00",
        "2026-01-05 10:00",
        "2026",
    ]
    assert_cases(spark, parse_time, cases | dict.fromkeys([None, *invalid_inputs]))


def test_utc_day_returns_utc_date(spark):
    cases = {
        "2026-01-05T00:30:00": date(2026, 1, 5),
        "1969-12-31T23:59:59.9": date(1969, 12, 31),
    }
    assert_cases(spark, lambda name: utc_day(parse_time(name)), cases)


def test_parse_number_accepts_only_finite_decimals(spark):
    invalid_cases = dict.fromkeys(
        [None, "NaN", "inf", "1e999", "1d", "0x10", "1,5", "."]
    )
    assert_cases(
        spark, parse_number, {" 0.35 ": 0.35, "-.5": -0.5, "1e2": 100.0} | invalid_cases
    )


def test_percentage_rounds_half_up(spark):
    counts = ["1", "1", "2", "0", str(10**17)]
    totals = ["32", "3", "3", "0", str(8 * 10**17)]
    percentages = evaluate_column_function(
        spark,
        lambda count, total: percentage(F.col(count), F.col(total)),
        counts,
        totals,
    )
    assert percentages == [3.13, 33.33, 66.67, 0.0, 12.5]


def test_global_key_falls_back_from_url_to_id_to_text(spark):
    rows = [
        make_feed_row(1, job_url=" https://A.example/1/ ", job_id="7"),
        make_feed_row(2, job_url="N/A", job_id="Ab7", source=" Partner "),
        make_feed_row(3, title=": Chef", location="ΟΔΟΣ:"),
        make_feed_row(4, source="null"),
    ]
    keys_df = create_df(spark, "posting_feed", rows).select(global_key().alias("key"))
    assert collect_column(keys_df, "key") == [
        "https://A.example/1/",
        "partner:Ab7",
        "alder:: chef::οδος",
        "alder",
    ]


def test_infer_work_mode_follows_precedence_order(spark):
    assert_cases(
        spark,
        infer_work_mode,
        {
            "remote or HYBRID": "Hybrid",
            "onsite, wfh": "Remote",
            "on  site": None,
            None: None,
        },
    )


def test_parse_experience_extracts_min_and_max_years(spark):
    cases = {
        "2 - 5 years": (2, 5),
        "2–5 years": (5, 5),
        "0.5+ Year": (0.5, None),
        "1 year, ideally more than 4 years": (4, None),
        "3 years; Not required": (0, 0),
    }
    expected = {
        text: dict(zip(("min_years", "max_years"), years))
        for text, years in cases.items()
    }
    assert_cases(spark, parse_experience, expected | {"6 months": None, None: None})


def test_parse_salary_extracts_range_currency_and_period(spark):
    cases = {
        "NPR 25,000 - 30,000 per month": (25_000, 30_000, "NPR", "month"),
        "रु १,२०,००० per annum": (120_000, 120_000, "NPR", "year"),
        "8 hours a day": (8, 8, "NPR", "day"),
        "50.5k": (5, 50, None, None),
        "call 1234567890123456789": (None, None, None, None),
    }
    expected = {
        text: dict(zip(("salary_min", "salary_max", "currency", "period"), salary))
        for text, salary in cases.items()
    }
    assert_cases(spark, parse_salary, expected | {"Rs 5, Negotiable": None, None: None})


def test_title_keywords(spark):
    cases = {
        "Senior C++ job 2024 a": ["c++"],
        "Sr. Node.js/node.js café the.": ["sr.", "node.js", "node.js", "caf", "the."],
    }
    assert_cases(spark, title_keywords, cases | {None: []})


def test_split_list_drops_blanks_and_single_line_escapes_newlines(spark):
    assert_cases(
        spark,
        lambda name: split_list(F.col(name), ","),
        {" a, ,b\t,a": ["a", "b", "a"], ",": [], None: []},
    )
    assert_cases(spark, single_line, {"a\r\nb": "a%0D%0Ab"})


@pytest.mark.parametrize("seed", range(3))
def test_find_pattern_indexes_matches_overlapping_nested_and_repeated_patterns(
    spark, seed
):
    rng = random.Random(seed)

    def make_random_text(length_limit):
        return "".join(rng.choices("aabbc +.^]&-\\é🚀", k=rng.randrange(length_limit)))

    patterns = [SearchPattern(make_random_text(5)) for _ in range(150)]
    texts = [make_random_text(30) for _ in range(200)]
    matches = evaluate_column_function(
        spark, lambda name: find_pattern_indexes(F.col(name), patterns), [*texts, None]
    )
    assert matches == [
        [index for index, pattern in enumerate(patterns) if pattern.text in text]
        for text in texts
    ] + [None]


def test_find_pattern_indexes_returns_empty_array_without_patterns(spark):
    assert_cases(
        spark, lambda name: find_pattern_indexes(F.col(name), []), {"text": []}
    )


def test_word_boundaries_match_unicode_regex_semantics(spark):
    terms = [
        Row(
            term_id=term_id,
            term=term,
            edge_before=term_id % 2 == 1,
            edge_after=term_id % 4 > 1,
        )
        for term_id, term in enumerate(
            word for word in ("ai", "c++", ".net", "a a") for _ in range(4)
        )
    ]
    texts = [
        "ai",
        "çai",
        "𝐀ai",
        "ai_",
        "éai",
        "c++ c",
        "c++17",
        "asp.net",
        " .net5",
        "ba a a",
        "ai²",
    ]
    matches = evaluate_column_function(
        spark, lambda name: matching_terms(F.col(name), terms).term_id, texts
    )
    patterns = {
        t.term_id: r"\b" * t.edge_before + re.escape(t.term) + r"\b" * t.edge_after
        for t in terms
    }
    assert matches == [
        [term_id for term_id, pattern in patterns.items() if re.search(pattern, text)]
        for text in texts
    ]


def test_resolve_url_matches_rfc_3986_examples(spark):
    cases = {
        "g:h": "g:h",
        "g": "http://a/b/c/g",
        "./g/.": "http://a/b/c/g/",
        "/g": "http://a/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "#s": "http://a/b/c/d;p?q#s",
        "": "http://a/b/c/d;p?q",
        "g;x?y#s": "http://a/b/c/g;x?y#s",
        "..": "http://a/b/",
        "../..": "http://a/",
        "../../../g": "http://a/g",
        "/../g": "http://a/g",
        "..g": "http://a/b/c/..g",
        "g//../h": "http://a/b/c/g/h",
        "g?y/../x": "http://a/b/c/g?y/../x",
        None: None,
    }
    assert_cases(
        spark, lambda name: resolve_url(F.lit("http://a/b/c/d;p?q"), F.col(name)), cases
    )


def test_form_encoding(spark):
    assert_cases(
        spark,
        lambda name: form_encode(F.col(name)),
        {"Côte & Osk*_.-~+": "C%C3%B4te+%26+Osk%2A_.-~%2B"},
    )
