"""Tests for the physical plan properties that determine whether a query scales."""

import re

import pytest

from jobloom.operators.sightings import current_postings
from jobloom.plans.catalog import named_queries
from jobloom.sources.tables import read_feed
from tests.support.compare import get_physical_plan


@pytest.mark.parametrize(
    ("name", "python_steps"),
    [
        ("global_keys", 0),
        ("parse_salary", 0),
        ("infer_country", 0),
        ("filter_postings", 0),
        ("role_taxonomy", 1),
        ("it_flags", 1),
        ("listing_links", 1),
        ("page_headers", 1),
        ("overview_pairs", 1),
    ],
)
def test_row_level_queries_have_no_shuffle_and_at_most_one_python_step(
    spark, sample_dir, name, python_steps
):
    plan = get_physical_plan(named_queries()[name](spark, sample_dir))
    assert "Exchange" not in plan and "BatchEvalPython" not in plan
    assert len(re.findall("ArrowEvalPython|MapInArrow", plan)) == python_steps


def test_role_taxonomy_evaluates_search_udf_once(spark, sample_dir):
    assert (
        get_physical_plan(named_queries()["role_taxonomy"](spark, sample_dir)).count(
            "find_needles("
        )
        == 1
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("parse_salary", {"feed_id", "compensation"}),
        ("title_keywords", {"title", "scraped_at"}),
        ("daily_counts", {"job_url", "scraped_at"}),
        ("approx_frequent_values", {"job_url", "company", "location"}),
    ],
)
def test_unused_columns_are_pruned(spark, sample_dir, name, columns):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]",
        get_physical_plan(named_queries()[name](spark, sample_dir)),
    )
    assert set(re.findall(r"(\w+)#", ",".join(scans))) == columns


def test_portal_filter_is_pushed_down(spark, sample_dir):
    assert "EqualTo(portal,cedar)" in get_physical_plan(
        read_feed(spark, sample_dir).filter("portal = 'cedar'")
    )
    assert "EqualTo(portal,cedar)" in get_physical_plan(
        named_queries()["card_facts"](spark, sample_dir)
    )


def test_top_n_query_avoids_global_sort(spark, sample_dir):
    plan = get_physical_plan(named_queries()["title_keywords"](spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
