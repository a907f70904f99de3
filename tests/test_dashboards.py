"""Tests for dashboard table parameters and fallbacks."""

import pytest
from pyspark.sql import functions as F

from jobloom.operators import boards
from jobloom.operators.columns import ensure_columns, literal_rows
from jobloom.operators.facets import list_cascading_options, comparison_values
from jobloom.operators.filters import Filters
from jobloom.operators.series import count_daily
from jobloom.operators.sightings import with_scrape_day
from jobloom.schema import MASTER_COLUMNS
from tests.support.compare import collect_column, collect_rows


@pytest.fixture
def master(spark):
    rows = [
        ("a", "C++ Engineer", "Orlund", "Backend", "Java", "2026-01-10"),
        ("a", "Data Engineer", "Orlund", "Backend", "Python", "2026-01-10"),
        (None, "Chef", None, "Hospitality", None, "2026-01-03"),
        (None, None, None, "Hospitality", None, "2026-01-02T23:59:59"),
        ("z", "Undated", "Pellam", None, None, "soon"),
    ]
    schema = "global_key string, title string, country string, domain_l1 string, domain_l2 string, scraped_at string"
    return ensure_columns(literal_rows(spark, rows, schema), MASTER_COLUMNS)


def get_panel_counts(dashboard_df, panel: str) -> dict:
    return {
        row["label"]: row["jobs"]
        for row in collect_rows(dashboard_df)
        if row["panel"] == panel
    }


@pytest.mark.parametrize(
    ("filters", "passing"),
    [
        (
            Filters(
                {"country": [], "domain_l1": " ", "no_such_column": ["x"]}, keyword=" "
            ),
            5,
        ),
        (Filters({"country": ["Orlund", "orlund"]}), 2),
        (Filters({"domain_l1": " Backend "}, keyword=" c++"), 1),
        (Filters(pattern="^(chef|data)"), 2),
    ],
)
def test_filters_keep_matching_rows(master, filters, passing):
    assert filters.apply(master).count() == passing


def test_highlights_includes_cutoff_and_counts_distinct_keys(master):
    dashboard_df = boards.highlights(master, 7)
    assert get_panel_counts(dashboard_df, "daily") == {"2026-01-03": 0, "2026-01-10": 1}
    assert get_panel_counts(dashboard_df, "status") == {"loaded": 5, "in_range": 3}


def test_highlights_counts_rows_across_all_days(master):
    dashboard_df = boards.highlights(master, None, "rows")
    assert get_panel_counts(dashboard_df, "daily") == {
        "2026-01-02": 1,
        "2026-01-03": 1,
        "2026-01-10": 2,
    }
    assert get_panel_counts(dashboard_df, "country") == {"Orlund": 2, "Unknown": 2}
    with pytest.raises(ValueError, match="counting mode"):
        boards.highlights(master, counting="some")


def test_timeseries_falls_back_to_overall_row_counts_without_keys_or_values(master):
    points = collect_rows(
        boards.timeseries(master, Filters({"domain_l1": ["Hospitality"]}), "country")
    )
    metrics = [
        (point["series"], point["jobs"], point["filtered_rows"], point["total_rows"])
        for point in points
    ]
    assert metrics == [("overall", 1, 2, 4)] * 2


def test_timeseries_shows_only_selected_values(master):
    assert collect_column(
        boards.timeseries(master, compare_by="domain_l2", chosen=["Python", "Go"]),
        "series",
    ) == ["Python"]


def test_overview_without_comparison_has_single_view(master):
    assert set(
        collect_column(
            boards.overview(master, compare_by="no_such_column", chosen=["x"]), "view"
        )
    ) == {"overall"}
    assert collect_column(
        boards.overview(master, Filters({"country": ["Unknown"]}), "country"), "jobs"
    ) == [1, 1]


def test_count_daily_falls_back_to_row_counts_only_when_all_keys_are_null(master):
    assert sorted(
        collect_column(
            count_daily(with_scrape_day(master), F.col("global_key")), "jobs"
        )
    ) == [0, 0, 1]
    assert sorted(
        collect_column(count_daily(with_scrape_day(master), F.col("job_url")), "jobs")
    ) == [1, 1, 2]


@pytest.mark.parametrize("parent", [[], ["Gone"]])
def test_child_tier_has_no_options_without_valid_parent_selection(master, parent):
    assert set(
        collect_column(
            list_cascading_options(
                master, {"domain_l1": parent, "domain_l2": ["Java"]}
            ),
            "tier",
        )
    ) == {1}


def test_fallback_comparison_values_have_zero_jobs_when_filtered_rows_exist(master):
    scenarios = {"cooks": Filters({"domain_l1": ["Hospitality"]})}
    (option,) = collect_rows(
        comparison_values(with_scrape_day(master), ["country"], scenarios)
    )
    assert (
        option["value"],
        option["total_jobs"],
        option["selected"],
        option["fell_back"],
    ) == ("Orlund", 0, False, True)
