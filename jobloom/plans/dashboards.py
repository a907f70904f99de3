"""Dashboard queries: full dashboards built from the master CSV, and individual panels built from the feed.

Parameters default to the saved views and can be overridden per query.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from jobloom.functions.placeholders import UNKNOWN, clean
from jobloom.operators import boards, facets, series
from jobloom.operators.filters import Filters, count_matches
from jobloom.operators.sightings import with_scrape_day, dated_sightings, latest_time
from jobloom.schema import TEXT_COLUMNS
from jobloom.sources.master_csv import read_master_records
from jobloom.sources.tables import read_feed

DOMAIN_LEVELS = ("domain_l1", "domain_l2", "domain_l3")
FILTER_FACETS = (
    "source",
    "country",
    "category_primary",
    "work_mode",
    "employment_type",
)
OVERVIEW_FACETS = (*FILTER_FACETS, "position", "type", "company", "location")
COMPARISON_DIMENSIONS = (
    "country",
    "category_primary",
    "employment_type",
    *DOMAIN_LEVELS,
)
WORK_MODE_SERIES = {"remote": "Remote", "hybrid": "Hybrid", "on_site": "On-site"}

_IT = {"category_primary": ["IT"]}
_FLEXIBLE = {"work_mode": ["Remote", "Hybrid"]}
_DATA_TITLES = "data (engineer|science)|devops"

STEADY_IT_JOBS = Filters(
    _IT | {"employment_type": ["Full-time", "Full Time", "Contract"]}
)
FLEXIBLE_JOBS_NEARBY = Filters(
    {
        "country": ["Tavrenia", "Orlund", UNKNOWN],
        "work_mode": ["Remote", "Hybrid", UNKNOWN],
    }
)
BACKEND_ENGINEERS = Filters(
    {
        "source": ["alder", "cedar"],
        "country": [],
        "category_primary": ["IT"],
        "domain_l1": " Backend ",
        "domain_l2": ["Python", "Java", ".NET"],
        "work_mode": [],
    },
    keyword=" Engineer ",
)
SAVED_FILTERS = {
    "none": Filters(),
    "country": Filters({"country": ["Orlund", "Côte Varenne"]}),
    "category": Filters(_IT),
    "work_mode": Filters(_FLEXIBLE),
    "keyword": Filters(keyword="c++"),
    "pattern": Filters(pattern=_DATA_TITLES),
    "combined": Filters(_IT | _FLEXIBLE, pattern=_DATA_TITLES),
}
CASCADE_FILTERS = Filters({"source": ["alder", "cedar"]})
CASCADE_SELECTIONS = {
    "domain_l1": ["Backend"],
    "domain_l2": ["Python", "Java", "Audit"],
    "domain_l3": ["Django", "Nuxt"],
}
SCENARIOS = {
    "remote": Filters({"work_mode": ["Remote"]}),
    "nowhere": Filters({"country": ["Nowhere"]}),
}


def _read_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dated feed rows with cleaned values. Column pruning avoids reading or cleaning unused columns."""
    return dated_sightings(read_feed(spark, data_dir, heavy=True), *TEXT_COLUMNS)


def highlights_board(
    spark: SparkSession,
    data_dir: str,
    range_days: int | None = 30,
    counting: str = "unique",
) -> DataFrame:
    """Build the highlights dashboard: daily trend, five top-N lists, title keywords and status."""
    return boards.highlights(read_master_records(spark, data_dir), range_days, counting)


def timeseries_board(
    spark: SparkSession,
    data_dir: str,
    filters: Filters = STEADY_IT_JOBS,
    compare_by: str | None = "country",
    chosen: Sequence[str] = (),
) -> DataFrame:
    """Build the time-series dashboard: daily postings for the ``chosen`` comparison values (default: top eight)."""
    return boards.timeseries(
        read_master_records(spark, data_dir), filters, compare_by, chosen
    )


def overview_board(
    spark: SparkSession,
    data_dir: str,
    filters: Filters = FLEXIBLE_JOBS_NEARBY,
    compare_by: str | None = "source",
    chosen: Sequence[str] = ("alder", "cedar", UNKNOWN),
) -> DataFrame:
    """Build the overview dashboard: daily row counts, overall and for each ``chosen`` comparison value."""
    return boards.overview(
        read_master_records(spark, data_dir), filters, compare_by, chosen
    )


def filter_postings(
    spark: SparkSession, data_dir: str, filters: Filters = BACKEND_ENGINEERS
) -> DataFrame:
    """Return the sightings that match the dashboard filters."""
    filtered_df = filters.apply(_read_sightings(spark, data_dir))
    return filtered_df.select(
        "feed_id",
        "day",
        "source",
        "title",
        "company",
        "country",
        "work_mode",
        "domain_l2",
    )


def filter_counts(
    spark: SparkSession, data_dir: str, filters: Mapping[str, Filters] = SAVED_FILTERS
) -> DataFrame:
    """Count the sightings that match each named filter, alongside the unfiltered total."""
    return count_matches(_read_sightings(spark, data_dir), filters)


def trailing_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, postings and active days over the last 7, 30 and 90 days of data and over the full history."""
    return series.count_trailing(
        _read_sightings(spark, data_dir), latest_time(read_feed(spark, data_dir))
    )


def facet_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the options for each dashboard filter, excluding placeholders."""
    return facets.list_options(
        with_scrape_day(read_feed(spark, data_dir, heavy=True)), FILTER_FACETS
    )


def facet_options_unknown_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the options for the overview dashboard's nine facets, with ``Unknown`` sorted last."""
    return facets.list_options_with_unknown(
        with_scrape_day(read_feed(spark, data_dir, heavy=True)), OVERVIEW_FACETS
    )


def cascading_facets(
    spark: SparkSession,
    data_dir: str,
    filters: Filters = CASCADE_FILTERS,
    selections: Mapping[str, Sequence[str]] = CASCADE_SELECTIONS,
) -> DataFrame:
    """List the options for the three cascading domain levels, given the current filters and selections."""
    return facets.list_cascading_options(
        filters.apply(_read_sightings(spark, data_dir)), selections
    )


def compare_options(
    spark: SparkSession, data_dir: str, scenarios: Mapping[str, Filters] = SCENARIOS
) -> DataFrame:
    """List each comparison dimension's values under each scenario's filters, with the top eight preselected."""
    return facets.comparison_values(
        _read_sightings(spark, data_dir), COMPARISON_DIMENSIONS, scenarios
    )


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily row and distinct URL counts, plus whichever of the two the dashboards use as the job count."""
    return series.count_daily(
        with_scrape_day(read_feed(spark, data_dir)), clean("job_url")
    )


def daily_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily postings by dimension and value. This is the source table for all comparison charts."""
    return series.count_daily_by(
        _read_sightings(spark, data_dir), (*FILTER_FACETS, *DOMAIN_LEVELS)
    )


def compare_series_wide(
    spark: SparkSession,
    data_dir: str,
    dimension: str = "work_mode",
    chosen: Mapping[str, str] = WORK_MODE_SERIES,
) -> DataFrame:
    """Pivot daily counts into one column per ``chosen`` value, alongside the overall count."""
    return series.pivot_daily_counts(
        _read_sightings(spark, data_dir), dimension, chosen
    )


def title_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent keywords in job titles."""
    return series.top_keywords(_read_sightings(spark, data_dir))
