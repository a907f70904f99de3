"""Exact and approximate job market analytics queries."""

from pyspark.sql import DataFrame, SparkSession

from jobloom.functions.placeholders import clean
from jobloom.operators import market, sketches, vacancies
from jobloom.operators.history import compute_posting_lifetimes
from jobloom.operators.series import keyword_gains
from jobloom.operators.sightings import dated_sightings, latest_time
from jobloom.operators.taxonomy import Taxonomy
from jobloom.sources.tables import read_current_postings, read_feed
from jobloom.sources.warehouse import Warehouse


def _read_sightings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return dated_sightings(read_feed(spark, data_dir, heavy=True), *columns)


def salary_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate advertised salaries by domain and pay period."""
    return market.pay_by_domain(read_current_postings(spark, data_dir))


def experience_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of required experience bands for each domain."""
    return market.experience_bands(
        read_current_postings(spark, data_dir, heavy=True),
        Taxonomy.read(spark, data_dir),
    )


def skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most requested skills in each domain."""
    return market.top_skills(read_current_postings(spark, data_dir))


def top_employers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top ten employers by posting count, with their IT and remote posting counts."""
    return market.top_employers(read_current_postings(spark, data_dir))


def rising_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's title keywords with the largest week-over-week increase in postings."""
    return keyword_gains(_read_sightings(spark, data_dir, "title"))


def posting_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each posting's listing duration, longest gap between sightings and open status."""
    return compute_posting_lifetimes(
        _read_sightings(spark, data_dir), latest_time(read_feed(spark, data_dir))
    )


def open_postings_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open, new and closed postings by day and domain, with the mean age of the open postings."""
    return vacancies.count_open_postings(_read_sightings(spark, data_dir, "domain_l1"))


def publication_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each posting's publication date from the portals' absolute and relative dates, and its collection lag."""
    return vacancies.publication_lags(_read_sightings(spark, data_dir, "posted_date"))


def approx_daily_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct postings and employers by day and source, for frequently refreshed dashboards."""
    return sketches.estimate_daily(_read_sightings(spark, data_dir, "company"))


def approx_rolling_postings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish daily sketches and use them to estimate rolling 7-, 30- and 90-day posting counts for each day."""
    summaries_df = sketches.summarize_days(_read_sightings(spark, data_dir))
    return sketches.estimate_rolling(
        Warehouse(spark, out_dir).table("daily_summaries").publish(summaries_df).read()
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the URLs, employers and locations that make up at least 1% of the feed, with approximate counts."""
    dimensions = {name: clean(name) for name in ("job_url", "company", "location")}
    return sketches.frequent_values(read_feed(spark, data_dir), dimensions)


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly salary quantiles by country."""
    return sketches.monthly_pay_quantiles(read_current_postings(spark, data_dir))
