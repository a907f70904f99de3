"""Queries over fetched pages: link extraction, screening, field parsing and end-to-end ingestion into portal tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.functions.text import join_list
from jobloom.jobs.crawl import COLLECTED_URLS, PAGE_COUNTS, ingest_crawl, publish_parsed
from jobloom.jobs.exports import export_lines
from jobloom.jobs.ingest import read_ingested
from jobloom.operators.taxonomy import Taxonomy
from jobloom.pages import alder, birch, cedar, listings
from jobloom.pages.headers import read_headers
from jobloom.pages.layout import PortalLayout
from jobloom.pages.postings import read_field_elements
from jobloom.pages.screening import failed_pages, with_page_status
from jobloom.sources.scratch import checkpoint
from jobloom.sources.tables import read_table
from jobloom.sources.warehouse import Warehouse


def _read_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_pages", heavy=True)


def _read_detail_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "detail_pages", heavy=True)


def _read_target_countries(spark: SparkSession, data_dir: str) -> dict[int, str]:
    return listings.target_countries(read_table(spark, data_dir, "search_targets"))


def _select_page_fields(elements: DataFrame, fields: dict[str, Column]) -> DataFrame:
    return elements.select(
        "page_id", *(column.alias(name) for name, column in fields.items())
    )


def _read_birch_content(spark: SparkSession, data_dir: str) -> DataFrame:
    return birch.with_content(
        read_field_elements(_read_detail_pages(spark, data_dir), birch.LAYOUT)
    )


def listing_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing URLs to fetch for every portal and country, with fetch counts and latest fetch times."""
    targets = read_table(spark, data_dir, "search_targets")
    return listings.build_crawl_frontier(
        targets, read_table(spark, data_dir, "listing_pages")
    )


def listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all links from the listing pages as absolute URLs."""
    return listings.extract_links(_read_listing_pages(spark, data_dir))


def collect_job_urls(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each crawl's distinct posting URLs in first-seen order, and export those to be fetched as text."""
    urls = listings.collect_urls(_read_listing_pages(spark, data_dir))
    target_table = Warehouse(spark, out_dir).table(COLLECTED_URLS)
    export_lines(
        target_table, urls.filter("within_limit"), "job_url", ["crawl_id", "url_rank"]
    )
    return urls


def screen_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each fetched page's status and quarantine the unusable pages."""
    screened_pages = checkpoint(with_page_status(_read_detail_pages(spark, data_dir)))
    Warehouse(spark, out_dir).quarantine("pages").publish(failed_pages(screened_pages))
    return screened_pages.select("page_id", "portal", "status")


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each crawl's fetched and usable URLs to detect blocking and missing pages."""
    return listings.compute_crawl_coverage(
        _read_listing_pages(spark, data_dir),
        with_page_status(_read_detail_pages(spark, data_dir)),
    )


def refetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collectors' retry queue: URLs within each crawl's fetch limit that have no usable page."""
    return listings.urls_to_refetch(
        _read_listing_pages(spark, data_dir),
        with_page_status(_read_detail_pages(spark, data_dir)),
    )


def page_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the job ID, title, company and company link from every portal's pages."""
    return read_headers(_read_detail_pages(spark, data_dir))


def labelled_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract location, date, employment type, level, pay and experience from the labelled text on alder's pages."""
    return _select_page_fields(
        read_field_elements(_read_detail_pages(spark, data_dir), alder.LAYOUT),
        alder.labelled_fields(),
    )


def skills_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and count the skills listed under the skills heading on alder's pages."""
    page_skills = read_field_elements(
        _read_detail_pages(spark, data_dir), alder.LAYOUT
    ).withColumn("listed", alder.listed_skills())
    return _select_page_fields(
        page_skills,
        {"skills": join_list(F.col("listed")), "skill_count": F.size("listed")},
    )


def overview_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the overview table on birch's pages into normalised label-value pairs."""
    return _read_birch_content(spark, data_dir).select(
        "page_id", F.explode("overview").alias("label", "value")
    )


def description_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The applicant count and the duration or working hours on birch's pages."""
    return _select_page_fields(
        _read_birch_content(spark, data_dir), birch.extract_applicants_and_commitment()
    )


def description_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the skills under a heading on birch's pages, falling back to keyword lines and then the overview."""
    return _select_page_fields(
        _read_birch_content(spark, data_dir), {"found": birch.extract_skills()}
    ).select("page_id", "found.*")


def card_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract location, posting age, applicants, work mode and employment type from the job card on cedar's pages."""
    return _select_page_fields(
        read_field_elements(_read_detail_pages(spark, data_dir), cedar.LAYOUT),
        cedar.card_facts(),
    )


def inline_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the description's inline label values and the skills paragraph from cedar's pages."""
    return _select_page_fields(
        read_field_elements(_read_detail_pages(spark, data_dir), cedar.LAYOUT),
        cedar.inline_fields(),
    )


def _parse_and_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None, layout: PortalLayout
) -> DataFrame:
    taxonomy = Taxonomy.read(spark, data_dir)
    countries = (
        _read_target_countries(spark, data_dir) if layout.searches_by_country else {}
    )
    return publish_parsed(
        Warehouse(spark, out_dir),
        _read_detail_pages(spark, data_dir),
        layout,
        taxonomy,
        countries,
    ).read()


def parse_alder_postings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish alder's usable pages as classified postings."""
    return _parse_and_publish(spark, data_dir, out_dir, alder.LAYOUT)


def parse_birch_postings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish birch's usable pages as classified postings, filling null strings with the portal's placeholder."""
    return _parse_and_publish(spark, data_dir, out_dir, birch.LAYOUT)


def parse_cedar_postings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish cedar's usable pages as classified postings, taking each page's country from its search target."""
    return _parse_and_publish(spark, data_dir, out_dir, cedar.LAYOUT)


def ingest_crawled_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Collect, screen, parse, classify and upsert a crawl, then return the portal tables with per-posting page counts."""
    warehouse = Warehouse(spark, out_dir, data_dir)
    taxonomy = Taxonomy.read(spark, data_dir)
    countries = _read_target_countries(spark, data_dir)
    reports = ingest_crawl(
        warehouse,
        _read_listing_pages(spark, data_dir),
        _read_detail_pages(spark, data_dir),
        taxonomy,
        countries,
    )
    postings = read_ingested(
        warehouse, {portal: report.first_new_row for portal, report in reports.items()}
    )
    page_counts = warehouse.table(PAGE_COUNTS).read()
    return postings.join(page_counts, ["portal", "portal_key"], "left").fillna(
        {"page_count": 0}
    )
