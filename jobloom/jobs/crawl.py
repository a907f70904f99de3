"""Ingest crawl results: publish parsed postings, quarantine failed pages and upsert the portal tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.functions.identity import portal_key
from jobloom.functions.text import trim
from jobloom.jobs.exports import export_lines
from jobloom.jobs.ingest import IngestReport, ingest_portal
from jobloom.operators.taxonomy import Taxonomy
from jobloom.pages.layout import PortalLayout
from jobloom.pages.listings import CRAWL_KEYS, urls_to_fetch
from jobloom.pages.postings import read_pages, to_postings
from jobloom.pages.registry import LAYOUTS
from jobloom.pages.screening import OK, failed_pages
from jobloom.portals import Portal
from jobloom.session import run_concurrently
from jobloom.sources.scratch import checkpoint
from jobloom.sources.snapshots import Version
from jobloom.sources.warehouse import Warehouse

COLLECTED_URLS = "collected_urls"
PAGE_COUNTS = "reports/page_counts"


def publish_parsed(
    warehouse: Warehouse,
    pages: DataFrame,
    layout: PortalLayout,
    taxonomy: Taxonomy,
    countries: Mapping[int, str],
) -> Version:
    """Parse and publish one portal's pages as postings, writing failed pages to the ``skipped`` part."""
    parsed_df = checkpoint(read_pages(pages, [layout]))
    draft = warehouse.table(f"parsed/{layout.name}").draft()
    write_tasks = [
        lambda: draft.write(to_postings(parsed_df, layout, taxonomy, countries)),
        lambda: draft.write(failed_pages(parsed_df), "skipped"),
    ]
    run_concurrently(warehouse.spark, write_tasks)
    return draft.commit()


def ingest_crawl(
    warehouse: Warehouse,
    listings: DataFrame,
    pages: DataFrame,
    taxonomy: Taxonomy,
    countries: Mapping[int, str],
) -> dict[Portal, IngestReport]:
    """Upsert postings from valid pages whose URLs were collected within their crawl's limit.

    Also publishes the collected URLs and page counts per posting, and quarantines failed pages. Pages are parsed
    before the join with the URLs to avoid shuffling their HTML.
    """
    urls_df, parsed_df = run_concurrently(
        warehouse.spark,
        [
            lambda: checkpoint(urls_to_fetch(listings)),
            lambda: checkpoint(read_pages(pages, LAYOUTS)),
        ],
    )
    valid_df = parsed_df.filter(F.col("status") == OK).withColumn(
        "job_url", trim("url")
    )
    matched_df = valid_df.join(urls_df, [*CRAWL_KEYS, "job_url"], "left_semi")

    def upsert(layout: PortalLayout) -> IngestReport:
        postings = checkpoint(to_postings(matched_df, layout, taxonomy, countries))
        return ingest_portal(warehouse, layout.portal, postings, arrival="page_id")

    def publish_page_counts() -> None:
        by_posting = matched_df.groupBy("portal", portal_key().alias("portal_key"))
        warehouse.table(PAGE_COUNTS).publish(
            by_posting.agg(F.count("*").alias("page_count"))
        )

    audit_tasks = [
        publish_page_counts,
        partial(
            export_lines,
            warehouse.table(COLLECTED_URLS),
            urls_df,
            "job_url",
            ["crawl_id", "url_rank"],
        ),
        partial(warehouse.quarantine("pages").publish, failed_pages(parsed_df)),
    ]
    results = run_concurrently(
        warehouse.spark,
        [*(partial(upsert, layout) for layout in LAYOUTS), *audit_tasks],
    )
    return {layout.portal: report for layout, report in zip(LAYOUTS, results)}
