"""Extract the header fields of a posting page: job ID, title, company and company link."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.functions.text import trim
from jobloom.functions.urls import resolve_url
from jobloom.pages.elements import first_attribute, first_text, read_elements
from jobloom.pages.markup import first
from jobloom.pages.registry import LAYOUTS, by_layout

HEADER_PICKS = {
    layout.name: {
        "titles": first(*layout.titles),
        "companies": first(*layout.companies),
        "company_links": first(*layout.company_links, attribute="href", text=False),
    }
    for layout in LAYOUTS
}


def with_headers(elements: DataFrame) -> DataFrame:
    """Add the four header fields to pages parsed with ``HEADER_PICKS``."""
    url_columns = {
        "_own": F.rtrim(trim("url"), F.lit("/")),
        "_base": by_layout(lambda layout: layout.portal.base_url),
        "_href": trim(first_attribute("company_links")),
    }
    header_columns = {
        "job_id": by_layout(lambda layout: layout.job_id(F.col("_own"))),
        "title": first_text("titles"),
        "company": first_text("companies"),
        "company_link": resolve_url(F.col("_base"), F.col("_href")),
    }
    return (
        elements.withColumns(url_columns)
        .withColumns(header_columns)
        .drop(*url_columns, "titles", "companies", "company_links")
    )


def read_headers(pages: DataFrame) -> DataFrame:
    """Extract the header fields from all pages of supported portals, regardless of page status."""
    supported_pages = pages.filter(F.col("portal").isin(*HEADER_PICKS)).select(
        "page_id", "portal", "url", "html"
    )
    return with_headers(read_elements(supported_pages, HEADER_PICKS)).drop("url")
