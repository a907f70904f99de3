"""Transform fetched detail pages into classified postings in the common schema."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.functions.placeholders import UNKNOWN
from jobloom.functions.text import trim
from jobloom.functions.values import nested_literal
from jobloom.operators.columns import ensure_columns
from jobloom.operators.taxonomy import ROLE_TEXT_COLUMNS, Taxonomy, role_text
from jobloom.pages.elements import read_elements
from jobloom.pages.headers import HEADER_PICKS, with_headers
from jobloom.pages.layout import PortalLayout
from jobloom.pages.screening import OK, with_page_status
from jobloom.portals import HOME_COUNTRY
from jobloom.schema import DETAIL_COLUMNS, POSTING_COLUMNS


def read_field_elements(pages: DataFrame, layout: PortalLayout) -> DataFrame:
    """Extract the field elements from one portal's pages, regardless of page status."""
    portal_pages = pages.filter(F.col("portal") == layout.name).select(
        "page_id", "portal", "html"
    )
    return read_elements(portal_pages, {layout.name: layout.field_picks})


def read_pages(pages: DataFrame, layouts: Sequence[PortalLayout]) -> DataFrame:
    """Extract the status, headers and field elements of the given portals' pages in a single pass.

    If a portal is keyed by job ID, an otherwise usable page without one gets the status ``no_job_id``.
    """
    picks = {
        layout.name: HEADER_PICKS[layout.name] | layout.field_picks
        for layout in layouts
    }
    parsed_pages = with_headers(
        with_page_status(pages.filter(F.col("portal").isin(*picks)), picks)
    )
    requires_job_id = F.col("portal").isin(
        [layout.name for layout in layouts if layout.portal.key == "job_id"]
    )
    is_missing_key = (
        (F.col("status") == OK) & requires_job_id & F.col("job_id").isNull()
    )
    return parsed_pages.withColumn(
        "status", F.when(is_missing_key, "no_job_id").otherwise(F.col("status"))
    )


def _country(layout: PortalLayout, countries: Mapping[int, str]) -> Column:
    """Return the country of the search that found the page."""
    if not layout.searches_by_country:
        return F.lit(HOME_COUNTRY)
    target_country = nested_literal(dict(countries), "map<string, string>")[
        F.col("target_id").cast("string")
    ]
    return F.coalesce(target_country, F.lit(UNKNOWN))


def to_postings(
    parsed_pages: DataFrame,
    layout: PortalLayout,
    taxonomy: Taxonomy,
    countries: Mapping[int, str],
) -> DataFrame:
    """Convert one portal's usable pages from ``read_pages`` into classified postings, keeping ``page_id``."""
    source_columns = {
        "country": _country(layout, countries),
        "job_url": trim("url"),
        "source": F.col("portal"),
        "scraped_at": F.col("fetched_at"),
    }
    usable_pages = parsed_pages.filter(
        (F.col("portal") == layout.name) & (F.col("status") == OK)
    ).withColumns(source_columns)
    fields = ensure_columns(
        layout.with_fields(usable_pages), (*DETAIL_COLUMNS, *ROLE_TEXT_COLUMNS)
    )
    postings = (
        taxonomy.classify(fields, role_text())
        .select("*", "role.*")
        .select("page_id", *POSTING_COLUMNS)
    )
    return postings.fillna(layout.gap_text) if layout.gap_text else postings
