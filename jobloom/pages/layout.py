"""Per-portal configuration for crawling and parsing pages."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from jobloom.pages.elements import Picks
from jobloom.portals import Portal


class SearchResult(NamedTuple):
    """One result on a listing page: the page's URL, the result's trimmed attribute and the hrefs inside it."""

    page_url: Column
    attribute: Column
    links: Column


@dataclass(frozen=True, eq=False)
class PortalLayout:
    """CSS selectors and column expressions for parsing one portal's pages.

    Attributes:
        portal: The portal this layout applies to.
        search_path: Builds a listing page's path from the page number, the portal's country code and the country.
        results: Selector matching one element per search result.
        result_url: Returns a search result's posting URL, or null if it does not link to a posting.
        job_id: Extracts the job ID from a posting URL whose trailing slashes have been stripped.
        titles: Title selectors. Later selectors are fallbacks, as in ``companies`` and ``company_links``.
        field_picks: The elements to extract for the remaining posting fields.
        with_fields: Adds those fields and the classifier's ``description`` input to pages parsed with ``field_picks``.
        result_attribute: The HTML attribute that identifies a search result's target.
        searches_by_country: Whether the portal is searched once per search target, or only in the home country.
        landmark: Selector for a required element. A posting page without it is incomplete.
        login_form: Selectors for the portal's login form, if it has a login wall.
        gap_text: Optional placeholder for null strings in the portal's postings.
    """

    portal: Portal
    search_path: Callable[[Column, Column, Column], Column]
    results: str
    result_url: Callable[[SearchResult], Column]
    job_id: Callable[[Column], Column]
    titles: tuple[str, ...]
    companies: tuple[str, ...]
    company_links: tuple[str, ...]
    field_picks: Picks
    with_fields: Callable[[DataFrame], DataFrame]
    result_attribute: str = "href"
    searches_by_country: bool = False
    landmark: str = "html"
    login_form: tuple[str, ...] = ()
    gap_text: str | None = None

    @property
    def name(self) -> str:
        return self.portal.name
