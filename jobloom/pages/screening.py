"""Classify posting pages as usable, empty, incomplete, or blocked by a bot challenge or login wall."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.functions.text import contains_any
from jobloom.pages.elements import Picks, first_text, is_present, read_elements
from jobloom.pages.markup import first
from jobloom.pages.registry import LAYOUTS, by_layout

OK = "ok"
BLOCKED = ("challenge", "login")

# Lowercase substrings that indicate a bot challenge in the title or body, or a login wall in the final URL.
CHALLENGE_TITLES = ("attention required", "cloudflare")
CHALLENGE_TEXTS = ("verify you are human",)
LOGIN_URLS = ("authwall", "/login", "checkpoint")


def _screening_picks(
    required_selector: str = "html", login_selectors: Sequence[str] = ()
) -> Picks:
    return {
        "page_title": first("title"),
        "page_body": first("body"),
        "login_form": first(*login_selectors, text=False),
        "landmark": first(required_selector, text=False),
    }


def _status() -> Column:
    title = F.lower(first_text("page_title"))
    body = F.lower(first_text("page_body"))
    has_login_wall = by_layout(lambda layout: bool(layout.login_form))
    is_login_page = contains_any(F.lower("final_url"), LOGIN_URLS) | is_present(
        "login_form"
    )
    return (
        F.when(F.col("is_empty"), "empty")
        .when(
            contains_any(title, CHALLENGE_TITLES) | contains_any(body, CHALLENGE_TEXTS),
            "challenge",
        )
        .when(has_login_wall & is_login_page, "login")
        .when(~is_present("landmark"), "incomplete")
        .otherwise(OK)
    )


def with_page_status(
    pages: DataFrame, extra_picks: Mapping[str, Picks] | None = None
) -> DataFrame:
    """Replace each detail page's ``html`` with ``status``, extracting its portal's ``extra_picks`` in the same pass."""
    extra_picks = extra_picks or {}
    picks = {
        layout.name: _screening_picks(layout.landmark, layout.login_form)
        | extra_picks.get(layout.name, {})
        for layout in LAYOUTS
    }
    is_empty = ~F.coalesce(F.col("html").rlike(r"(?U)\S"), F.lit(False))
    elements = read_elements(
        pages.withColumn("is_empty", is_empty), picks, others=_screening_picks()
    )
    return elements.withColumn("status", _status()).drop(
        "is_empty", *_screening_picks()
    )


def failed_pages(screened_pages: DataFrame) -> DataFrame:
    """Return quarantine records for the pages that failed screening."""
    return screened_pages.filter(F.col("status") != OK).select(
        "page_id", "crawl_id", "portal", "url", "final_url", "fetched_at", "status"
    )
