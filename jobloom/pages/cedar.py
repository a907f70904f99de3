"""Page layout for cedar: a job card with a metadata line and badges, and a description with inline labels."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.functions.text import any_of, extract_group, contains_any, split_list
from jobloom.functions.urls import form_encode
from jobloom.functions.values import nested_literal
from jobloom.pages.elements import all_texts, first_text
from jobloom.pages.layout import PortalLayout, SearchResult
from jobloom.pages.markup import select_all, first
from jobloom.portals import CEDAR

RESULTS_PER_PAGE = 25

# Lowercase substrings that identify the posting's age in the metadata line.
AGE_WORDS = ("ago", "today", "yesterday")

# Lowercase badge text mapped to its canonical value.
WORK_MODE_BADGES = {
    "remote": "Remote",
    "hybrid": "Hybrid",
    "on-site": "On-site",
    "onsite": "On-site",
}
EMPLOYMENT_BADGES = {
    name.lower(): name
    for name in ("Full-time", "Part-Time", "Contract", "Internship", "Temporary")
}

# Labels embedded in a description. Each label's value extends to the next label.
INLINE_LABELS = ("position", "type", "compensation", "location", "commitment")


def card_facts() -> dict[str, Column]:
    """Extract location, age and applicants from the metadata line, and work mode and employment type from badges."""
    metadata_items = split_list(first_text("facts"), "·")

    def last_element(values: Column) -> Column:
        return F.try_element_at(values, F.lit(-1))

    def find_last_item(*keywords: str) -> Column:
        return last_element(
            F.filter(
                metadata_items,
                lambda item, i: (i > 0) & contains_any(F.lower(item), keywords),
            )
        )

    def find_last_badge(canonical_names: Mapping[str, str]) -> Column:
        lookup = nested_literal(dict(canonical_names), "map<string, string>")
        return last_element(
            F.array_compact(
                F.transform(all_texts("badges"), lambda badge: lookup[F.lower(badge)])
            )
        )

    return {
        "location": F.get(metadata_items, 0),
        "posted_date": find_last_item(*AGE_WORDS),
        "num_applicants": find_last_item("applicant"),
        "work_mode": find_last_badge(WORK_MODE_BADGES),
        "employment_type": find_last_badge(EMPLOYMENT_BADGES),
    }


def inline_fields() -> dict[str, Column]:
    """Extract the description's inline label values and the skills paragraph."""
    next_label_pattern = rf"(?={any_of(INLINE_LABELS)}\s*:|\z)"
    label_values = {
        label: F.trim(
            extract_group(
                first_text("about"), rf"(?isu){label}\s*:\s*(.+?){next_label_pattern}"
            )
        )
        for label in INLINE_LABELS
        if label != "location"
    }
    return label_values | {"skills": first_text("skills_paragraph")}


def _job_id(url: Column) -> Column:
    return extract_group(url, "/jobs/view/([0-9]+)")


def _job_url(job_id: Column) -> Column:
    """Build a posting's canonical URL from its job ID."""
    return F.concat(F.lit(f"{CEDAR.base_url}/jobs/view/"), job_id, F.lit("/"))


def _with_fields(elements: DataFrame) -> DataFrame:
    fields = elements.withColumns(
        card_facts() | inline_fields() | {"job_url": _job_url(F.col("job_id"))}
    )
    return fields.withColumn(
        "description", F.coalesce(first_text("about"), F.col("skills"))
    )


def _search_path(page_no: Column, geo_id: Column, country: Column) -> Column:
    offset = (page_no - 1) * RESULTS_PER_PAGE
    return F.format_string(
        "/jobs/search/?geoId=%s&location=%s&sortBy=R&start=%d",
        geo_id,
        form_encode(country),
        offset,
    )


def _result_url(card: SearchResult) -> Column:
    linked_id = F.get(F.array_compact(F.transform(card.links, _job_id)), 0)
    return _job_url(
        F.when(card.attribute.rlike(r"\A[0-9]+\z"), card.attribute).otherwise(linked_id)
    )


LAYOUT = PortalLayout(
    portal=CEDAR,
    search_path=_search_path,
    searches_by_country=True,
    results="div.job-card",
    result_attribute="data-job-id",
    result_url=_result_url,
    job_id=_job_id,
    titles=("h1 a",),
    companies=("div.org a", "a[href*='/company/']"),
    company_links=("div.org a", "a[href*='/company/']"),
    field_picks={
        "facts": first("div.facts"),
        "badges": select_all("div.prefs strong"),
        "about": first("div.about"),
        "skills_paragraph": first("p", after="h3.skills-head"),
    },
    with_fields=_with_fields,
    landmark="div.job-pane",
    login_form=("input#username", "input#password", "button[type=submit]"),
)
