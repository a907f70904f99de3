"""Parse birch pages: an overview table of labels and values, and a free-text description."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.functions.conditions import infer_work_mode
from jobloom.functions.text import (
    WORD_END,
    WORD_START,
    any_of,
    extract_group,
    join_list,
    null_if_empty,
    split_list,
    collapse_whitespace,
)
from jobloom.functions.urls import resolve_url, url_path, without_fragment
from jobloom.pages.elements import all_texts, as_text, first_attribute, first_text
from jobloom.pages.layout import PortalLayout, SearchResult
from jobloom.pages.markup import select_all, first
from jobloom.portals import BIRCH

# URL pattern that distinguishes postings from other links on a listing page.
JOB_URL = r"(?is)\Ahttps://(?:www\.)?birch\.example/.+-[0-9]+\z"

# Descriptions of this length or shorter are treated as stubs and ignored.
STUB_LENGTH = 30

# Overview labels for tag lists and for the commitment field, in order of precedence.
TAG_LABELS = ("category", "position type", "education")
COMMITMENT_LABELS = (
    "contract duration",
    "duration",
    "working hours",
    "work hours",
    "shift",
)

# Line prefixes that end a skills section, and keywords that identify skill lines outside such a section.
NEXT_SECTIONS = (
    "how to apply",
    "application",
    "apply",
    "click here",
    "responsibilities",
    "job responsibilities",
    "qualification",
    "requirements",
    "overview",
)
SKILL_WORDS = (
    "skill",
    "ms office",
    "excel",
    "python",
    "seo",
    "communication",
    "presentation",
)
MAX_SECTION_SKILLS = 20
MAX_SKILL_LINES = 15


def _overview_pair(row: Column) -> Column:
    label = F.lower(as_text(row.cells[0].lines))
    cell = row.cells[1]
    markup_value = F.when(
        label.isin(*TAG_LABELS), join_list(all_texts(cell.tags))
    ).when(label == "city", first_text(cell.locality))
    return F.struct(
        label.alias("label"),
        F.coalesce(markup_value, as_text(cell.lines)).alias("value"),
    )


def with_content(elements: DataFrame) -> DataFrame:
    """Add ``description_lines`` and an ``overview`` map, keeping the last value for duplicate labels."""
    rows = F.filter(
        "overview_rows",
        lambda row: (F.size(row.cells) > 1) & F.get(row.cells, 0).lines.isNotNull(),
    )
    reversed_pairs = F.col("_pairs")
    unique_pairs = F.filter(
        reversed_pairs,
        lambda pair, i: F.array_position(reversed_pairs.label, pair.label) == i + 1,
    )
    descriptions = F.filter(
        F.col("descriptions").lines, lambda lines: F.length(lines) > STUB_LENGTH
    )
    return (
        elements.withColumn("_pairs", F.reverse(F.transform(rows, _overview_pair)))
        .withColumns(
            {
                "overview": F.map_from_entries(unique_pairs),
                "description_lines": F.get(descriptions, 0),
            }
        )
        .drop("_pairs")
    )


def extract_applicants_and_commitment() -> dict[str, Column]:
    """The applicant count, and the duration or working hours, from the overview or else the description."""
    lines = F.col("description_lines")
    overview = F.col("overview")

    def extract_after(label: str) -> Column:
        return extract_group(lines, rf"(?iu){WORD_START}{label}\s*[:\-]\s*([^\n]+)")

    applicant_count = extract_group(
        lines, rf"(?iu){WORD_START}([0-9]{{1,6}})\s+applicants?{WORD_END}"
    )
    duration_pattern = (
        rf"(?iu){WORD_START}for\s+([0-9]+)\s*((?:month|year)s?){WORD_END}"
    )
    return {
        "num_applicants": F.concat(applicant_count, F.lit(" applicants")),
        "commitment": F.coalesce(
            *(overview[label] for label in COMMITMENT_LABELS),
            extract_after("duration"),
            F.concat(
                extract_group(lines, duration_pattern, 1),
                F.lit(" "),
                extract_group(lines, duration_pattern, 2),
            ),
            extract_after(r"work(?:ing)?\shours?"),
        ),
    }


def _section_skills(lines: Column) -> Column:
    heading_pattern = "(?:skills?|competencies)"
    body_pattern = rf"(.*?)(?:\n{any_of(NEXT_SECTIONS)}|\z)"
    delimited_heading = rf"(?isu){heading_pattern}\s*[:\-]"
    bare_heading = rf"(?isu){heading_pattern}(?=\n)"
    section = F.when(
        lines.rlike(delimited_heading),
        extract_group(lines, delimited_heading + body_pattern),
    ).otherwise(extract_group(lines, bare_heading + body_pattern))
    items = split_list(F.translate(section, "–", "-"), "[•\n]")
    return F.slice(
        F.filter(items, lambda item: F.length(item) > 2), 1, MAX_SECTION_SKILLS
    )


def _skill_lines(lines: Column) -> Column:
    def append_distinct(acc: Column, line: Column) -> Column:
        is_duplicate = F.exists(
            acc, lambda existing: F.lower(existing) == F.lower(line)
        )
        return F.when((F.size(acc) >= MAX_SKILL_LINES) | is_duplicate, acc).otherwise(
            F.array_append(acc, line)
        )

    skill_pattern = rf"(?imud)^(?=.{{3,90}}$).*{any_of(SKILL_WORDS)}.*"
    matches = F.regexp_extract_all(lines, F.lit(skill_pattern), 0)
    return F.aggregate(matches, F.array().cast("array<string>"), append_distinct)


def skills_by_method() -> dict[str, Column]:
    """Return each extraction method's skills list in order of precedence; null if the method finds nothing."""
    lines = F.col("description_lines")
    overview = F.col("overview")
    return {
        "heading": join_list(_section_skills(lines)),
        "lines": join_list(_skill_lines(lines)),
        "overview": join_list(F.array(overview["education"], overview["category"])),
    }


def extract_skills() -> Column:
    """Return a struct of ``skills`` and the first ``method`` that found any, or null if none did."""
    results = [
        F.struct(skills.alias("skills"), F.lit(method).alias("method"))
        for method, skills in skills_by_method().items()
    ]
    return F.get(
        F.filter(F.array(*results), lambda result: result.skills.isNotNull()), 0
    )


def _with_fields(elements: DataFrame) -> DataFrame:
    overview = F.col("overview")
    text = as_text(F.col("description_lines"))
    return with_content(elements).withColumns(
        extract_applicants_and_commitment()
        | {
            "location": overview["city"],
            "posted_date": F.coalesce(
                null_if_empty(collapse_whitespace(first_attribute("dates_posted"))),
                overview["posted date"],
            ),
            "work_mode": infer_work_mode(text, overview["city"]),
            "employment_type": overview["position type"],
            "position": overview["position level"],
            "type": overview["position type"],
            "compensation": overview["salary"],
            "skills": F.coalesce(*skills_by_method().values()),
            "industry": overview["category"],
            "description": text,
        }
    )


def _search_path(page_no: Column, geo_id: Column, country: Column) -> Column:
    return F.format_string("/jobs?page=%d", page_no)


def _result_url(result: SearchResult) -> Column:
    return extract_group(
        without_fragment(resolve_url(result.page_url, result.attribute)), JOB_URL, 0
    )


def _job_id(url: Column) -> Column:
    return extract_group(url_path(url), r"-([0-9]++)/*+\z")


_CELLS = select_all(
    "td",
    inside={
        "tags": select_all("span.tag"),
        "locality": first("[itemprop=addressLocality]"),
    },
)

LAYOUT = PortalLayout(
    portal=BIRCH,
    search_path=_search_path,
    results="a",
    result_url=_result_url,
    job_id=_job_id,
    titles=("h1.job-title", "h1"),
    companies=(".company-title", "h3.job-company a"),
    company_links=("h3.job-company a", "a[href*='employer/']"),
    field_picks={
        "overview_rows": select_all(
            "div.overview tr", text=False, inside={"cells": _CELLS}
        ),
        "descriptions": first("#job-body", ".employer-text", "[itemprop=description]"),
        "dates_posted": first(
            "meta[itemprop=datePosted]", attribute="content", text=False
        ),
    },
    with_fields=_with_fields,
    gap_text="Non",
)
