"""Parse alder pages: free text with "Label : value" lines and a list under a skills heading."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.functions.conditions import infer_work_mode
from jobloom.functions.text import (
    WORD_END,
    WORD_START,
    any_of,
    extract_group,
    contains_any,
    join_list,
)
from jobloom.pages.elements import as_text, first_lines, first_text
from jobloom.pages.layout import PortalLayout, SearchResult
from jobloom.pages.markup import first
from jobloom.portals import ALDER

RESULTS_PER_PAGE = 30

# Paths of links in search result headings that do not point to a posting.
NON_JOB_PATHS = ("/employer/", "/search")

# Values as spelled on the portal, in order of precedence.
EMPLOYMENT_TYPES = ("Full Time", "Part Time", "Contract", "Internship", "Freelance")
LEVELS = ("Entry Level", "Mid Level", "Senior Level", "Top Level")

# The skills list has no end delimiter, so it is extracted from a fixed-length block.
SKILLS_HEADING = "skills required"
SKILLS_BLOCK_LENGTH = 800
MAX_SKILLS = 30
NON_SKILL_PHRASES = (SKILLS_HEADING, "apply now", "job description")


def _first_mentioned(lines: Column, options: Sequence[str]) -> Column:
    """Return the first option with a whole-word match. Word boundaries are checked only after the literal matches."""
    return F.coalesce(
        *(
            F.when(
                lines.rlike(f"(?iu){option}(?<={WORD_START}{option}){WORD_END}"), option
            )
            for option in options
        )
    )


def labelled_fields() -> dict[str, Column]:
    """Extract the fields identified by a label or fixed phrase in the page body."""
    lines = first_lines("body")

    def extract_after(label: str, separator: str = r"\s*:\s*") -> Column:
        return extract_group(lines, rf"(?iu){label}{separator}([^\n]+)")

    return {
        "location": F.coalesce(
            first_text("places"),
            extract_after(f"{WORD_START}Job Location"),
            extract_after(f"{WORD_START}Location"),
            extract_after(f"{WORD_START}Job Location", separator=r"\s*"),
        ),
        "posted_date": as_text(
            extract_group(
                lines, r"Published on:\s*([A-Za-z]{3,}\s+[0-9]{1,2},\s+[0-9]{4})"
            )
        ),
        "employment_type": _first_mentioned(lines, EMPLOYMENT_TYPES),
        "position": _first_mentioned(lines, LEVELS),
        "compensation": extract_after("Offered Salary"),
        "commitment": extract_after("Experience"),
    }


def listed_skills() -> Column:
    """Extract an array of the distinct short, plain-text lines fully contained in the skills block."""
    max_len = SKILLS_BLOCK_LENGTH - len(SKILLS_HEADING)
    block = F.regexp_extract(
        F.coalesce(first_lines("body"), F.lit("")),
        f"(?isu){SKILLS_HEADING}.{{0,{max_len}}}",
        0,
    )
    skill_pattern = (
        rf"\n(?!(?i){any_of(NON_SKILL_PHRASES)}\n)([A-Za-z0-9 +#./\-]{{2,40}})(?=\n)"
    )
    return F.slice(
        F.array_distinct(F.regexp_extract_all(block, F.lit(skill_pattern))),
        1,
        MAX_SKILLS,
    )


def _with_fields(elements: DataFrame) -> DataFrame:
    text = first_text("body")
    derived_fields = {
        "work_mode": infer_work_mode(text),
        "skills": join_list(listed_skills()),
        "description": text,
    }
    return elements.withColumns(labelled_fields() | derived_fields)


def _search_path(page_no: Column, geo_id: Column, country: Column) -> Column:
    return F.format_string(f"/search?limit={RESULTS_PER_PAGE}&offset=%d", page_no)


def _result_url(result: SearchResult) -> Column:
    href = result.attribute
    return F.when(
        ~contains_any(href, NON_JOB_PATHS), F.concat(F.lit(ALDER.base_url), href)
    )


def _job_id(url: Column) -> Column:
    return extract_group(url, r"/([^/]*+)\z")


LAYOUT = PortalLayout(
    portal=ALDER,
    search_path=_search_path,
    results="h3 a[href^='/']",
    result_url=_result_url,
    job_id=_job_id,
    titles=("h1",),
    companies=("a[href*='/employer/']",),
    company_links=("a[href*='/employer/']",),
    field_picks={
        "body": first("body"),
        "places": first(".job-header span", "span.muted"),
    },
    with_fields=_with_fields,
    landmark="h1",
)
