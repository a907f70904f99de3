"""Source portal definitions, including the key column and upsert policy for each portal table."""

from dataclasses import dataclass

from jobloom.schema import TAXONOMY_COLUMNS

HOME_COUNTRY = "Tavrenia"


@dataclass(frozen=True)
class Portal:
    """A source of job postings.

    ``key`` is the column that identifies a posting within the portal. When an upsert matches an existing
    posting, only ``update_columns`` may change (``None`` means all columns). Missing values are filled,
    and existing values are also replaced if ``overwrite`` is set.
    """

    name: str
    base_url: str
    key: str
    update_columns: tuple[str, ...] | None = None
    overwrite: bool = False


ALDER = Portal(
    "alder", "https://alder.example", key="job_url", update_columns=TAXONOMY_COLUMNS
)
BIRCH = Portal(
    "birch", "https://www.birch.example", key="job_url", update_columns=TAXONOMY_COLUMNS
)
CEDAR = Portal("cedar", "https://www.cedar.example", key="job_id")

# In order of precedence: when duplicate postings tie on timestamp, the row from the portal listed first is kept.
PORTALS = (ALDER, BIRCH, CEDAR)
PORTAL_NAMES = tuple(portal.name for portal in PORTALS)


def select_portals(name: str) -> tuple[Portal, ...]:
    """Select the portal matching ``name``, or every portal for ``"all"``. Raise ``ValueError`` for unknown names."""
    normalized_name = name.strip().lower()
    selected = tuple(
        portal for portal in PORTALS if normalized_name in ("all", portal.name)
    )
    if not selected:
        raise ValueError(
            f"Unknown portal {name!r}: expected 'all' or one of {', '.join(PORTAL_NAMES)}"
        )
    return selected
