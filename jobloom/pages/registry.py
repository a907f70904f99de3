"""Registry of portal page layouts. Portals that only deliver structured records need no entry."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobloom.pages import alder, birch, cedar
from jobloom.pages.layout import PortalLayout

LAYOUTS = (alder.LAYOUT, birch.LAYOUT, cedar.LAYOUT)


def by_layout(value_fn: Callable[[PortalLayout], Column | str | bool]) -> Column:
    """Return ``value_fn(layout)`` for each row's portal, or null if the portal has no layout."""
    return F.coalesce(
        *(
            F.when(F.col("portal") == layout.name, value_fn(layout))
            for layout in LAYOUTS
        )
    )
