"""Catalog of named queries for the CLI and notebooks."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from jobloom.plans import (
    crawling,
    dashboards,
    enrichment,
    ingestion,
    market,
    master,
    quality,
    streams,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            ingestion,
            master,
            enrichment,
            quality,
            crawling,
            dashboards,
            market,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
