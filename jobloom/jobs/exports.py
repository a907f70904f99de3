"""Exports for consumers outside Spark: postings as JSON Lines and key lists as plain text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from jobloom.functions.placeholders import clean, clean_columns
from jobloom.functions.text import single_line, split_list
from jobloom.sources.master_csv import ISO_INSTANTS
from jobloom.sources.snapshots import Snapshots, Version


def export_json(target: Snapshots, postings: DataFrame) -> DataFrame:
    """Publish current postings as JSON Lines partitioned by portal, then read them back with their schema."""
    export_df = postings.select(
        "global_key",
        "portal",
        *clean_columns("title", "company", "location", "description"),
        split_list(clean("skills"), ",").alias("skills"),
        "scraped_at",
    )
    draft = target.draft()
    draft.write(
        export_df,
        file_format="json",
        folders=["portal"],
        ignoreNullFields="false",
        **ISO_INSTANTS,
    )
    # Empty partition values are read back as null. Portals are never null, so restore the empty string.
    return draft.commit().read().fillna({"portal": ""}).select(export_df.columns)


def export_lines(
    target: Snapshots, rows: DataFrame, line: str, order: Sequence[str]
) -> Version:
    """Publish a column as UTF-8 text partitioned by portal.

    Reading a partition's files in filename order yields lines sorted by ``order``.
    """
    lines_df = rows.orderBy("portal", *order).select(
        single_line(line).alias("value"), "portal"
    )
    draft = target.draft()
    draft.write(lines_df, file_format="text", folders=["portal"])
    return draft.commit()
