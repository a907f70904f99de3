"""Helpers for building small input tables from dictionaries. Omitted fields default to null."""

from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from jobloom.schema import POSTING_COLUMNS

UTC_TIMESTAMP = pa.timestamp("us", "UTC")
_COLUMN_TYPES = {
    "landed_at": UTC_TIMESTAMP,
    "fetched_at": UTC_TIMESTAMP,
    "any_terms": pa.list_(pa.string()),
    **dict.fromkeys(["edge_before", "edge_after"], pa.bool_()),
    **dict.fromkeys(["page_no", "weight", "tier"], pa.int32()),
    **dict.fromkeys(
        "feed_id cycle_id row_no record_no listing_id page_id crawl_id target_id place_id term_id rule_id".split(),
        pa.int64(),
    ),
}
_LEGACY_COLUMNS = [
    name
    for name in POSTING_COLUMNS
    if name not in ("category_primary", "domain_l3", "tax_confidence")
]
COLUMNS = {
    "posting_feed": [
        "feed_id",
        "cycle_id",
        "portal",
        "landed_at",
        *POSTING_COLUMNS,
        "description",
        "industry",
    ],
    "stored_alder": ["row_no", *POSTING_COLUMNS, "description"],
    "stored_birch": ["row_no", *POSTING_COLUMNS, "industry"],
    "stored_cedar": ["row_no", *_LEGACY_COLUMNS, "it_non_it", "designation"],
    "master_records": ["record_no", "record"],
    "listing_pages": [
        "listing_id",
        "crawl_id",
        "portal",
        "target_id",
        "page_no",
        "url",
        "fetched_at",
        "html",
    ],
    "detail_pages": [
        "page_id",
        "crawl_id",
        "portal",
        "target_id",
        "url",
        "final_url",
        "fetched_at",
        "html",
    ],
    "search_targets": ["target_id", "country", "geo_id"],
    "place_names": ["place_id", "place", "country"],
    "role_terms": [
        "term_id",
        "term_list",
        "domain_l1",
        "term",
        "edge_before",
        "edge_after",
        "weight",
    ],
    "role_rules": ["rule_id", "domain_l1", "tier", "parent_l2", "label", "any_terms"],
}


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def create_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    types = _COLUMN_TYPES | (
        {"tax_confidence": pa.float64()} if name == "stored_alder" else {}
    )
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            [(column, types.get(column, pa.string())) for column in COLUMNS[name]]
        ),
    )


def write_table(
    directory: Path | str, name: str, rows: list[dict], file_name: str | None = None
) -> None:
    Path(directory).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(name, rows), Path(directory) / f"{file_name or name}.parquet"
    )


def write_tables(directory: Path, **tables: list[dict]) -> str:
    """Write every input table to the directory. Omitted tables are written empty."""
    for name in COLUMNS:
        write_table(directory, name, tables.get(name, []))
    return str(directory)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def create_df(spark, name: str, rows: list[dict]):
    return spark.createDataFrame(create_arrow_table(name, rows))


def make_feed_row(feed_id: int, portal: str = "alder", **cells) -> dict:
    """Build a feed row with default metadata, adding or overriding fields from ``cells``."""
    return {
        "feed_id": feed_id,
        "cycle_id": 1,
        "portal": portal,
        "landed_at": utc(2026, 1, 1),
    } | cells
