"""Helpers for reading published files without Spark and simulating file corruption."""

import csv
from pathlib import Path

import pyarrow.parquet as pq


def _parts(directory) -> list[Path]:
    return sorted(Path(str(directory)).glob("part-*"))


def read_lines(directory) -> list[str]:
    return [
        line
        for part in _parts(directory)
        for line in part.read_text(encoding="utf-8").splitlines()
    ]


def read_parquet_in_file_order(directory) -> list[dict]:
    return [
        row
        for part in _parts(directory)
        for row in pq.ParquetFile(part).read().to_pylist()
    ]


def read_csv_in_file_order(directory) -> list[dict]:
    records = []
    for part in _parts(directory):
        with part.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def assert_newest_first(rows: list[dict]) -> None:
    timestamps = [row["scraped_at"] for row in rows]
    assert timestamps == sorted(filter(None, timestamps), reverse=True) + [
        None
    ] * timestamps.count(None)


def assert_master_complete(version) -> list[dict]:
    """Assert that the Parquet and CSV rows match, are sorted newest first and agree with the reported counts. Return the rows."""
    rows = read_parquet_in_file_order(version.location())
    csv_rows = read_csv_in_file_order(version.location("csv"))
    assert_newest_first(rows)
    for name in ("global_key", "title", "company", "description"):
        assert [csv_row[name] for csv_row in csv_rows] == [
            row[name] or "" for row in rows
        ]
    assert version.notes["rows"] == len(rows)
    assert version.notes["duplicates_removed"] == sum(
        version.notes["rows_loaded"].values()
    ) - len(rows)
    return rows


def corrupt_parquet_pages(path: Path) -> None:
    """Overwrite the start of a Parquet file's second column, leaving the file size and footer unchanged."""
    column = pq.ParquetFile(path).metadata.row_group(0).column(1)
    offset = column.dictionary_page_offset or column.data_page_offset
    content = bytearray(path.read_bytes())
    content[offset : offset + 12] = b"\xff" * 12
    path.write_bytes(content)
