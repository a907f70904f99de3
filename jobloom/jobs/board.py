"""Load a dashboard's master table from a CSV file that is regularly overwritten by an external process."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.operators.columns import literal_rows
from jobloom.schema import MASTER_CSV_COLUMNS, string_fields
from jobloom.sources.files import Location
from jobloom.sources.master_csv import (
    HEADER,
    read_header,
    read_master_files,
    filter_well_formed,
)
from jobloom.sources.tables import summarize_error
from jobloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LAST_GOOD_TABLE = "board/master"
FALLBACKS_TABLE = "reports/board_fallbacks"


class BoardMaster(NamedTuple):
    """Dashboard rows, flagged as stale if they come from a snapshot of an earlier file."""

    rows: DataFrame
    stale: bool


def _try_publish_master(warehouse: Warehouse, path: str) -> str | None:
    """Publish the file as the last known good snapshot. Return None on success, or the reason it is unreadable."""
    try:
        if not set(read_header(warehouse.spark, path)) & set(MASTER_CSV_COLUMNS):
            return "it has no header that names a field of the master"
        warehouse.table(LAST_GOOD_TABLE).publish(
            read_master_files(warehouse.spark, path).filter(F.col("shape") != HEADER)
        )
        return None
    except Exception as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
        return summarize_error(error)


def refresh_board_master(warehouse: Warehouse, path: str) -> BoardMaster:
    """Load the file's well-formed records, falling back to the last known good snapshot if it is unreadable.

    Each readable file is copied into the warehouse, so its rows remain available after it is overwritten. Each fallback
    is logged and recorded in ``FALLBACKS_TABLE``. The result is empty if the file is missing, or if it is unreadable
    and no snapshot exists yet.
    """
    empty_master = BoardMaster(
        literal_rows(warehouse.spark, [], string_fields(*MASTER_CSV_COLUMNS)),
        stale=False,
    )
    if not Location(warehouse.spark, path).exists():
        log.warning("There is no master at %s", path)
        return empty_master
    read_error = _try_publish_master(warehouse, path)
    snapshot = warehouse.table(LAST_GOOD_TABLE).last_good()
    if read_error:
        log.warning(
            "Cannot read %s, as %s; showing %s",
            path,
            read_error,
            snapshot.folder if snapshot else "nothing",
        )
        entry = (str(path), read_error, snapshot and snapshot.number)
        schema = "path string, reason string, shown int"
        warehouse.table(FALLBACKS_TABLE).publish(
            literal_rows(warehouse.spark, [entry], schema)
        )
    return (
        BoardMaster(filter_well_formed(snapshot.read()), stale=bool(read_error))
        if snapshot
        else empty_master
    )
