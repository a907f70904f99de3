"""The warehouse directory where jobs store their tables, reports and quarantined records."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.operators.columns import conform_to_schema, literal_rows
from jobloom.portals import PORTALS, Portal
from jobloom.session import run_concurrently
from jobloom.sources.files import Location
from jobloom.sources.master_csv import DATA, MALFORMED, read_csv_records
from jobloom.sources.parquet import read_parquet
from jobloom.sources.scratch import checkpoint, new_scratch_path
from jobloom.sources.snapshots import Quarantine, Snapshots
from jobloom.sources.tables import summarize_error, is_corruption_error, verify_readable

log = logging.getLogger(__name__)

Result = TypeVar("Result")


def row_stats_aggregates() -> list[Column]:
    """Return the row count (``rows``) and max row number (``last_row``) aggregates for a portal's commit metadata."""
    return [F.count("*").alias("rows"), F.zeroifnull(F.max("row_no")).alias("last_row")]


@dataclass
class PortalTable:
    """A portal's rows and commit metadata (``notes``), which is empty for seed tables."""

    rows: DataFrame
    notes: dict

    @cached_property
    def extent(self) -> tuple[int, int]:
        """The row count and next available row number, computed only if missing from the commit metadata."""
        stats = (
            self.notes
            if "last_row" in self.notes
            else self.rows.agg(*row_stats_aggregates()).first()
        )
        return stats["rows"], stats["last_row"] + 1


class Warehouse:
    """Named, versioned tables under one root directory.

    Until a portal's table has been published here, it is read from ``stored_<portal>.parquet`` or ``.csv`` in
    ``seed_dir``, which is treated as read-only. ``root`` defaults to a new path in the session's scratch directory.
    ``keep`` limits how many versions of each table a run retains; reports and quarantined records never expire.
    ``passed_over`` maps the paths of corrupt versions and seeds to the reason they were skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        seed_dir: str | None = None,
        keep: int | None = None,
    ):
        self.spark = spark
        self.root = Location(spark, root or new_scratch_path(spark, "warehouse"))
        self.seed_dir = seed_dir
        self.passed_over: dict[str, str] = {}
        self._keep = keep
        self._tables: dict[str, Snapshots] = {}

    def table(self, name: str) -> Snapshots:
        """Return the snapshots of the named table. The name may contain slashes."""
        keep = None if name.startswith("reports/") else self._keep
        return self._tables.setdefault(
            name, Snapshots(self.root / name, keep, self.passed_over)
        )

    def portal(self, portal: Portal) -> Snapshots:
        """Return the snapshots of a portal's table."""
        return self.table(f"portals/{portal.name}")

    def quarantine(self, name: str) -> Quarantine:
        """Return the named quarantine table."""
        return Quarantine(self.root / "quarantine" / name)

    def open_portal(self, portal: Portal, verify: bool = False) -> PortalTable | None:
        """Return the portal's latest readable table, or ``None`` if there is none.

        Unreadable tables are skipped. File sizes are always checked; ``verify`` also runs a full scan.
        """
        snapshots = self.portal(portal)
        while version := snapshots.last_good():
            df = _read_or_quarantine(
                version.read, verify, partial(snapshots.pass_over, version.folder)
            )
            if df is not None:
                return PortalTable(df, version.notes)
        seed = self._find_seed(portal)
        df = seed and _read_or_quarantine(
            partial(self._read_seed, seed), verify, partial(self._set_seed_aside, seed)
        )
        return None if df is None else PortalTable(df, {})

    def open_portals(self, verify: bool = False) -> dict[Portal, PortalTable]:
        """Open all portal tables concurrently, skipping portals with no readable table."""
        tables = run_concurrently(
            self.spark,
            [partial(self.open_portal, portal, verify) for portal in PORTALS],
        )
        for portal, table in zip(PORTALS, tables):
            if table is None:
                log.warning("Skipping %s: it has no readable table", portal.name)
        return {
            portal: table for portal, table in zip(PORTALS, tables) if table is not None
        }

    def read_portal(self, portal: Portal) -> DataFrame | None:
        """Return the DataFrame from ``open_portal``, or ``None`` if there is no readable table."""
        table = self.open_portal(portal)
        return table and table.rows

    def read_portals(self) -> dict[Portal, DataFrame]:
        """Return the DataFrames from ``open_portals``, keyed by portal."""
        return {portal: table.rows for portal, table in self.open_portals().items()}

    def passed_over_for(self, portal: Portal) -> dict[str, str]:
        """Return the skipped paths and their reasons for one portal."""
        markers = (f"/portals/{portal.name}/", f"/stored_{portal.name}.")
        return {
            path: reason
            for path, reason in dict(self.passed_over).items()
            if any(marker in path for marker in markers)
        }

    def _find_seed(self, portal: Portal) -> Location | None:
        if self.seed_dir is None:
            return None
        seeds = [
            Location(self.spark, self.seed_dir) / f"stored_{portal.name}.{ext}"
            for ext in ("parquet", "csv")
        ]
        return next(
            (
                seed
                for seed in seeds
                if seed.path not in self.passed_over and seed.exists()
            ),
            None,
        )

    def _read_seed(self, seed: Location) -> DataFrame:
        """Read a seed table, assigning ``row_no`` in file order if the column is missing."""
        df = (
            self._read_csv_seed(seed)
            if seed.name.endswith(".csv")
            else read_parquet(seed)
        )
        if "row_no" in df.columns:
            return conform_to_schema(df, "row_no bigint")
        return df.select(F.monotonically_increasing_id().alias("row_no"), "*")

    def _read_csv_seed(self, seed: Location) -> DataFrame:
        """Read well-formed records, defaulting ``row_no`` to the line number. Quarantine malformed records once."""
        records_df = checkpoint(read_csv_records(self.spark, seed.path))
        malformed_df = records_df.filter(F.col("shape") == MALFORMED).select(
            "record_no", "record"
        )
        quarantine = self.quarantine(f"malformed/{seed.name}")
        if not quarantine.latest() and not malformed_df.isEmpty():
            log.warning(
                "%s has malformed records; see %s",
                seed,
                quarantine.publish(malformed_df).folder,
            )
        valid_df = records_df.filter(F.col("shape") == DATA).drop("record", "shape")
        return (
            valid_df.drop("record_no")
            if "row_no" in valid_df.columns
            else valid_df.withColumnRenamed("record_no", "row_no")
        )

    def _set_seed_aside(self, seed: Location, reason: str) -> None:
        self.passed_over[seed.path] = reason
        log.warning("Setting aside %s: %s", seed, reason)
        error_df = literal_rows(
            self.spark, [(seed.path, reason)], "path string, reason string"
        )
        self.quarantine(f"unreadable/{seed.name}").publish(error_df)


def read_stored(spark: SparkSession, data_dir: str) -> dict[Portal, DataFrame]:
    """Read the portal tables in an input directory, skipping unreadable ones."""
    return Warehouse(spark, seed_dir=data_dir).read_portals()


def retry_with_verification(job: Callable[[bool], Result]) -> Result:
    """Run ``job(verify)`` without table verification, retrying once with it enabled on a corruption error."""
    try:
        return job(False)
    except Exception as error:
        if not is_corruption_error(error):
            raise
        log.warning(
            "An input file could not be read; verifying the stored tables and trying again"
        )
        return job(True)


def _read_or_quarantine(
    read: Callable[[], DataFrame], verify: bool, on_corrupt: Callable[[str], None]
) -> DataFrame | None:
    try:
        df = read()
        if verify:
            verify_readable(df)
        return df
    except Exception as error:
        if not is_corruption_error(error):
            raise
        on_corrupt(summarize_error(error))
        return None
