"""Publish tables atomically as versioned snapshots.

Each version is written to its own directory and becomes visible only once its manifest exists::

    master/v000007-3fa9c2d1/table/part-*.parquet
    master/v000007-3fa9c2d1/csv/part-*.csv
    master/v000007-3fa9c2d1/_MANIFEST

Data files are never moved or overwritten, so publishing costs the same on an object store as on HDFS and never
affects readers of earlier versions. Files that are not listed in the manifest are ignored.
"""

import json
import logging
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.types import StructType

from jobloom.operators.columns import union_all
from jobloom.sources.files import Location

log = logging.getLogger(__name__)

TABLE = "table"
MANIFEST = "_MANIFEST"
QUARANTINE_MARKER = "_SET_ASIDE"
_VERSION_FOLDER = re.compile(r"v([0-9]+)-[0-9a-f]+")


class SupersededError(RuntimeError):
    """Another writer started on the same table before this one committed."""


@dataclass(frozen=True)
class Version:
    """A committed snapshot, with its named datasets (``parts``) and commit metadata (``notes``)."""

    folder: Location
    number: int
    parts: dict[str, dict]
    notes: dict

    def location(self, part: str = TABLE) -> Location:
        """Return the directory containing a part's files."""
        return self.folder / part

    def files(self, part: str = TABLE) -> list[str]:
        """Return the paths of a part's data files."""
        return [f"{self.location(part)}/{name}" for name in self.parts[part]["files"]]

    def reader(self, part: str = TABLE) -> DataFrameReader:
        """Return a reader configured with the format, schema and options that a part was written with."""
        entry = self.parts[part]
        reader = self.folder.spark.read.format(entry["format"]).options(
            **entry["options"]
        )
        return reader.schema(StructType.fromJson(entry["schema"]))

    def read(self, part: str = TABLE) -> DataFrame:
        """Read a part as a DataFrame."""
        return self.reader(part).load(
            self.files(part), basePath=self.location(part).path
        )

    def damage(self) -> str | None:
        """Describe the first missing or resized data file, or return ``None`` if intact. Requires a file listing."""
        for part, entry in self.parts.items():
            actual_sizes = dict(self.location(part).file_sizes())
            for name, expected_size in entry["files"].items():
                if actual_sizes.get(name) != expected_size:
                    return f"{part}/{name} " + (
                        "has changed its size" if name in actual_sizes else "is lost"
                    )
        return None


class Draft:
    """An uncommitted version. Its parts are invisible to readers until ``commit``."""

    def __init__(self, owner: "Snapshots", number: int):
        self.folder = owner.folder / f"v{number:06d}-{uuid4().hex[:8]}"
        self._owner = owner
        self._number = number
        self._parts: dict[str, dict] = {}
        self.folder.make_folder()

    def write(
        self,
        df: DataFrame,
        part: str = TABLE,
        file_format: str = "parquet",
        folders: Sequence[str] = (),
        **options,
    ) -> None:
        """Write a part, partitioned by the columns in ``folders``."""
        target = self.folder / part
        df.write.save(
            target.path, file_format, partitionBy=list(folders) or None, **options
        )
        self._parts[part] = {
            "format": file_format,
            "options": options,
            "schema": df.schema.jsonValue(),
            "files": dict(sorted(target.file_sizes())),
        }

    def commit(self, **notes) -> Version:
        """Commit all parts atomically by writing the manifest."""
        if (self.folder / QUARANTINE_MARKER).exists():
            raise SupersededError(f"{self.folder} was set aside by a later writer")
        manifest = {"number": self._number, "parts": self._parts, "notes": notes}
        (self.folder / MANIFEST).write_json(manifest)
        version = Version(self.folder, **manifest)
        self._owner.committed(version)
        return version


class Snapshots:
    """A table's version history, supporting a single writer and any number of concurrent readers.

    If ``keep`` is set, only that many versions committed through this instance are retained, plus those listed in
    their ``depends_on`` metadata. Versions from other runs are never deleted. ``passed_over`` maps the paths of
    corrupt committed versions to the reason they were skipped, so that jobs can report them.
    """

    def __init__(
        self,
        folder: Location,
        keep: int | None = None,
        skip_reasons: dict[str, str] | None = None,
    ):
        if keep is not None and keep < 2:
            raise ValueError(
                "Keep at least two versions: readers may still be on the previous one"
            )
        self.folder = folder
        self.passed_over = {} if skip_reasons is None else skip_reasons
        self._keep = keep
        self._own: list[Version] = []

    def versions(self) -> Iterator[Version]:
        """Iterate over the committed versions, newest first, reading only their manifests."""
        return filter(None, map(self.open, self._folder_names()))

    def latest(self) -> Version | None:
        """Return the latest committed version without validating its data files."""
        return next(self.versions(), None)

    def last_good(self) -> Version | None:
        """Return the latest version whose data files all exist with the expected sizes."""
        for version in self.versions():
            if not (integrity_error := version.damage()):
                return version
            self.pass_over(version.folder, integrity_error)
        return None

    def of_batch(self, batch_id: str | None) -> Version | None:
        """Return the latest version if it is intact and was written by this batch, so a replay can be skipped."""
        latest = self.latest() if batch_id else None
        return (
            latest
            if latest and latest.notes.get("batch") == batch_id and not latest.damage()
            else None
        )

    def read(self, part: str = TABLE) -> DataFrame:
        """Read a part from the latest intact version."""
        version = self.last_good()
        if version is None:
            raise FileNotFoundError(f"Nothing has been published in {self.folder}")
        return version.read(part)

    def read_all(self, part: str = TABLE) -> DataFrame:
        """Union a part across all versions, for tables with one version per batch. Matching layouts share a scan."""
        versions_by_layout: dict[str, list[Version]] = {}
        for version in self.versions():
            versions_by_layout.setdefault(
                json.dumps(version.parts[part] | {"files": None}), []
            ).append(version)
        return union_all(
            versions[0]
            .reader(part)
            .load([path for version in versions for path in version.files(part)])
            for versions in versions_by_layout.values()
        )

    def open(self, folder_name: str) -> Version | None:
        """Load the version in the named directory, if committed. Storage outages raise rather than return ``None``."""
        folder = self.folder / folder_name
        if (
            folder.path in self.passed_over
            or not (folder / MANIFEST).exists()
            or (folder / QUARANTINE_MARKER).exists()
        ):
            return None
        try:
            return Version(folder, **(folder / MANIFEST).read_json())
        except (ValueError, TypeError, Py4JJavaError) as error:
            if isinstance(error, Py4JJavaError) and "ChecksumException" not in str(
                error
            ):
                raise
            self.pass_over(folder, "its manifest is unreadable")
            return None

    def pass_over(self, folder: Location, reason: str) -> None:
        """Mark a corrupt version as skipped. Readers never modify storage, so the next writer quarantines it."""
        log.warning("Falling back from %s: %s", folder, reason)
        self.passed_over[folder.path] = reason

    def draft(self) -> Draft:
        """Start the next version. Quarantine any newer than the last usable one, keeping their files for inspection."""
        for name in self._folder_names():
            if current_version := self.open(name):
                return Draft(self, current_version.number + 1)
            folder = self.folder / name
            if not (folder / QUARANTINE_MARKER).exists():
                log.warning("Setting aside %s", folder)
                (folder / QUARANTINE_MARKER).write_json(
                    {"reason": self.passed_over.get(folder.path, "unfinished")}
                )
        return Draft(self, 1)

    def publish(self, df: DataFrame, file_format: str = "parquet", **notes) -> Version:
        """Write and commit a DataFrame as a single-part version."""
        draft = self.draft()
        draft.write(df, file_format=file_format)
        return draft.commit(**notes)

    def committed(self, version: Version) -> None:
        """Register a version committed through this instance and delete expired versions."""
        if self._keep is None:
            return
        self._own.append(version)
        retained = self._own[-self._keep :]
        referenced_names = {
            name
            for v in retained
            for name in (v.folder.name, *v.notes.get("depends_on", ()))
        }
        for expired in [v for v in self._own if v.folder.name not in referenced_names]:
            expired.folder.remove()
            self._own.remove(expired)

    def _folder_names(self) -> list[str]:
        matches = filter(None, map(_VERSION_FOLDER.fullmatch, self.folder.children()))
        return [
            match[0]
            for match in sorted(matches, key=lambda match: int(match[1]), reverse=True)
        ]


class Quarantine(Snapshots):
    """Quarantined rows, stored as one version per batch."""

    def read(self, part: str = TABLE) -> DataFrame:
        """Read the quarantined rows from all batches."""
        return self.read_all(part)
