"""Replace stored data atomically, so readers never see missing or partial contents."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from effortmap.sources import files

_MARKER_FILE = "_edition.json"


class CommittedVersion(NamedTuple):
    """A committed version's number, directory and writer-supplied metadata."""

    number: int
    folder: str
    notes: dict[str, Any]


class VersionedStore:
    """A store that retains the two latest versions in alternating directories.

    A new version overwrites the older one and is committed by writing its marker file. Until then,
    readers (including the writing job) still see the current version, which a crash leaves intact.
    Directories are never renamed, because object stores cannot rename them atomically.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folders = (f"{path}/a", f"{path}/b")

    def latest(self, before: int | None = None) -> CommittedVersion | None:
        """Return the latest committed version, optionally limited to numbers below ``before``."""
        committed = [
            CommittedVersion(marker["number"], folder, marker["notes"])
            for folder in self._folders
            if (marker := files.read_marker(self.spark, f"{folder}/{_MARKER_FILE}"))
        ]
        return max(
            (v for v in committed if before is None or v.number < before), default=None
        )

    def publish(
        self, write_fn: Callable[[str], object], number: int | None = None, **notes: Any
    ) -> CommittedVersion:
        """Overwrite the inactive directory via ``write_fn``, commit, and return the latest version.

        ``number`` defaults to the next version number. If it does not exceed the latest committed
        number, the call is treated as a replay and nothing is written.
        """
        latest = self.latest()
        if number is None:
            number = latest.number + 1 if latest else 1
        if latest and latest.number >= number:
            return latest
        target_dir = next(
            folder for folder in self._folders if not latest or folder != latest.folder
        )
        write_fn(target_dir)
        files.write_marker(
            self.spark,
            f"{target_dir}/{_MARKER_FILE}",
            {"number": number, "notes": notes},
        )
        return CommittedVersion(number, target_dir, notes)

    def note(self, number: int | None = None, /, **notes: Any) -> None:
        """Commit metadata only, such as job progress. A crash preserves the previous metadata."""
        self.publish(lambda _folder: None, number, **notes)

    def notes(self) -> dict[str, Any]:
        """Return the latest version's metadata, or an empty dict if nothing is committed."""
        latest = self.latest()
        return latest.notes if latest else {}
