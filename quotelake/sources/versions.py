"""Version log that tracks which Parquet folders make up each snapshot of a dataset.

Data is only ever written to new folders and becomes visible once a numbered metadata file references them. Commits
are therefore atomic: an interrupted write leaves either the old or the new version, without writing any row twice.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from quotelake.sources import filesystem

MONTH, BUCKET = "month", "bucket"
WRITE, NOTES = "write", "_versions"

type Cell = tuple[int, int]


class ConcurrentWriteError(RuntimeError):
    """Another writer committed after the draft was created. The draft is not committed and the write can be retried."""


class Part(NamedTuple):
    """The files produced by one write for one (month, bucket) partition."""

    write: str
    month: int
    bucket: int
    files: int
    size: int

    @property
    def cell(self) -> Cell:
        """The ``(month, bucket)`` partition key. The month is ``yyyyMM``, or 0 for rows with a null date."""
        return self.month, self.bucket

    @property
    def folder(self) -> str:
        """The folder containing the files, relative to the dataset path."""
        return f"{self.write}/{MONTH}={self.month}/{BUCKET}={self.bucket}"


@dataclass(frozen=True)
class Version:
    """A snapshot of a dataset. An uncommitted draft has the number of its base version, or 0 if there is none.

    Versions from ``oldest_kept`` onward are still readable. The latest ``restorable`` versions are always retained.
    """

    number: int
    schema: StructType
    key: str
    time: str
    buckets: int
    parts: tuple[Part, ...] = ()
    tags: Mapping[str, int] = field(default_factory=dict)
    oldest_kept: int = 1
    restorable: int = 1

    @property
    def files(self) -> int:
        """The total number of data files."""
        return sum(part.files for part in self.parts)

    @property
    def size(self) -> int:
        """The total size of the data files in bytes."""
        return sum(part.size for part in self.parts)

    def parts_in(self, partitions: Iterable[Cell]) -> list[Part]:
        """Return the parts in ``partitions``, which may be based on any multiple of this version's bucket count."""
        target_partitions = {
            (month, bucket % self.buckets) for month, bucket in partitions
        }
        return [part for part in self.parts if part.cell in target_partitions]

    def exchanged(
        self, old_parts: Iterable[Part], new_parts: Iterable[Part]
    ) -> Version:
        """Return a draft with ``old_parts`` removed and ``new_parts`` appended."""
        removed = set(old_parts)
        return replace(
            self,
            parts=(*[part for part in self.parts if part not in removed], *new_parts),
        )


@dataclass(frozen=True)
class VersionLog:
    """The commit log of the dataset at ``path``. The highest-numbered metadata file defines the current version."""

    spark: SparkSession
    path: str

    def current(self) -> Version | None:
        """Return the latest version, or None if nothing has been committed."""
        version_numbers = self._numbers()
        return self._read(version_numbers[-1]) if version_numbers else None

    def kept(self) -> list[Version]:
        """Return the retained versions, oldest first."""
        current = self.current()
        return (
            [*map(self._read, range(current.oldest_kept, current.number)), current]
            if current
            else []
        )

    def commit(self, draft: Version, keep: int) -> Version:
        """Commit a draft and expire all but the latest ``keep`` versions, retaining at least ``draft.restorable``."""
        keep = max(keep, draft.restorable)
        if max(self._numbers(), default=0) != draft.number:
            raise ConcurrentWriteError(
                f"{self.path} was written by someone else after its version {draft.number}."
            )
        version = replace(
            draft,
            number=draft.number + 1,
            oldest_kept=max(draft.oldest_kept, draft.number + 2 - keep),
        )
        metadata = json.dumps(
            {**vars(version), "schema": version.schema.jsonValue()},
            separators=(",", ":"),
        )
        filesystem.add_note(
            self.spark, self._notes, self._name(version.number), metadata
        )

        if expired := range(draft.oldest_kept, version.oldest_kept):
            retained = [
                *map(self._read, range(version.oldest_kept, version.number)),
                version,
            ]
            self.discard(
                {part for number in expired for part in self._read(number).parts},
                retained,
            )
            for number in expired:
                filesystem.remove_if_owned(self.spark, self._notes, self._name(number))
        return version

    def discard(
        self, parts: Iterable[Part], retained: Iterable[Version] = ()
    ) -> list[str]:
        """Delete the ``parts`` no ``retained`` version references. Skip and return folders created by earlier runs."""
        return self._remove({part.folder for part in parts}, retained)

    def sweep(self) -> list[str]:
        """Delete this run's folders that no retained version references, and return orphaned paths from earlier runs.

        Orphans come from expired versions and interrupted writes. They are never read and are safe to delete.
        """
        retained = self.kept()
        writes = [
            name
            for name in filesystem.list_entry_names(self.spark, self.path)
            if name.startswith(f"{WRITE}-")
        ]
        live_writes = {part.write for version in retained for part in version.parts}
        folders = set(writes) - live_writes
        for write in live_writes:
            entries = filesystem.list_entry_sizes(self.spark, f"{self.path}/{write}", 2)
            folders |= {
                f"{write}/{entry}" for entry in entries if entry.startswith(f"{MONTH}=")
            }
        expired = [number for number in self._numbers() if number < retained[0].number]
        return [
            *self._remove(folders, retained),
            *[f"{self._notes}/{self._name(number)}" for number in expired],
        ]

    def _remove(self, folders: set[str], retained: Iterable[Version]) -> list[str]:
        live_parts = {part for version in retained for part in version.parts}
        live_writes = {part.write for part in live_parts}
        orphans = folders - {part.folder for part in live_parts}
        targets = {
            folder if (write := folder.partition("/")[0]) in live_writes else write
            for folder in orphans
        }
        return [
            f"{self.path}/{target}"
            for target in sorted(targets)
            if not filesystem.remove_if_owned(self.spark, self.path, target)
        ]

    @property
    def _notes(self) -> str:
        return f"{self.path}/{NOTES}"

    @staticmethod
    def _name(number: int) -> str:
        return f"{number:010d}"

    def _numbers(self) -> list[int]:
        return [
            int(name)
            for name in filesystem.list_entry_names(self.spark, self._notes)
            if name.isdigit()
        ]

    def _read(self, number: int) -> Version:
        metadata = json.loads(
            filesystem.read_metadata_file(
                self.spark, f"{self._notes}/{self._name(number)}"
            )
        )
        parsed = {
            "schema": StructType.fromJson(metadata["schema"]),
            "parts": tuple(map(Part._make, metadata["parts"])),
        }
        return Version(**metadata | parsed)
