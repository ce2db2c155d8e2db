"""Publish sets of tables atomically as numbered, immutable releases.

    <series>/drafts/<name>/                  tables from one write attempt, released or not
    <series>/release=<number>/manifest.json  the released draft's name and file list

Each attempt writes to its own draft, which is invisible to readers. A single rename commits the
draft by moving its manifest under the next release number. A failure before the commit exposes no
data and requires no cleanup, and readers keep a consistent snapshot while new releases are added.

On file systems with atomic renames, such as HDFS and mounted directories, concurrent writers each
get a unique release number. On object stores, a series supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from typing import NoReturn

from reeltally.errors import InputError
from reeltally.filesystem import FileSystem
from reeltally.sinks.store import Store

_MANIFEST = "manifest.json"
_REINSTATES = "reinstates"


@dataclass(frozen=True)
class Release:
    """Release metadata stored in a manifest.

    Attributes:
        files: File sizes, keyed by path relative to the draft directory.
        notes: Arbitrary metadata from the writer, such as the run configuration.
    """

    number: int
    draft: str
    released_at: str
    files: dict[str, int]
    notes: dict[str, str]

    @property
    def moment(self) -> datetime:
        return datetime.fromisoformat(self.released_at)

    @property
    def is_reinstated(self) -> bool:
        return _REINSTATES in self.notes


class Releases:
    """Manage a series of releases in a subdirectory of a store."""

    def __init__(self, store: Store, series: str) -> None:
        self._store = store.within(series)
        self._files = FileSystem(store.spark, store.root)

    def draft(self) -> Store:
        """Return an empty store for staging the next release's tables."""
        return self._store.within(f"drafts/{uuid.uuid4().hex}")

    def release(self, draft: Store, notes: Mapping[str, str] | None = None) -> Release:
        """Publish a completed draft as the latest release."""
        parent_dir, _, draft_name = draft.root.rpartition("/")
        if parent_dir != self._store.path("drafts"):
            raise InputError(f"{draft.root} is no draft of {self._store.root}")
        file_sizes = self._files.sizes(draft.root)
        if not file_sizes:
            raise InputError(f"nothing was written to {draft.root}")
        return self._commit(draft_name, file_sizes, dict(notes or {}))

    def reinstate(self, number: int) -> Release:
        """Republish an earlier release under a new number without copying its data."""
        self.open(number)
        source_release = self.manifest(number)
        return self._commit(
            source_release.draft,
            source_release.files,
            source_release.notes | {_REINSTATES: str(number)},
        )

    def numbers(self) -> list[int]:
        """Return all release numbers in ascending order, starting at 1."""
        manifest_paths = self._files.matches(self._store.root, f"release=*/{_MANIFEST}")
        return sorted(
            int(path.partition("/")[0].removeprefix("release="))
            for path in manifest_paths
        )

    def manifest(self, number: int | None = None) -> Release:
        """Read the manifest for the given release number, defaulting to the latest."""
        if number is None:
            number = max(self.numbers(), default=1)
        path = f"{self._folder(number)}/{_MANIFEST}"
        if not self._files.exists(path):
            raise InputError(f"{self._store.root} has no release {number}")
        return Release(**json.loads(self._files.read_text(path)))

    def manifests(self) -> list[Release]:
        """Read all manifests in release order."""
        return [self.manifest(number) for number in self.numbers()]

    def paths(self, release: Release, table: str) -> list[str]:
        """Return a table's file paths from the release manifest, without listing directories."""
        table_files = (name for name in release.files if name.startswith(f"{table}/"))
        return [
            self._store.path(f"drafts/{release.draft}/{name}") for name in table_files
        ]

    def open(self, number: int | None = None) -> Store:
        """Open a release (default: latest) read-only after validating its file paths and sizes."""
        release = self.manifest(number)
        root = self._store.path(f"drafts/{release.draft}")
        mismatches = sorted(
            set(self._files.sizes(root).items()) ^ set(release.files.items())
        )
        if mismatches:
            raise InputError(
                f"release {release.number} is damaged: {root}/{mismatches[0][0]}"
            )
        return _ReadOnlyStore(self._store.spark, root)

    def _folder(self, number: int) -> str:
        return self._store.path(f"release={number}")

    def _commit(
        self, draft: str, files: dict[str, int], notes: dict[str, str]
    ) -> Release:
        """Commit under the next free number, re-reading the manifest to detect write conflicts."""
        number = max(self.numbers(), default=0) + 1
        release = Release(number, draft, datetime.now(UTC).isoformat(), files, notes)
        while True:
            staging_dir = self._store.path(f"_staged-{uuid.uuid4().hex}")
            self._files.write_text(
                f"{staging_dir}/{_MANIFEST}", json.dumps(asdict(release), indent=2)
            )
            self._files.rename(staging_dir, self._folder(release.number))
            if self.manifest(release.number) == release:
                return release
            release = replace(release, number=release.number + 1)


class _ReadOnlyStore(Store):
    """A store that rejects writes."""

    def claim(self, table: str) -> NoReturn:
        raise InputError(f"{self.root} is released and cannot be changed")
