"""Atomic commits for directories written by Spark.

Overwriting a path deletes it first, so data is lost if the job fails or reads from the path it
writes. Instead, each write goes to a new directory, and a small numbered commit file then records
which directories are current. Readers see the previous version until that file exists.
"""

import json
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from typing import Any

from castlake.runtime.folders import Folder, OwnedFolder

_DATA_PREFIX = "data"
_SUFFIX = ".json"

# Data directories created by this process, keyed by path. Only these are ever deleted.
_owned_folders: dict[str, OwnedFolder] = {}


class CommitLog:
    """The commit log of a dataset. Assumes a single writer at a time."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._commits = folder.child("_commits")

    def latest(self) -> dict[str, Any] | None:
        name = self._commits.last_name(f"*{_SUFFIX}")
        return json.loads(self._commits.read_text(name)) if name else None

    def record(self, version: int) -> dict[str, Any] | None:
        """Return the commit record for ``version``, or None for version 0."""
        return (
            json.loads(self._commits.read_text(_file_name(version)))
            if version
            else None
        )

    def commit(self, record: dict[str, Any]) -> None:
        """Commit a record under its ``number``. Fails if another writer committed that version."""
        self._commits.create_file(
            _file_name(record["number"]), json.dumps(record).encode()
        )

    @contextmanager
    def staging(self) -> Iterator[OwnedFolder]:
        """Yield a new staging directory and delete it if the write fails."""
        folder = self._folder.new_child(_DATA_PREFIX)
        _owned_folders[folder.path] = folder
        try:
            yield folder
        except Exception:
            folder.remove()
            raise

    @contextmanager
    def replacing(self, **metadata: Any) -> Iterator[OwnedFolder]:
        """Yield a staging directory, then commit it with ``metadata`` as a full overwrite."""
        previous_commit = self.latest()
        with self.staging() as folder:
            yield folder
        version = previous_commit["number"] + 1 if previous_commit else 1
        self.commit({"number": version, "folder": folder.name, **metadata})

    def path(self, data_folder: str) -> str:
        return self._folder.child(data_folder).path

    def retain(self, retained_names: Collection[str]) -> list[str]:
        """Delete data directories not in ``retained_names``.

        Those not created by this process are skipped and their paths returned.
        """
        names = [name for name in self._folder.names() if name.startswith(_DATA_PREFIX)]
        unowned_paths = []
        for path in (self.path(name) for name in names if name not in retained_names):
            if path in _owned_folders:
                _owned_folders.pop(path).remove()
            else:
                unowned_paths.append(path)
        return unowned_paths


def _file_name(version: int) -> str:
    return f"{version:012d}{_SUFFIX}"
