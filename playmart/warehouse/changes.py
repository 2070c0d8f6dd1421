"""Transactions that atomically add and remove loads across any number of tables.

Each table's metadata log records the loads that a transaction adds and removes. Readers skip the
added loads until the commit marker exists, and the removed loads afterwards. Creating the marker
file is the commit. The table's next writer completes or rolls back an interrupted transaction.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable
from typing import TYPE_CHECKING, NamedTuple

from playmart.files import SharedPath

if TYPE_CHECKING:
    from playmart.warehouse.table import Table


class PendingTableChange(NamedTuple):
    """A transaction's change to one table. ``merges`` means the removed loads' rows are kept."""

    token: str
    added: list[str]
    removed: list[str]
    merges: bool


def get_commit_marker_path(root: SharedPath, token: str) -> SharedPath:
    return root / f"_commits/{token}"


class TableMetadataLog:
    """A table's mutable metadata, stored as versioned files. The highest version is current."""

    def __init__(self, folder: SharedPath) -> None:
        self._folder = folder

    def read(self) -> dict:
        num_versions = self._length()
        return (
            json.loads(self._entry(num_versions - 1).read_text())
            if num_versions
            else {}
        )

    def update(self, **settings: object) -> None:
        self._entry(self._length()).write_text(json.dumps(self.read() | settings))

    def _entry(self, version: int) -> SharedPath:
        return self._folder / f"{version:010d}.json"

    def _length(self) -> int:
        bound = 1
        while self._entry(bound - 1).exists():
            bound *= 2
        versions = range(bound - 1)
        return bisect_left(
            versions, True, bound // 2, key=lambda v: not self._entry(v).exists()
        )


class Transaction:
    """Context manager that stages loads and rolls them back unless ``commit`` is called."""

    def __init__(self, root: SharedPath) -> None:
        self.token = uuid.uuid4().hex
        self._root = root
        self._tables: list[Table] = []

    def __enter__(self) -> Transaction:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for table in self._tables:
            table.settle()

    def draft(
        self,
        table: Table,
        added: Iterable[str] = (),
        removed: Iterable[str] = (),
        merges: bool = False,
    ) -> Table:
        """Stage a change and return the table's post-commit view, for writing and auditing it."""
        table.begin(
            PendingTableChange(self.token, sorted(added), sorted(removed), merges)
        )
        self._tables.append(table)
        return table.as_of(self.token)

    def commit(self) -> None:
        """Publish all staged changes, or raise if another writer has rolled one of them back."""
        for table in self._tables:
            if not table.is_drafting(self.token):
                raise RuntimeError(
                    f"{table.spec.name} was written while a change to it was open"
                )
        get_commit_marker_path(self._root, self.token).write_text()
