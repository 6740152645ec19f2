"""A commit log of numbered files that list a table's data folders. Writing the next entry commits a change."""

import json
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from threading import Lock
from typing import Any
from uuid import uuid4

from starkiln.sources.files import Location

# Serializes commits, because tables that share a commit log may be written concurrently.
_APPEND_LOCK = Lock()


@dataclass(frozen=True)
class Version:
    """A table snapshot: its data folders and the metadata (``notes``) committed atomically with them.

    ``view`` is a query applied on read, over the stored rows or, if there is no schema, over other tables.
    ``number`` counts all commits to the table, while ``changes`` excludes compaction-only commits.
    """

    number: int = 0
    schema: dict | None = None
    folders: Sequence[str] = ()
    notes: Mapping[str, Any] = field(default_factory=dict)
    view: str | None = None
    changes: int = 0


class CommitLog:
    """The version history of one table, or of several committed together. Each entry holds every table's version."""

    def __init__(self, folder: Location):
        self.folder = folder
        self._known = 0

    def read(self, entry_id: int | None = None) -> dict[str, Version]:
        """Return the versions in a log entry (default: the latest), keyed by table name."""
        entry_id = self._latest() if entry_id is None else entry_id
        payload = json.loads(self._file(entry_id).read_text()) if entry_id else {}
        return {name: Version(**fields) for name, fields in payload.items()}

    def append(self, new_versions: Mapping[str, Version]) -> None:
        """Commit the given versions atomically."""
        with _APPEND_LOCK:
            latest_id = self._latest()
            versions = {**self.read(latest_id), **new_versions}
            temp_file = self.folder / f"{uuid4().hex}.pending"
            temp_file.write_text(
                json.dumps(
                    {name: asdict(version) for name, version in versions.items()}
                )
            )
            temp_file.move_to(self._file(latest_id + 1))

    def _latest(self) -> int:
        """Find the latest entry ID by exponential search. IDs are contiguous, so no directory listing is needed."""
        step = 1
        while self._file(self._known + step).exists():
            step *= 2
        candidates = range(self._known + step // 2 + 1, self._known + step)
        self._known = (
            candidates.start
            - 1
            + bisect_left(
                candidates, True, key=lambda entry_id: not self._file(entry_id).exists()
            )
        )
        return self._known

    def _file(self, entry_id: int) -> Location:
        return self.folder / f"{entry_id:012d}.json"
