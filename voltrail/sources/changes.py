"""A crash-safe commit protocol that prevents lost or duplicate rows in file-based tables.

Retrying a partial append could duplicate rows, and an interrupted overwrite would lose the existing
rows that a merge was reading. New files are therefore staged next to their table, marked complete,
and then moved in; the next writer finishes any pending commit. ``_changes/<table>`` contains::

    staged/    changes waiting to be published
    applied/   IDs of the loads already committed to the table
    retired/   replaced or removed folders, which are never read or deleted
    writers/   the current writer's lease
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from voltrail.sources.files import Location, WorkFolder
from voltrail.sources.lease import lease

log = logging.getLogger(__name__)

# Marker files for a fully staged change, recording its write mode or that it has been published.
APPEND = "_APPEND"
REWRITE = "_REWRITE"
_PUBLISHED = "_PUBLISHED"
_LOAD_PREFIX = "load-"
_ROWS = "rows"

# On an object store a move is a server-side copy, which is slow but uses no client resources.
_MAX_CONCURRENT_MOVES = 16


class Changes:
    """Stages and commits changes to a table with ``depth`` levels of partition folders."""

    def __init__(self, table: Location, depth: int):
        self._table, self._depth = table, depth
        self._folder = table.parent / "_changes" / table.name

    @contextmanager
    def turn(self) -> Iterator[None]:
        """Hold the table's exclusive write lease, first finishing any interrupted commits."""
        with lease(self._folder / "writers"):
            for staging_dir, marker in self._marked():
                log.warning("Finishing the interrupted change %s", staging_dir.path)
                self._publish(staging_dir, marker)
            yield

    def recover(self) -> None:
        """Finish any interrupted commits."""
        if self._marked():
            with self.turn():
                pass

    def has_load(self, load_id: str | None) -> bool:
        return load_id is not None and self._receipt(load_id).exists()

    def apply(
        self, marker: str, write: Callable[[Location], None], load_id: str | None = None
    ) -> int:
        """Stage files with ``write``, publish them, and return the number of files appended."""
        staging_dir = WorkFolder(
            self._folder / "staged", _LOAD_PREFIX + load_id if load_id else "change"
        )
        try:
            write(staging_dir / _ROWS)
        except Exception:
            staging_dir.discard()
            raise
        (staging_dir / marker).touch()
        file_count = self._publish(staging_dir, marker)
        staging_dir.discard()
        return file_count

    def retire(self, folders: Sequence[str]) -> None:
        """Move the given subfolders out of the table and into ``retired/``."""
        retired_dir = self._folder / "retired" / f"removal.{uuid.uuid4().hex}"
        _parallel_map(
            lambda name: (self._table / name).move_to(retired_dir / name), folders
        )

    def _marked(self) -> list[tuple[Location, str]]:
        staging = self._folder / "staged"
        candidates = [
            (staging / name, marker)
            for name in staging.names()
            for marker in (APPEND, REWRITE)
        ]
        return [
            (folder, marker)
            for folder, marker in candidates
            if (folder / marker).exists()
        ]

    def _receipt(self, load_id: str) -> Location:
        if not re.fullmatch(r"\w[\w.-]*", load_id):
            raise ValueError(
                f"{load_id!r} can't name a load: use letters, digits, '.', '-' and '_'"
            )
        return self._folder / "applied" / load_id

    def _publish(self, staging_dir: Location, marker: str) -> int:
        """Commit a staged change. Safe to retry until the final step renames the marker."""
        data_dir = staging_dir / _ROWS
        retired_dir = self._folder / "retired" / staging_dir.name

        def move_partition(partition: str) -> tuple[int, list[str]]:
            """Move a whole partition into the table, unless appending to an existing one.

            Return the appended file count and the files that must still be moved individually.
            """
            source = data_dir / partition
            target = self._table / partition
            files = source.names() if marker == APPEND else []
            if target.exists():
                if marker == APPEND:
                    return len(files), [
                        f"{partition}/{name}".lstrip("/") for name in files
                    ]
                target.move_to(retired_dir / partition)
            source.move_to(target)
            return len(files), []

        partitions = (
            data_dir.names(self._depth) if self._depth else [""] * data_dir.exists()
        )
        results = _parallel_map(move_partition, partitions)
        remaining_files = [name for _, names in results for name in names]
        _parallel_map(
            lambda name: (data_dir / name).move_to(self._table / name), remaining_files
        )
        self._table.make_folder()

        if staging_dir.name.startswith(_LOAD_PREFIX):
            self._receipt(
                staging_dir.name.removeprefix(_LOAD_PREFIX).rpartition(".")[0]
            ).touch()
        (staging_dir / marker).move_to(staging_dir / _PUBLISHED)
        return sum(count for count, _ in results)


def _parallel_map(func: Callable[[str], Any], names: Iterable[str]) -> list[Any]:
    with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
        return list(pool.map(func, names))
