"""A file-based lease that gives one writer at a time exclusive write access to a table.

Each writer periodically touches its own heartbeat file. A new writer that finds a recent heartbeat
polls it. If the heartbeat is updated, its owner is still active and the new writer is rejected. If
it disappears or goes stale, its owner has finished or crashed and the lease can be acquired.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from voltrail.sources.files import Location, WorkFolder

PULSE_SECONDS = 10.0
STALE_SECONDS = 60.0

_HEARTBEAT_FILE = "pulse"
_POLL_INTERVAL_SECONDS = 0.1

# The (thread ID, lease directory) of each held lease, tracked to make leases reentrant.
_lease_holders: set[tuple[int, str]] = set()


class TableBusyError(RuntimeError):
    """Raised when another writer holds the table's lease."""


@contextmanager
def lease(writers: Location) -> Iterator[None]:
    """Hold an exclusive, reentrant lease, coordinated through the ``writers`` directory."""
    holder = threading.get_ident(), writers.path
    if holder in _lease_holders:
        yield
        return
    with _send_heartbeats(writers) as writer_dir:
        initial_heartbeats = other_heartbeats = _get_other_active_writers(
            writers, writer_dir
        )
        while other_heartbeats:
            if not other_heartbeats.items() <= initial_heartbeats.items():
                raise TableBusyError(f"Another writer holds a lease in {writers.path}")
            time.sleep(_POLL_INTERVAL_SECONDS)
            other_heartbeats = _get_other_active_writers(writers, writer_dir)
        _lease_holders.add(holder)
        try:
            yield
        finally:
            _lease_holders.remove(holder)


@contextmanager
def _send_heartbeats(writers: Location) -> Iterator[Location]:
    writer_dir = WorkFolder(writers, "writer")
    stop_event = threading.Event()

    def run_heartbeat_loop() -> None:
        while not stop_event.wait(PULSE_SECONDS):
            (writer_dir / _HEARTBEAT_FILE).touch()

    heartbeat_thread = threading.Thread(target=run_heartbeat_loop, daemon=True)
    heartbeat_thread.start()
    try:
        (writer_dir / _HEARTBEAT_FILE).touch()
        yield writer_dir
    finally:
        stop_event.set()
        heartbeat_thread.join()
        writer_dir.discard()


def _get_other_active_writers(
    writers: Location, writer_dir: Location
) -> dict[str, float]:
    """Return the last heartbeat time of every other writer whose heartbeat isn't stale."""
    mtimes = {
        name: (writers / name / _HEARTBEAT_FILE).modified() or 0.0
        for name in writers.names()
    }
    now = mtimes.pop(writer_dir.name) or time.time()
    return {
        name: mtime for name, mtime in mtimes.items() if now - mtime < STALE_SECONDS
    }
