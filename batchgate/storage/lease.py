"""A single-writer lease, implemented with marker files on the shared file system."""

from __future__ import annotations

import logging
import random
import time
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread

from py4j.protocol import Py4JJavaError

from batchgate.errors import WriterBusyError
from batchgate.storage.folder import Folder, OwnedFolder

logger = logging.getLogger(__name__)

# A marker not renewed for this long is stale (its writer died). Clock skew must stay well below this.
LEASE_SECONDS = 60.0
# Timeout for acquiring the lease, long enough for a dead writer's marker to expire.
PATIENCE_SECONDS = 180.0


def _acquire_lease(markers: Folder) -> OwnedFolder:
    """Create a marker, then check for others, so at least one of two racing writers detects the conflict."""
    deadline = time.monotonic() + PATIENCE_SECONDS
    while True:
        marker = markers.new_path("writer")
        marker.touch()
        active_markers = markers.children(changed_since=time.time() - LEASE_SECONDS)
        if all(other.name == marker.name for other in active_markers):
            return marker
        marker.remove()
        if time.monotonic() >= deadline:
            raise WriterBusyError(
                f"Nothing was written, because another job holds {markers.path}"
            )
        time.sleep(random.uniform(0.05, 0.5))


@contextmanager
def lease(markers: Folder) -> Iterator[None]:
    """Hold an exclusive lease on ``markers``. Raise ``WriterBusyError`` if acquiring it times out."""
    marker = _acquire_lease(markers)
    released = Event()

    def renew_lease() -> None:
        while not released.wait(LEASE_SECONDS / 6):
            try:
                marker.touch()
            except Py4JJavaError:
                logger.warning(
                    "Could not renew %s; trying again", marker.path, exc_info=True
                )

    heartbeat = Thread(target=renew_lease, daemon=True)
    heartbeat.start()
    try:
        yield
    finally:
        released.set()
        heartbeat.join()
        marker.remove()
