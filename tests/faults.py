"""Storage failures made up for the tests."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from changeflow.sources.folders import StagingFolder, Folder


@contextmanager
def failing_write(path: str, message: str = "storage is unavailable") -> Iterator[None]:
    """Make every write under `path` fail just before it is published."""
    original_publish = StagingFolder.publish

    def publish_or_fail(staging: StagingFolder, target: Folder) -> bool:
        if target.path.startswith(path):
            raise OSError(message)
        return original_publish(staging, target)

    with patch.object(StagingFolder, "publish", publish_or_fail):
        yield
