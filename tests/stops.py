"""Fault injection that simulates a node failure during a specific table write."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tallyweave.sources.filesystem import FileSystem


@contextmanager
def stop_at(
    path_suffix: str, after_commit: bool = False
) -> Iterator[pytest.ExceptionInfo]:
    """Inject a commit failure and assert that the block raises it.

    Targets the table whose path ends with ``path_suffix``, after its data files are written.
    """
    original_move = FileSystem.move

    def failing_move(fs: FileSystem, source: str, target: str) -> bool:
        if not target.rpartition("/")[0].endswith(path_suffix):
            return original_move(fs, source, target)
        if after_commit:
            original_move(fs, source, target)
        raise OSError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(FileSystem, "move", failing_move)
        with pytest.raises(Exception, match="stopped by the test") as exc_info:
            yield exc_info
