"""Fault injection: fail a job after a table's files are written but before the version is committed."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from spokewise.sources.files import FileSystemClient


@contextmanager
def stopping_at(version_folder: str) -> Iterator[None]:
    """Fail the commit of the version whose path contains `version_folder`, and assert that the block raises."""
    original_write_text = FileSystemClient.write_text

    def write_text_or_fail(fs: FileSystemClient, path: str, text: str) -> None:
        if version_folder in path:
            raise OSError("stopped by the test")
        original_write_text(fs, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(FileSystemClient, "write_text", write_text_or_fail)
        yield
