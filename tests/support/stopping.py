"""Helpers for injecting mid-job failures and checking which files a rerun reads or rewrites."""

from contextlib import contextmanager
from pathlib import Path

import pytest

from caretally.filesystem import Folder


@contextmanager
def stopped_before(marker, skip=0):
    """Inject a failure just before a table whose path contains ``marker`` is committed, and expect the block to raise.

    The table's data files are already written at that point. The first ``skip`` matching tables commit normally.
    """
    original_write_text = Folder.write_text
    matched_names = []

    def write_text_or_fail(folder, name, text):
        if marker in name:
            matched_names.append(name)
            if len(matched_names) > skip:
                raise InterruptedError("stopped by the test")
        original_write_text(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Folder, "write_text", write_text_or_fail)
        yield


def list_data_files(folder):
    """List the data files under a folder. Spark uses new names on each write, so equal names mean no rewrite."""
    return {file.relative_to(folder) for file in Path(folder).rglob("part-*")}


@contextmanager
def spoil(*folders):
    """Temporarily corrupt the Parquet files under ``folders`` to verify that they are not read."""
    original_contents = {
        file: file.read_bytes()
        for folder in folders
        for file in Path(folder).rglob("*.parquet")
    }
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        assert file.exists()
        file.write_bytes(content)
