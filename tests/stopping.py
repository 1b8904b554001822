"""Fault injection helpers that simulate a cluster failure during a write."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from shoptrail.sources import folders


@contextmanager
def stopped_while_writing(folder_pattern: str, after: int = 0) -> Iterator[None]:
    """Inject a failure into a Parquet write to a matching directory and assert that the enclosed job fails.

    The first `after` matching writes succeed. The failed write leaves data files but no `_SUCCESS` marker.
    """
    original_write = DataFrameWriter.parquet
    match_counter = count()

    def write_with_failure(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        if re.search(folder_pattern, path) and next(match_counter) >= after:
            Path(path.removeprefix("file:"), "_SUCCESS").unlink()
            raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(DataFrameWriter, "parquet", write_with_failure)
        yield


@contextmanager
def stopped_while_moving(after: int) -> Iterator[None]:
    """Let `after` directory moves succeed, then inject a failure and assert that the enclosed job fails."""
    original_move = folders.move
    move_counter = count()

    def move_with_failure(*args) -> None:
        if next(move_counter) >= after:
            raise RuntimeError("stopped on purpose")
        original_move(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped on purpose"
    ):
        patch.setattr(folders, "move", move_with_failure)
        yield
