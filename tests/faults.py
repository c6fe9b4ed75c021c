"""Fault injection for testing that a failed job can be rerun."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from strongroom.sources.storage import Folder


@contextmanager
def stopped_at(
    table: str, after: int = 0, error: type[Exception] = Exception
) -> Iterator[None]:
    """Fail the enclosed job after ``after`` commits to ``table``, leaving its next rows written but uncommitted."""
    create_json = Folder.create_json
    commit_counter = count()

    def create_or_fail(folder: Folder, name: str, content) -> None:
        if name.startswith(f"{table}/") and next(commit_counter) >= after:
            raise OSError("the storage went away")
        create_json(folder, name, content)

    with patch.object(Folder, "create_json", create_or_fail), pytest.raises(
        error
    ) as exc_info:
        yield
    assert "the storage went away" in f"{exc_info.value} {exc_info.value.__cause__}"
