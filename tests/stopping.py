"""Fault injection: fail a job after its files are written but before they are committed."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from kerbside.sources.files import Storage


@contextmanager
def stopped_before(target: str) -> Iterator[None]:
    """Fail on the first rename to a path containing ``target``, and assert that the block raises that error."""
    original_move = Storage.move

    def failing_move(
        storage: Storage, source: str, destination: str, replace: bool = False
    ) -> None:
        if target in destination:
            raise OSError("stopped on purpose")
        original_move(storage, source, destination, replace)

    with patch.object(Storage, "move", failing_move), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
