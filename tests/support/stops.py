"""Fault injection for interrupting a job at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest


@contextmanager
def stopped_at(
    owner: type, method: str, folder: Path, afterwards: bool = False
) -> Iterator[None]:
    """Inject a failure just before or after `method` runs on a path under `folder`, and expect the block to raise it."""
    original_method = getattr(owner, method)

    def inject_failure(self, *args):
        if str(folder) not in self.folder:
            return original_method(self, *args)
        if afterwards:
            original_method(self, *args)
        raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(owner, method, inject_failure)
        yield
