"""Fault injection for simulating a job that fails mid-run."""

from contextlib import contextmanager

import pytest

from starsift.sources.versions import Versions


@contextmanager
def stopped_before(path_part, version):
    """Inject a failure before ``version`` is saved to a path containing ``path_part``; expect the block to raise it."""
    original_save = Versions.save

    def failing_save(self, number, writer):
        if path_part in self.path and number == version:
            raise RuntimeError("stopped by the test")
        return original_save(self, number, writer)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Versions, "save", failing_save)
        yield
