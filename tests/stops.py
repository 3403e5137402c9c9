"""Simulate a job failure after all output files are written but before they are published."""

from contextlib import contextmanager

import pytest

from payledger.sources.files import Folder


@contextmanager
def stopped_before_publishing():
    def raise_interrupted(*_):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "publish", raise_interrupted)
        yield
