"""Fault injection for interrupting a job at a chosen step."""

import contextlib
import pkgutil

import pytest


class SimulatedInterruption(Exception):
    pass


@contextlib.contextmanager
def stopped_at(target, when=lambda *args: True):
    """Patch ``target`` to raise on calls matching the ``when`` predicate, and assert the job fails with that error."""
    original = pkgutil.resolve_name(target)

    def wrapper(*args, **kwargs):
        if when(*args):
            raise SimulatedInterruption("stopped on purpose")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(target, wrapper)
        yield
