"""Helper for recording the row counts of an operator's intermediate steps."""

import contextlib

import pytest

from picturemill.scratch import materialize


@contextlib.contextmanager
def counted_rows(module, name):
    """Patch the function ``name`` in ``module`` and yield a list that records each call's output row count."""
    counts, original = [], getattr(module, name)

    def wrapper(*args, **kwargs):
        df = materialize(original(*args, **kwargs))
        counts.append(df.count())
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(module, name, wrapper)
        yield counts
