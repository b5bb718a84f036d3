"""Fault injection helpers that make a job fail at a chosen step."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest


class InjectedFailure(Exception):
    """Raised by tests to simulate a failure."""


def crash(*_, **__) -> None:
    raise InjectedFailure("crash for the test")


@contextmanager
def crashing(owner: object, function: str) -> Iterator[None]:
    """Patch ``owner.function`` to raise ``InjectedFailure`` and assert that the block raises it."""
    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(InjectedFailure):
        monkeypatch.setattr(owner, function, crash)
        yield
