"""Fault injection helpers that simulate a node failure at a chosen step of a job."""

import itertools
from unittest import mock


class InjectedFailure(Exception):
    """Raised to simulate a job failure."""


def inject_failure(module, func_name: str, call: int = 1):
    """Return a patch that raises ``InjectedFailure`` in place of call number ``call`` (1-based)."""
    original = getattr(module, func_name)
    call_counter = itertools.count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise InjectedFailure(f"stopped at {func_name}")
        return original(*args, **kwargs)

    return mock.patch.object(module, func_name, fail_on_nth_call)
