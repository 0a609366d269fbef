"""Fault injection for crashing a job at any step that modifies files or the catalog."""

from collections.abc import Callable
from itertools import count

import pytest
from pyspark.sql import DataFrameWriter

from taxonloom import files
from taxonloom.sinks import catalog

_STEPS = (
    (files, "write_text"),
    (files, "rename"),
    (files.OwnFolder, "discard"),
    (catalog, "_execute"),
    (DataFrameWriter, "save"),
    (DataFrameWriter, "text"),
)


class SimulatedCrash(BaseException):
    """Raised to simulate a process crash. All subsequent steps also fail."""


def run_with_crash(job: Callable[[], object], after_steps: int) -> bool:
    """Run ``job``, crashing it if it exceeds ``after_steps`` steps. Return whether it crashed."""
    step_counter = count()

    def inject_crash(step: Callable) -> Callable:
        def wrapper(*args, **kwargs):
            if next(step_counter) >= after_steps:
                raise SimulatedCrash
            return step(*args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for target, name in _STEPS:
            patch.setattr(target, name, inject_crash(getattr(target, name)))
        try:
            job()
        except SimulatedCrash:
            return True
    return False
