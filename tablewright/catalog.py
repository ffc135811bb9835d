"""Job discovery and lookup by name."""

import inspect
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame

from tablewright.plans import (
    cleaning,
    decisions,
    experiments,
    exports,
    inspection,
    monitoring,
    preparing,
    profiles,
    reports,
    training,
    trial_data,
)
from tablewright.streaming import jobs as streams

_MODULES = (
    exports,
    profiles,
    inspection,
    cleaning,
    preparing,
    trial_data,
    training,
    experiments,
    decisions,
    reports,
    monitoring,
    streams,
)


def discover_jobs(
    modules: Iterable[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` that take ``spark``, keyed by name."""
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(func).parameters
    }
