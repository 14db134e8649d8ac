"""Registry of all jobs and queries, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from prizeledger.plans import (
    analysis,
    cleaning,
    corrections,
    ingest,
    measures,
    predictions,
    quality,
    refresh,
    reports,
    results,
    scouting,
    staging,
    trends,
    warehouse,
)
from prizeledger.streaming import jobs as streams

Job = Callable[..., DataFrame]

_MODULES = (
    refresh,
    ingest,
    results,
    staging,
    cleaning,
    warehouse,
    corrections,
    quality,
    analysis,
    measures,
    reports,
    trends,
    scouting,
    predictions,
    streams,
)


def get_all_jobs() -> dict[str, Job]:
    """Return the jobs from all registered modules, keyed by name."""
    return discover_jobs(*_MODULES)


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the modules' public functions whose first parameters are ``(spark, data_dir)``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
