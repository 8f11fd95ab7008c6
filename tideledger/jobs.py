"""Job registry. A job takes a SparkSession and a directory of raw tables and returns a DataFrame."""

import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "sources",
    "staging",
    "entities",
    "marts",
    "quality",
    "plans",
    "reports",
    "streaming",
    "learning",
)

_jobs: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function taking ``(spark, data_dir)`` as a job that the CLI can run by name."""
    _jobs[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed by name and sorted by module."""
    for name in JOB_PACKAGES:
        package = import_module(f"tideledger.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            import_module(module.name)
    return dict(sorted(_jobs.items(), key=lambda entry: entry[1].__module__))
