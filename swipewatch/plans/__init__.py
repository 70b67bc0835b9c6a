"""Built-in jobs and reports, each a function that takes a SparkSession and a directory of tables.

Jobs that also write tables or models put them under `output` if they accept it, and otherwise in a
scratch directory that lasts for the lifetime of the application.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

JOB_MODULES = (
    "detection",
    "consumption",
    "audit",
    "partitions",
    "validation",
    "lateness",
    "resends",
    "windows",
    "review",
    "tuning",
    "estimates",
    "network",
    "learning",
)


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a job module, keyed by name."""
    return {
        name: job
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_job_catalogue() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs and reports keyed by name, in `JOB_MODULES` order."""
    return {
        name: job
        for module_name in JOB_MODULES
        for name, job in get_module_jobs(
            import_module(f"{__name__}.{module_name}")
        ).items()
    }
