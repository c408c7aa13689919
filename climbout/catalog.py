"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "plans.staging",
    "plans.star",
    "plans.quality",
    "plans.recovery",
    "plans.reports",
    "plans.releases",
    "plans.names",
    "plans.models",
    "streaming",
)


def get_package_jobs(package: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of a package's ``jobs`` module, in definition order."""
    module = import_module(f"{__package__}.{package}.jobs")
    return {
        name: job
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: job
        for package in JOB_PACKAGES
        for name, job in get_package_jobs(package).items()
    }
