"""Every ready-made job by name.

A job is a public function in a package's ``jobs`` module. It takes a session and a folder of
exports, keeps any tables it writes in a new run folder, and returns its result as a DataFrame.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

type Job = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "sources",
    "models",
    "quality",
    "commerce",
    "reports",
    "streaming",
    "learning",
)


def get_package_jobs(package: str) -> dict[str, Job]:
    """A package's jobs, in the order they are defined."""
    module = import_module(f"tillhouse.{package}.jobs")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Job]:
    return {
        name: job
        for package in PACKAGES
        for name, job in get_package_jobs(package).items()
    }


def summary(job: Job) -> str:
    """The first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
