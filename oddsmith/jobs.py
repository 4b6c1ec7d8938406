"""The catalogue of jobs that can be run from the command line.

A job takes a session and the folder of input tables, and returns its result. One that writes more
than that result also takes an `output` folder.
"""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

JOB_PACKAGES = ("oddsmith.plans", "oddsmith.streaming")

Job = Callable[..., DataFrame]

_job_registry: dict[str, Job] = {}
_storing_job_names: set[str] = set()


def job(function: Job) -> Job:
    """List a function in the catalogue under its own name."""
    _job_registry[function.__name__] = function
    return function


def storing_job(function: Job) -> Job:
    """List a job that writes its result to its output folder itself."""
    _storing_job_names.add(function.__name__)
    return job(function)


def stores_result(name: str) -> bool:
    """Whether the job of that name is a `storing_job`."""
    return name in _storing_job_names


def get_all_jobs() -> dict[str, Job]:
    """Every job, by name."""
    for package in map(importlib.import_module, JOB_PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_job_registry.items()))
