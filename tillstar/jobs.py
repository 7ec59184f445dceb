"""Discover jobs: public functions that take a session and a directory and return a DataFrame."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "plans",
    "reports",
    "quality",
    "incremental",
    "streaming",
    "analytics",
    "estimates",
    "models",
    "previews",
)


def discover_jobs(packages: Sequence[str] = JOB_PACKAGES) -> dict[str, Job]:
    """Scan ``packages`` in order and return their jobs by name. No registration is required."""
    jobs = {}
    for package_name in packages:
        package = importlib.import_module(f"tillstar.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module_info.name)).values()
            for function in filter(inspect.isfunction, members):
                if function.__module__ == module_info.name and _is_job(function):
                    jobs[function.__name__] = function
    return jobs


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        not function.__name__.startswith("_")
        and list(signature.parameters)[:2]
        in (["spark", "data_dir"], ["spark", "source"])
        and signature.return_annotation == "DataFrame"
    )
