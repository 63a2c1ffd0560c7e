"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import pkgutil
from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction, signature

from pyspark.sql import DataFrame

from castline import plans, streaming


def _discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in `plans` and `streaming` whose first two parameters are `spark` and `data_dir`."""
    return {
        name: function
        for package in (plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
        for name, function in getmembers(import_module(module.name), isfunction)
        if function.__module__ == module.name
        and not name.startswith("_")
        and list(signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = _discover_jobs()
