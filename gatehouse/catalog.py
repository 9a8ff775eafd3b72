"""Discovery of jobs that can be run by name on a data directory."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from gatehouse import models, plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find functions in the job packages whose first parameters are ``spark`` and ``data_dir``."""
    jobs = {}
    for package in (streaming, plans, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                parameters = list(inspect.signature(function).parameters)
                if function.__module__ == module_info.name and parameters[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = function
    return jobs
