"""Job discovery."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from kerbside import plans


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's functions that take ``spark`` and ``data_dir`` first, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, member in vars(importlib.import_module(module_info.name)).items():
            if inspect.isfunction(member) and member.__module__ == module_info.name:
                if list(inspect.signature(member).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = member
    return jobs
