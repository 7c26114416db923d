"""Discovery and lookup of the jobs in ``keepwatch.plans``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from keepwatch import plans

Job = Callable[..., DataFrame]


def jobs() -> dict[str, Job]:
    """Return all public functions in the plans modules that take ``(spark, data_dir, ...)``, keyed by name."""
    module_names = [
        module_info.name
        for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    ]
    modules = map(importlib.import_module, module_names)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def find_job(name: str) -> Job:
    """Look up a job by name. Raises ``LookupError`` if it does not exist."""
    jobs_by_name = jobs()
    if name not in jobs_by_name:
        raise LookupError(f"There is no job named {name}.")
    return jobs_by_name[name]
