"""Job discovery and lookup of each job's reference SQL."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PREFIX = "run_"
_PACKAGES = "customers extracts ledger models plans reports sources streaming".split()


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the ``run_<name>`` functions defined in a module, keyed by job name."""
    return {
        name.removeprefix(_JOB_PREFIX): function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if name.startswith(_JOB_PREFIX) and function.__module__ == module.__name__
    }


def discover_all_jobs() -> dict[str, Job]:
    """Return all jobs that run on the account tables, keyed by job name."""
    jobs = {}
    for name in _PACKAGES:
        package = importlib.import_module(f"stashlens.{name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= discover_jobs(importlib.import_module(module_info.name))
    return dict(sorted(jobs.items()))


def plain_sql(job: Job) -> str | None:
    """Return the job's equivalent DuckDB query over the source tables, or None if it has none.

    The query is in the ``sql`` directory next to the job's module. Tests check the job against it.
    """
    sql_path = (
        Path(inspect.getfile(job)).parent
        / f"sql/{job.__name__.removeprefix(_JOB_PREFIX)}.sql"
    )
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
