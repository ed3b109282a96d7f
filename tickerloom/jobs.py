"""Job discovery and lookup by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tickerloom import plans, streaming

Job = Callable[..., DataFrame]


def _is_job(name: str, member: object) -> bool:
    if name.startswith("_") or not inspect.isfunction(member):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the modules' public functions whose first two parameters are `spark` and `data_dir`, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if _is_job(name, member)
    }


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs in the `plans` and `streaming` packages, keyed by name."""
    modules = (
        importlib.import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__)
    )
    return discover_jobs(*modules)
