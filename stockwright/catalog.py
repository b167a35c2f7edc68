"""Job discovery for the CLI and schedulers."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_PACKAGES = ("plans", "ledger", "loads", "learning", "streaming")


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: public functions that take a session and the source tables and return a DataFrame."""
    jobs_by_name = {}
    for package in (import_module(f"{__package__}.{name}") for name in _PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            functions = inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            )
            jobs_by_name.update(
                (name, function) for name, function in functions if _is_job(function)
            )
    return dict(sorted(jobs_by_name.items()))


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        not function.__name__.startswith("_")
        and list(signature.parameters)[:2]
        in (["spark", "source"], ["spark", "data_dir"])
        and signature.return_annotation in (DataFrame, "DataFrame")
        and all(
            param.default is not param.empty
            for param in list(signature.parameters.values())[2:]
        )
    )
