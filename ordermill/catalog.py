"""Job discovery for the command-line interface."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from ordermill import plans, streaming


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``(spark, data_dir) -> DataFrame`` functions in ``plans`` and ``streaming``, keyed by name."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                if function.__module__ == module_info.name and _is_job(function):
                    jobs_by_name[name] = function
    return dict(sorted(jobs_by_name.items()))


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    is_public = not function.__name__.startswith("_")
    return (
        is_public
        and required == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )
