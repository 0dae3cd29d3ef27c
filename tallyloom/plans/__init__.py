"""Predefined analyses of the datasets in the data catalog.

A plan is a public function that takes ``(spark, source)`` and returns a DataFrame. ``source`` is either the
directory of source tables or a ``Config``. If only a directory is given, the plan writes its outputs to a new
directory under ``spark.checkpoint.dir``.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def find_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all plans in this package, keyed by name."""
    plans = {}
    for module in pkgutil.walk_packages(__path__, f"{__name__}."):
        for name, member in vars(importlib.import_module(module.name)).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.name
            )
            if (
                is_module_function
                and not name.startswith("_")
                and _is_plan(inspect.signature(member))
            ):
                plans[name] = member
    return plans


def _is_plan(signature: inspect.Signature) -> bool:
    required_params = [
        name
        for name, p in signature.parameters.items()
        if p.default is inspect.Parameter.empty
    ]
    return (
        required_params == ["spark", "source"]
        and signature.return_annotation is DataFrame
    )
