"""Plan discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]


def discover_plans() -> dict[str, Plan]:
    """Find this package's public functions whose first parameters are `spark` and `data_dir`."""
    plans = {}
    for module_info in pkgutil.iter_modules([str(Path(__file__).parent)]):
        module = importlib.import_module(f"{__package__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = list(inspect.signature(function).parameters)
            if not name.startswith("_") and parameters[:2] == ["spark", "data_dir"]:
                plans[name] = function
    return plans


def get_equivalent_sql(plan: Plan) -> str | None:
    """Return the equivalent DuckDB query from the plan's module, or None if there is none."""
    return getattr(inspect.getmodule(plan), f"{plan.__name__.upper()}_SQL", None)
