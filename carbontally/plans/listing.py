"""Discovery of the named queries in this package."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from carbontally import plans


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    return "spark" in signature.parameters and signature.return_annotation is DataFrame


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Find every public function in this package that takes ``spark`` and returns a DataFrame, keyed by name."""
    return {
        name: function
        for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if function.__module__ == module.name
        and not name.startswith("_")
        and _is_query(function)
    }
