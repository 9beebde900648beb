"""Registry of the built-in queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from truthlag.plans import (
    datasets,
    feedback,
    ledger,
    matrices,
    messages,
    metrics,
    models,
    monitor,
    streams,
    traffic,
)

_MODULES = (
    monitor,
    streams,
    messages,
    feedback,
    matrices,
    metrics,
    ledger,
    traffic,
    models,
    datasets,
)


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
