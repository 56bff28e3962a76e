"""Look up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tablesync.plans import (
    audits,
    control,
    estimates,
    history,
    lineage,
    loading,
    monitoring,
    predictions,
    previews,
    reconciling,
    recovery,
    streams,
    syncing,
)

_MODULES = (
    monitoring,
    audits,
    previews,
    reconciling,
    history,
    lineage,
    estimates,
    predictions,
    syncing,
    control,
    loading,
    recovery,
    streams,
)


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
