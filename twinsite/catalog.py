"""Registry of the queries that run on a data directory, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from twinsite.jobs import rehearsals
from twinsite.plans.files import queries as files
from twinsite.plans.forecasts import queries as forecasts
from twinsite.plans.lineage import queries as lineage
from twinsite.plans.reconciliation import queries as reconciliation
from twinsite.plans.runs import queries as runs
from twinsite.streaming import queries as streaming

Query = Callable[..., DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries, keyed by name. Each takes ``(spark, data_dir)``, and some accept additional options."""
    return queries_in(
        rehearsals, reconciliation, runs, files, lineage, forecasts, streaming
    )


def queries_in(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
