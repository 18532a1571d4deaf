"""Query registry. A query takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from epimart.analytics import queries as analytics
from epimart.curation import queries as curation
from epimart.curation import steps as curation_steps
from epimart.ingest import queries as ingest
from epimart.ingest import steps as ingest_steps
from epimart.models import queries as models
from epimart.plans import queries as plans
from epimart.quality import queries as quality
from epimart.streaming import queries as streaming
from epimart.warehouse import queries as warehouse
from epimart.warehouse import steps as warehouse_steps

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ingest,
    curation,
    quality,
    warehouse,
    plans,
    analytics,
    streaming,
    models,
)
_STEP_MODULES = (ingest_steps, curation_steps, warehouse_steps)


def named_queries() -> dict[str, Query]:
    """Return the public functions of the `queries` and `steps` modules, keyed by name."""
    return {
        name: function
        for module in (*_QUERY_MODULES, *_STEP_MODULES)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
