"""Registry of predefined queries by name. Each takes a session and a warehouse directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardflow.analytics import queries as analytics
from wardflow.audits import queries as audits
from wardflow.models import queries as models
from wardflow.monitoring import queries as monitoring
from wardflow.plans import queries as plans
from wardflow.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (plans, streaming, audits, monitoring, analytics, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
