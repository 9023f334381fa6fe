"""Registry of queries by name. Each query takes a SparkSession and a dataset directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gageledger.models import queries as models
from gageledger.operators import queries as operators
from gageledger.plans import queries as plans
from gageledger.reports import queries as reports
from gageledger.sources import queries as sources
from gageledger.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (plans, streaming, sources, reports, models, operators)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
