"""Registry of queries by name. Each takes a SparkSession and a folder of extracts and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starkiln.identity import queries as identity
from starkiln.incremental import queries as incremental
from starkiln.jobs import queries as jobs
from starkiln.models import queries as models
from starkiln.quality import queries as quality
from starkiln.reports import queries as reports
from starkiln.steps import cleaning, modelling
from starkiln.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        jobs,
        quality,
        identity,
        incremental,
        reports,
        streaming,
        models,
        cleaning,
        modelling,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
