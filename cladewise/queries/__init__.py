"""Ready-made queries and jobs over a study's folder of Parquet tables.

Each is a function of a session and that folder, and returns a DataFrame. Jobs publish into a new
scratch folder; to keep their files, call the job in :mod:`cladewise.plans` with a folder of yours.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cladewise.queries import (
    backfills,
    classification,
    libraries,
    models,
    operations,
    profiling,
    screening,
    stored_estimates,
    stored_reports,
    taxa,
    workflows,
)

QUERY_MODULES = (
    workflows,
    profiling,
    taxa,
    libraries,
    classification,
    stored_reports,
    stored_estimates,
    operations,
    backfills,
    screening,
    models,
)


def get_available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """All queries by their function names."""
    return {
        name: function
        for topic in QUERY_MODULES
        for name, function in inspect.getmembers(topic, inspect.isfunction)
        if function.__module__ == topic.__name__ and not name.startswith("_")
    }
