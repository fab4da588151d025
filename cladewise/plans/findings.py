"""Quarantine rows that a job cannot use and log their location."""

import logging
import re

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from cladewise.storage import write_table

log = logging.getLogger("cladewise")


def warn_if_any(n_rows: int, path: str, description: str) -> None:
    if n_rows:
        published_path = re.sub("/_drafts/[^/]+", "", path)
        log.warning("%s: %d, listed in %s", description, n_rows, published_path)


def write_findings(df: DataFrame, path: str, description: str) -> int:
    """Write ``df`` as a table, log a warning if it is not empty, and return its row count."""
    observation = Observation()
    write_table(df.observe(observation, count("*").alias("n")), path)
    warn_if_any(observation.get["n"], path, description)
    return observation.get["n"]
