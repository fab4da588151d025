import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cladewise.queries.study import Study
from cladewise.session import configure, start_session
from cladewise.sources.library import LibraryFolder
from cladewise.storage import cleanup_scratch
from tests.comparison import SqlStudy
from tests.studies import edge_case_tables, write_study

# Limits low enough that a few hundred rows exercise the terabyte-scale code paths: salted joins
# instead of broadcasts, split reads, multi-part writes, and many Arrow batches per task.
CONSTRAINED_SETTINGS = {
    "spark.cladewise.broadcastLimit": "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.files.maxPartitionBytes": "8k",
    "spark.sql.files.openCostInBytes": "100",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}
# Short jobs never amortize the optimizing JIT compiler; disabling it halves the tests' CPU time.
SHORT_JOB_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": SHORT_JOB_JVM_OPTIONS,
        "spark.log.level": "ERROR",
    }
    session = start_session("tests", "local[*]", settings)
    yield session
    cleanup_scratch(session)


def session_with_settings(
    spark: SparkSession, settings: dict[str, str]
) -> SparkSession:
    session = configure(spark.newSession())
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def cramped(spark) -> SparkSession:
    return session_with_settings(spark, CONSTRAINED_SETTINGS)


@pytest.fixture(scope="session")
def sifting(spark) -> SparkSession:
    """A session whose broadcast limit fits the edge-case study's filter but not its index."""
    return session_with_settings(
        spark, CONSTRAINED_SETTINGS | {"spark.cladewise.broadcastLimit": "8k"}
    )


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def supplied(data_dir) -> SqlStudy:
    return SqlStudy(str(data_dir / "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> SqlStudy:
    return SqlStudy(write_study(tmp_path_factory.mktemp("awkward"), edge_case_tables()))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> SqlStudy:
    return SqlStudy(write_study(tmp_path_factory.mktemp("empty"), {}))


@pytest.fixture(scope="session")
def study(spark, awkward) -> Study:
    return Study(spark, awkward.folder)


@pytest.fixture(scope="session")
def library_folder(study) -> LibraryFolder:
    """The edge-case study's standard library, with the distribution for 50-base reads."""
    return study.library_folder(50)
