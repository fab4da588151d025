"""Access Hadoop paths from Python tasks: local or mounted folders, HDFS, S3, GCS and Azure."""

from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

from cladewise.errors import require
from cladewise.storage import Location


def require_existing_path(spark: SparkSession, path: str) -> Location:
    location = Location(spark, path)
    require(location.exists(), f"input not found: {path}")
    return location


def resolve_file_system(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a fully qualified Hadoop path."""
    scheme, _, path = qualified_path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, '/:@')}"
    )


def resolve_shared_folder(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve an existing folder like :func:`resolve_file_system`; a local one must be visible here."""
    file_system, path = resolve_file_system(qualified_path)
    is_missing_locally = (
        qualified_path.startswith("file:") and not file_system.get_file_info(path).mtime
    )
    require(
        not is_missing_locally,
        f"an executor cannot see {path}; use a shared file system",
    )
    return file_system, path
