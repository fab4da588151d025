"""Path construction must be cheap because it runs for every file row and every published entry."""

import itertools
import re

from cladewise.sources.filenames import safe_path
from cladewise.storage import Location
from tests.comparison import get_executed_plan, rows_of


def escape_path(path: str) -> str:
    segments = path.replace("%", "%25").replace(":", "%3A").split("/")
    return "/".join(
        re.sub("^_", "%5F", re.sub(r"^\.", "%2E", segment)) or "%00"
        for segment in segments
    )


def test_unsafe_paths_are_detected_without_regex(spark):
    paths = [
        "".join(chars)
        for n in range(5)
        for chars in itertools.product("a/._%:", repeat=n)
    ]
    df = spark.createDataFrame(paths, "string").select(
        "value", safe_path("value").alias("safe")
    )
    assert dict(rows_of(df)) == {path: escape_path(path) for path in paths}
    assert "RLIKE" not in get_executed_plan(df)


def test_child_location_reuses_parent_file_system(spark, tmp_path, monkeypatch):
    parent = Location(spark, str(tmp_path))
    expected = Location(spark, f"{tmp_path}/a b/c%2F")
    monkeypatch.setattr(spark, "_jsc", None)
    child = parent / "a b" / "c%2F"
    child.make_folder()
    assert child.uri() == expected.uri() and expected.exists()
