"""Escape column values into safe file names, and parse them back out of paths."""

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    instr,
    left,
    lit,
    md5,
    octet_length,
    regexp_replace,
    replace,
    right,
    split,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from cladewise.functions.text import ColumnOrName, as_column

# Escape sequences for characters that would split a file name, hide the file from Spark or allow
# path traversal. "%00" encodes an empty name. The percent sign must be decoded last.
ESCAPES = {"%2F": "/", "%3A": ":", "%2E": ".", "%5F": "_", "%00": "", "%25": "%"}
MAX_NAME_BYTES = 255


def safe_path(path: ColumnOrName) -> Column:
    """Escape a relative path so that it stays inside its folder and is not treated as hidden."""
    path = as_column(path).cast("string")
    escaped = replace(replace(path, lit("%"), lit("%25")), lit(":"), lit("%3A"))
    for prefix_pattern, escape in ((r"\.", "%2E"), ("_", "%5F"), (r"(?=/|\z)", "%00")):
        escaped = regexp_replace(escaped, rf"(?<![^/]){prefix_pattern}", escape)
    # This check runs on every row of a file, so use substring matching instead of a slower regex.
    delimited_path = concat(lit("/"), path, lit("/"))
    is_unsafe = reduce(or_, map(delimited_path.contains, ("%", ":", "/.", "/_", "//")))
    return when(is_unsafe, escaped).otherwise(path)


def safe_name(name: ColumnOrName) -> Column:
    """Escape a value for use as a single file or folder name."""
    return replace(safe_path(name), lit("/"), lit("%2F"))


def render_file_path(template: str) -> Column:
    """Render a relative path from a template of column names, e.g. ``{sample_id}/{taxon_rank}.tsv``.

    ``file_path`` keeps its directory separators, ``file_name`` is user-supplied and used verbatim,
    and any other column is escaped as a single path segment. A segment that exceeds the file system
    limit is shortened to its prefix and suffix, with a hash of the full name between them.
    """
    parts = []
    for i, token in enumerate(re.split(r"\{(\w+)\}", template)):
        escape_fn = {"file_path": safe_path, "file_name": col}.get(token, safe_name)
        parts.append(escape_fn(token) if i % 2 else lit(token))
    path = concat(*parts)
    truncated = array_join(transform(split(path, "/"), _truncate_name), "/")
    return when(octet_length(path) > MAX_NAME_BYTES, truncated).otherwise(path)


def _truncate_name(name: Column) -> Column:
    truncated = concat_ws("~", left(name, lit(30)), md5(name), right(name, lit(24)))
    return when(octet_length(name) > MAX_NAME_BYTES, truncated).otherwise(name)


def unescape_name(name: ColumnOrName) -> Column:
    """Decode a value escaped by :func:`safe_name` or :func:`safe_path`."""
    name = decoded = as_column(name)
    for escape, character in ESCAPES.items():
        decoded = replace(decoded, lit(escape), lit(character))
    return when(name.contains("%"), decoded).otherwise(name)


def top_level_folder(path: ColumnOrName) -> Column:
    """Return the first folder name in a relative path, or an empty string if there is none."""
    name = unescape_name(substring_index(path, "/", 1))
    return when(as_column(path).contains("/"), name).otherwise("")


def strip_top_level_folder(path: ColumnOrName) -> Column:
    return unescape_name(substr(path, instr(path, "/") + 1))


def parse_run_and_sample(path: ColumnOrName) -> list[Column]:
    """Parse ``run_id`` and ``sample_id`` from ``<run>/.../<sample>/<file>``; the run is optional."""
    segments = split(path, "/")
    run = when(array_size(segments) > 2, top_level_folder(path)).otherwise("")
    sample = coalesce(try_element_at(segments, lit(-2)), lit(""))
    return [run.alias("run_id"), unescape_name(sample).alias("sample_id")]
