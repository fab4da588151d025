"""Reference implementations of the queries in plain DuckDB SQL over the study's tables.

The statements follow the definitions literally and are not optimized; the tests compare the Spark
queries against them. Each file is named after the function or intermediate result it implements.
A ``-- uses: a, b`` line declares the other files that it depends on and reads as tables.
"""

import re
from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    file_names = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def read_sql_file(name: str) -> str:
    """Return the contents of the named SQL file."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def resolve_dependencies(sql: str) -> list[str]:
    """Return a statement's direct and transitive dependencies in topological order."""
    uses_match = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
    dependencies = []
    for name in uses_match[1].split(", ") if uses_match else []:
        dependencies += [*resolve_dependencies(read_sql_file(name)), name]
    return list(dict.fromkeys(dependencies))


def inline_dependencies(sql: str) -> str:
    """Return a self-contained statement with its dependencies inlined as CTEs."""
    ctes = [
        f"{name} AS MATERIALIZED (\n{read_sql_file(name)})"
        for name in resolve_dependencies(sql)
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})" if ctes else sql


def load_statement(name: str) -> str:
    return inline_dependencies(read_sql_file(name))
