"""Helpers for running reference SQL in DuckDB and comparing tables regardless of row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cladewise.queries import sql
from cladewise.sources.tables import SCHEMAS


class SqlStudy:
    """A study's tables in DuckDB. Query dependencies are materialized only once."""

    def __init__(self, folder: str):
        self.folder = folder
        self._connection = duckdb.connect()
        self._connection.execute("SET enable_progress_bar = false")
        for name in SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            file_glob = str(path / "*.parquet" if path.is_dir() else path)
            self._connection.read_parquet(file_glob).create_view(name)

    def run(self, query: str) -> pa.Table:
        for name in sql.resolve_dependencies(query):
            self._connection.execute(
                f"CREATE TABLE IF NOT EXISTS {name} AS\n{sql.read_sql_file(name)}"
            )
        return self._connection.sql(query).to_arrow_table()

    def rows(self, query: str) -> list[tuple]:
        return list(zip(*self.run(query).to_pydict().values()))

    def expected(self, name: str) -> pa.Table:
        return self.run(sql.read_sql_file(name))


def _normalize_table(table: pa.Table) -> pa.Table:
    utc_type = pa.timestamp("us", "UTC")
    fields = [
        (f.name, utc_type if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field[1]))
    return table.cast(pa.schema(fields)).sort_by(
        [(name, "ascending") for name, _ in sort_fields]
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, comparing floating-point values with a tolerance."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\ninstead of\n{expected.schema}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-9,
                1e-12,
                equal_nan=True,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        elif actual_col.equals(expected_col):
            continue
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        mismatch_indices = np.flatnonzero(~matches)[:3]
        assert not len(mismatch_indices), (
            f"{name}: {actual.take(mismatch_indices).to_pylist()}\n"
            f"instead of {expected.take(mismatch_indices).to_pylist()}"
        )


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = map(tuple, frame.select(*columns or frame.columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_executed_plan(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def sum_plan_metric(frame: DataFrame, node_prefix: str, metric: str) -> int:
    """Execute a DataFrame and sum a metric over plan nodes whose name has the given prefix."""

    def sum_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        value = (
            node.metrics().apply(metric).value()
            if node.nodeName().startswith(node_prefix)
            else 0
        )
        return value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    plan = frame._jdf.queryExecution().executedPlan()
    plan.execute().count()
    return sum_subtree(plan)
