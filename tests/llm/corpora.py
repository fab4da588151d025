"""Helpers for generating synthetic texts and small test tables."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
# Names that collide with the operators' intermediate and output columns.
COLLIDING_COLUMNS = """row key host own kept dropped score features label shard_no id_hash text_hash group
    first hash start length piece n_words line_hash _slice a.b""".split()


def random_text(seed: int, n_words: int) -> str:
    """Generate a text of synthetic words. Different seeds share very few words."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeioué"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}at{position}"
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty and very long texts, and duplicate rows/ids."""
    return [
        (900, None, "odd"),
        (901, "", "odd"),
        (902, " \t\n\v\f\r", None),
        (903, random_text(903, 150_000), None),
        (904, "x" * 100_000, "odd"),
        (None, random_text(905, 40), "odd"),
        (None, None, None),
        (906, random_text(906, 40), "odd"),
        (906, random_text(906, 40), "odd"),
        (907, random_text(907, 40), "odd"),
        (907, random_text(908, 40), "odd"),
    ]


def make_arrow_table(
    rows: list[tuple], schema: pa.Schema = DOCUMENT_SCHEMA
) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) rows, adding all COLLIDING_COLUMNS."""
    table = make_arrow_table(rows)
    for name in COLLIDING_COLUMNS:
        table = table.append_column(name, pa.array(["other"] * len(rows), pa.string()))
    return spark.createDataFrame(table)


def assert_columns_preserved(result_df: DataFrame) -> None:
    """Assert that the columns match :func:`make_documents_df` and colliding ones are unchanged."""
    table = result_df.toArrow()
    assert table.column_names == [*DOCUMENT_SCHEMA.names, *COLLIDING_COLUMNS]
    assert {
        value for name in COLLIDING_COLUMNS for value in table[name].to_pylist()
    } <= {"other"}


def write_tables(folder: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=50)
    return str(folder)


def run_sql(folder: str, query: str) -> pa.Table:
    connection = duckdb.connect()
    connection.execute("SET enable_progress_bar = false")
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection.sql(query).to_arrow_table()
