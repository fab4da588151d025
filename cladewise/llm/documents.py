"""Helpers for joining results back to their source rows and updating those rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    col,
    lit,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

# Non-null composite join key that distinguishes rows even when ids are missing or duplicated.
ROW_KEY = ["id_hash", "text_hash"]


def row_key_columns() -> list[Column]:
    return [xxhash64("doc_id").alias("id_hash"), xxhash64("text").alias("text_hash")]


def wrap_rows(df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Pack each row into a ``row`` struct to avoid name collisions with intermediate columns."""
    return df.select(struct("*").alias("row"), *extra_columns)


def unwrap_rows(df: DataFrame, **overrides: Column) -> DataFrame:
    """Undo :func:`wrap_rows`. Each override replaces the column of the same name or is appended."""
    names = df.schema["row"].dataType.names
    row_columns = [
        overrides.pop(name.lower(), col("row")[name]).alias(name) for name in names
    ]
    return df.select(
        *row_columns, *(column.alias(name) for name, column in overrides.items())
    )


def remove_lines(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Unwrap documents, removing the lines at the 0-based indices in the ``dropped`` array.

    An ``n_chars`` column of type int or bigint is recomputed for rows whose text changed.
    """

    def join_remaining_lines(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), array_size(lines) - 1), "dropped")
        return array_join(transform(kept_indices, lambda i: lines[i]), "\n")

    is_changed = array_size("dropped") > 0
    # Bind the split text to a lambda argument so that it is computed once, not once per line.
    filtered_text = transform(array(split("row.text", "\n")), join_remaining_lines)[0]
    df = df.withColumn(
        "text", when(is_changed, filtered_text).otherwise(col("row.text"))
    )
    dtypes = {
        field.name: field.dataType.simpleString() for field in df.schema["row"].dataType
    }
    if dtypes.get("n_chars") in ("int", "bigint"):
        length = F.length("text").cast(dtypes["n_chars"])
        extra_columns["n_chars"] = when(is_changed, length).otherwise(
            col("row.n_chars")
        )
    return unwrap_rows(df, text=col("text"), **extra_columns)
