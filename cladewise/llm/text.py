"""Executor-side text helpers for word splitting, n-gram hashing and character classification."""

import unicodedata
from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cladewise.functions.batches import splitmix64
from cladewise.functions.text import ColumnOrName, or_empty

# Word delimiters. These are exactly the characters that ``bytes.split`` and ``bytes.strip`` use.
WHITE_SPACE = " \t\n\v\f\r"

CAPITAL, LETTER, DIGIT, SPACE, PUNCTUATION, SYMBOL = KINDS = range(6)
# Punctuation used in ordinary prose; all other punctuation is classified as SYMBOL.
PROSE_PUNCTUATION = ".,;:!?'\"()-¡¿«»‘’“”„–—…、。，！？"


def _classify_char(character: str) -> int:
    if character.isspace():
        return SPACE
    if character in PROSE_PUNCTUATION:
        return PUNCTUATION
    if character.isupper():
        return CAPITAL
    return {"L": LETTER, "M": LETTER, "N": DIGIT}.get(
        unicodedata.category(character)[0], SYMBOL
    )


_CHAR_CLASS_TABLE = np.array(
    [_classify_char(chr(code_point)) for code_point in range(1 << 16)], np.uint8
)


def to_utf8_bytes(text: ColumnOrName) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return or_empty(text).cast("binary")


def per_document_udf(
    func: Callable[..., Any], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on one document of a batch at a time.

    Working memory therefore scales with the longest text rather than with the batch size.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = [func(*(value.as_py() for value in row)) for row in zip(*columns)]
        return pa.array(results, arrow_type)

    return arrow_udf(apply, spark_type)


def make_window_hasher(window_size: int) -> Callable[[list[bytes]], np.ndarray]:
    """Return a function that hashes each sliding window of words to 64 bits, in text order.

    An input with fewer than ``window_size`` words yields one hash, and an empty input yields none.
    """
    weights = splitmix64(np.arange(window_size)) | np.uint64(1)

    def hash_windows(words: list[bytes]) -> np.ndarray:
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        return np.correlate(hashes, weights[: len(words)]) if words else hashes

    return hash_windows


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Map each code point to a class in ``KINDS``. Those above U+FFFF, like emoji, are symbols."""
    return _CHAR_CLASS_TABLE.take(code_points, mode="clip")
