"""Rule-based quality filtering: remove per-host boilerplate and reject low-content documents."""

import re
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    collect_set,
    count_distinct,
    inline,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from cladewise.llm.documents import ROW_KEY, wrap_rows, row_key_columns, remove_lines
from cladewise.llm.text import (
    WHITE_SPACE,
    per_document_udf,
    to_utf8_bytes,
    make_window_hasher,
)
from cladewise.operators.skew import selective_left_join, lookup
from cladewise.storage import materialize

# Characters that indicate markup, tables or spam.
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 8

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_JOIN_KEY = [*ROW_KEY, "host"]
# Whitespace and UTF-8 continuation bytes.
_WHITE_SPACE_AND_CONTINUATION_BYTES = WHITE_SPACE.encode() + bytes(range(0x80, 0xC0))
_DIGITS_AS_ZERO = bytes.maketrans(b"123456789", b"000000000")
_NUMBER = re.compile(b"00+")
_window_hashes = make_window_hasher(REPEAT_WINDOW_WORDS)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for detecting boilerplate lines and rejecting documents.

    A line is boilerplate if it appears in more than ``max_line_docs`` of a host's documents,
    regardless of host size. Short lines (within both ``short_line_words`` and ``short_line_bytes``)
    must also appear in more than ``max_line_share`` of them, since lines like "the." recur by
    chance.

    A document fails the base checks if it has fewer than ``min_words`` words or if more than
    ``max_repeat_percent`` of its words are in repeated windows. It is depleted if boilerplate
    removal drops more than ``max_lost_percent`` of its words or leaves fewer than ``min_words``.
    """

    max_line_docs: int = 4
    max_line_share: float = 0.005
    min_words: int = 20
    max_repeat_percent: int = 30
    max_lost_percent: int = 50
    short_line_words: int = 2
    short_line_bytes: int = 20


def evaluate_documents(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Return each row's ``doc_id``, metrics and results. Texts are read once and never shuffled.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier one) and ``n_repeat_words`` (words in repeated 8-word windows).
    The results are ``base_failed``, ``kept``, ``depleted``, ``n_lost_lines`` and ``n_lost_words``.

    Boilerplate matching ignores ASCII case, spacing and numeric values. Identical texts count as
    one document, so exact duplicates are left to deduplication. Rows with a null host are treated
    as a single host. Null and empty texts have no words and fail.
    """
    result_cols = ["base_failed", "kept", "depleted", "n_lost_lines", "n_lost_words"]
    return _evaluate_rules(docs, thresholds, host_col).select(
        "doc_id", *METRIC_COLUMNS, *result_cols
    )


def apply_rules(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_documents`, with boilerplate lines removed."""
    edits_df = _evaluate_rules(docs, thresholds, host_col).filter(
        "NOT kept OR n_lost_lines > 0"
    )
    edits_df = materialize(
        edits_df.select(*_JOIN_KEY, "kept", "dropped").dropDuplicates(_JOIN_KEY)
    )
    wrapped_df = wrap_rows(docs, *row_key_columns(), xxhash64(host_col).alias("host"))
    return remove_lines(
        selective_left_join(wrapped_df, edits_df, _JOIN_KEY, "left").filter(
            "kept IS NOT FALSE"
        )
    )


def _evaluate_rules(
    docs: DataFrame, thresholds: QualityThresholds, host_col: str
) -> DataFrame:
    metric_fields = ", ".join(f"{name} bigint" for name in METRIC_COLUMNS)
    line_fields = "line_no: int, line_hash: bigint, words: int, bytes: int"
    metrics_udf = per_document_udf(
        _compute_metrics, f"{metric_fields}, lines array<struct<{line_fields}>>"
    )
    metrics_df = materialize(
        docs.select(
            "doc_id",
            *row_key_columns(),
            xxhash64(host_col).alias("host"),
            metrics_udf(to_utf8_bytes("text")).alias("own"),
        ).select("doc_id", *_JOIN_KEY, "own.*")
    )
    lines_df = metrics_df.select(*_JOIN_KEY, inline("lines"))
    removed_lines_df = (
        lookup(
            lines_df,
            _find_boilerplate(metrics_df, lines_df, thresholds),
            ["host", "line_hash"],
        )
        .groupBy(*_JOIN_KEY)
        .agg(collect_set(struct("line_no", "words")).alias("lost"))
    )
    n_words = col("n_words")
    n_lost = col("n_lost_words")
    is_repetitive = (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    exceeds_max_loss = 100 * n_lost > thresholds.max_lost_percent * n_words
    lost_word_count = aggregate(
        "lost.words", lit(0).cast("long"), lambda acc, x: acc + x
    )
    return (
        metrics_df.join(removed_lines_df, _JOIN_KEY, "left")
        .withColumns(
            {
                "dropped": col("lost.line_no"),
                "n_lost_lines": zeroifnull(array_size("lost")).cast("long"),
                "n_lost_words": zeroifnull(lost_word_count),
                "base_failed": (n_words < thresholds.min_words) | is_repetitive,
            }
        )
        .withColumn(
            "depleted",
            exceeds_max_loss | (n_lost > 0) & (n_words - n_lost < thresholds.min_words),
        )
        .withColumn("kept", ~col("base_failed") & ~col("depleted"))
    )


def _find_boilerplate(
    metrics_df: DataFrame, lines_df: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return a materialized table of the ``host`` and ``line_hash`` of each boilerplate line."""
    n_docs = count_distinct("text_hash")
    host_counts_df = metrics_df.groupBy("host").agg(n_docs.alias("host_docs"))
    host_counts_df = materialize(
        host_counts_df.filter(col("host_docs") > thresholds.max_line_docs)
    )
    has_few_words = col("words") <= thresholds.short_line_words
    is_short = (has_few_words & (col("bytes") <= thresholds.short_line_bytes)).alias(
        "is_short"
    )
    line_counts_df = lines_df.groupBy("host", "line_hash", is_short).agg(
        n_docs.alias("line_docs")
    )
    frequent_df = lookup(
        line_counts_df.filter(col("line_docs") > thresholds.max_line_docs),
        host_counts_df,
        ["host"],
    )
    exceeds_max_share = col("line_docs") > thresholds.max_line_share * col("host_docs")
    boilerplate_df = frequent_df.filter(~col("is_short") | exceeds_max_share)
    return materialize(boilerplate_df.select("host", "line_hash"))


def _compute_metrics(text: bytes) -> tuple:
    """Compute the ``METRIC_COLUMNS`` values and per-line statistics for a text.

    Each non-blank line gets its line number and its normalised hash, word count and byte length.
    """
    words = text.split()
    non_blank_lines = [line for line in text.split(b"\n") if line.strip()]
    normalised = _NUMBER.sub(b"0", text.lower().translate(_DIGITS_AS_ZERO))
    line_stats = [
        (
            line_no,
            xxhash.xxh3_64_intdigest(line_key) - (1 << 63),
            line_key.count(b" ") + 1,
            len(line_key),
        )
        for line_no, line in enumerate(normalised.split(b"\n"))
        if (line_key := b" ".join(line.split()))
    ]
    return (
        len(words),
        len(text.translate(None, _WHITE_SPACE_AND_CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(non_blank_lines) - len(set(non_blank_lines)),
        _count_repeated_words(words),
        line_stats,
    )


def _count_repeated_words(words: list[bytes]) -> int:
    hashes = _window_hashes(words)
    sorted_hashes = np.sort(hashes)
    duplicates = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not duplicates.size:
        return 0
    return np.count_nonzero(
        np.convolve(np.isin(hashes, duplicates), np.ones(REPEAT_WINDOW_WORDS))
    )
