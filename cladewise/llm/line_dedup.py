"""Incremental line-level deduplication: remove lines that appear in many documents.

Text is split on line feeds; null or empty text counts as one empty line. Lines are compared after
normalization, which trims whitespace and lowercases A-Z. A line counts once per document, and
duplicate rows within a batch count as one document. Documents are never dropped: if every line is
removed the text becomes empty, and null text stays null.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_xor,
    col,
    collect_set,
    count,
    count_distinct,
    greatest,
    length,
    lit,
    lower,
    md5,
    octet_length,
    pmod,
    posexplode,
    split,
    translate,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from cladewise.errors import require
from cladewise.functions.text import strip
from cladewise.llm.documents import ROW_KEY, wrap_rows, row_key_columns, remove_lines
from cladewise.llm.text import WHITE_SPACE
from cladewise.operators.skew import selective_left_join, lookup
from cladewise.session import task_count
from cladewise.storage import (
    VersionedFolder,
    read_bucket_count,
    scale_bucket_count,
    materialize,
    materialize_with_metrics,
    read_bucketed,
    read_table,
    estimate_size_bytes,
    write_bucketed,
)

# Target maximum bucket size, used to choose the bucket count for a run.
BUCKET_BYTES = 64 << 20


class LineCountStore:
    """Document counts per line hash, stored as LSM-style levels of sorted runs.

    Each batch adds a run at level 0, and ``fan_in`` runs at one level are compacted into a single
    run at the next. Runs store cumulative counts, so a line's maximum count is its current total.
    Lines that have reached ``min_docs`` are left out of later batches' runs. Each run is
    hash-bucketed according to its size. Incoming batches are shuffled to match those buckets and
    sort-merge joined, so the stored history is not shuffled.

    Each change publishes a new folder version whose commit marker lists the active runs. An
    interrupted job leaves the previous state intact, and adding a batch is idempotent.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_docs: int = 10, fan_in: int = 4
    ):
        require(min_docs >= 2 and fan_in >= 2, "min_docs and fan_in must be at least 2")
        self._folder = VersionedFolder(spark, folder)
        self._spark, self._fan_in = spark, fan_in
        self._is_repeated = col("n_docs") >= min_docs
        self._state = self._folder.facts() or {
            "min_docs": min_docs,
            "levels": [],
            "batches": [],
        }
        require(
            self._state["min_docs"] == min_docs,
            f"{folder} was made for another min_docs",
        )

    @property
    def levels(self) -> list[list[int]]:
        """The folder version numbers of the active runs, grouped by level."""
        return self._state["levels"]

    @property
    def batches(self) -> list[str]:
        """The IDs of the batches that have been counted."""
        return self._state["batches"]

    def repeated(self) -> DataFrame:
        """Return each ``line_hash`` seen in at least ``min_docs`` documents."""
        return self._rows_of(self.levels).filter(self._is_repeated).select("line_hash")

    def repeated_among(self, lines_df: DataFrame) -> DataFrame:
        """Return the hashes from :meth:`repeated` that also appear in ``lines_df``."""
        totals_df = self._with_totals(
            lines_df.select("line_hash").distinct(), self._runs()
        )
        return totals_df.filter(self._is_repeated).select("line_hash")

    def add(self, lines_df: DataFrame, batch_id: str) -> None:
        """Count a batch's materialized lines, skipping those already known to be repeated."""
        if batch_id in self.batches:
            return
        runs = self._runs()
        counts_df = lines_df.groupBy("line_hash").agg(
            count_distinct(*ROW_KEY).alias("n_new")
        )
        for run_df in runs:
            counts_df = counts_df.join(
                run_df.filter(self._is_repeated).hint("merge"), "line_hash", "anti"
            )
        totals_df = self._with_totals(counts_df, runs).selectExpr(
            "line_hash", "n_docs + n_new AS n_docs"
        )
        self._publish(totals_df, self._buckets_for(lines_df), 0, batch_id)
        while full_levels := [
            i for i, level in enumerate(self.levels) if len(level) >= self._fan_in
        ]:
            level_df = self._rows_of([self.levels[full_levels[0]]])
            self._publish(level_df, self._buckets_for(level_df), full_levels[0] + 1)

    def _paths(self, levels: list[list[int]]) -> list[str]:
        return [
            self._folder.version(version) / "run"
            for level in levels
            for version in level
        ]

    def _runs(self) -> list[DataFrame]:
        """Read the runs by ascending bucket count, as joins shuffle the side with fewer buckets."""
        paths = sorted(
            self._paths(self.levels),
            key=lambda path: read_bucket_count(self._spark, path),
        )
        return [read_bucketed(self._spark, path) for path in paths]

    def _rows_of(self, levels: list[list[int]]) -> DataFrame:
        paths = self._paths(levels)
        require(bool(paths), f"{self._folder.path} holds no batch")
        return read_table(self._spark, paths[0], only=paths)

    def _buckets_for(self, df: DataFrame) -> int:
        min_buckets = estimate_size_bytes(df) / BUCKET_BYTES
        return scale_bucket_count(self._spark, task_count(self._spark), min_buckets)

    @staticmethod
    def _with_totals(hashes: DataFrame, runs: list[DataFrame]) -> DataFrame:
        """Add an ``n_docs`` column with the stored count for each ``line_hash``, or 0 if unseen."""
        total_cols = [f"total_{i}" for i in range(len(runs))]
        for run_df, total_col in zip(runs, total_cols):
            hashes = hashes.join(
                run_df.toDF("line_hash", total_col).hint("merge"), "line_hash", "left"
            )
        n_docs = greatest(lit(0), *total_cols) if runs else lit(0)
        return hashes.withColumn("n_docs", n_docs).drop(*total_cols)

    def _publish(
        self, totals_df: DataFrame, n_buckets: int, level: int, *batch_ids: str
    ) -> None:
        """Write and commit a run. Above level 0, it replaces all runs in the level below."""
        totals_df = totals_df.repartition(n_buckets, "line_hash")
        if level:
            totals_df = totals_df.groupBy("line_hash").agg(
                F.max("n_docs").alias("n_docs")
            )
        levels = [list(runs) for runs in self.levels] + [[]] * (
            level == len(self.levels)
        )
        version = self._folder.next_number()
        levels[level].append(version)
        if level:
            levels[level - 1].clear()
        state = self._state | {"levels": levels, "batches": [*self.batches, *batch_ids]}
        with self._folder.publish(version, **state) as version_dir:
            write_bucketed(
                totals_df, version_dir / "run", "line_hash", n_buckets, aligned=True
            )
        self._state = state


def dedup_batch(
    docs: DataFrame,
    store: LineCountStore,
    batch_id: str,
    min_chars: int = 1,
    count_as: str | None = None,
) -> DataFrame:
    """Add a batch to the store and return it without the lines that are repeated so far.

    Lines shorter than ``min_chars`` characters after normalization are always kept. If ``count_as``
    is set, a column with that name holds the number of lines removed from each document.
    """
    lines_df = materialize(_hash_lines(docs, min_chars))
    store.add(lines_df, batch_id)
    return _remove_repeated_lines(
        docs, lines_df, store.repeated_among(lines_df), count_as
    )


def dedup_corpus(
    docs: DataFrame,
    store: LineCountStore,
    n_batches: int = 4,
    min_chars: int = 1,
    count_as: str | None = None,
) -> DataFrame:
    """Like :func:`dedup_batch`, but for a whole corpus, counted in ``n_batches`` batches.

    Lines are removed only after all batches are counted, so a repeated line is removed from every
    document. Batch IDs are derived from a fingerprint of the corpus: rerunning the same corpus
    after an interruption skips completed batches, while a different one adds to the stored counts.
    """
    require(n_batches >= 1, "n_batches must be at least 1")
    digest = xxhash64(*ROW_KEY, "line_no")
    lines_df, metrics = materialize_with_metrics(
        _hash_lines(docs, min_chars),
        n=count("*"),
        parity=bit_xor(digest),
        top=F.max(digest),
    )
    corpus_prefix = "corpus {n} {parity} {top}:".format(**metrics)
    batch_ids = [f"{corpus_prefix} {i + 1} of {n_batches}" for i in range(n_batches)]
    completed_ids = {
        batch_id for batch_id in store.batches if batch_id.startswith(corpus_prefix)
    }
    require(
        completed_ids <= set(batch_ids),
        "this corpus has been counted with another n_batches",
    )
    batch_index = pmod(xxhash64(*ROW_KEY), lit(n_batches))
    for i, batch_id in enumerate(batch_ids):
        store.add(lines_df.filter(batch_index == i), batch_id)
    return _remove_repeated_lines(docs, lines_df, store.repeated(), count_as)


def _normalise_line(line: Column) -> Column:
    trimmed = strip(line, WHITE_SPACE)
    is_ascii = octet_length(line) == length(line)
    ascii_lowered = translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(trimmed)).otherwise(ascii_lowered)


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the row key, ``line_no`` and 128-bit ``line_hash`` of lines eligible for removal."""
    keyed_df = docs.select("text", *row_key_columns())
    lines_df = keyed_df.select(
        *ROW_KEY, posexplode(split("text", "\n")).alias("line_no", "line")
    )
    return lines_df.filter(length(strip("line", WHITE_SPACE)) >= min_chars).select(
        *ROW_KEY, "line_no", unhex(md5(_normalise_line(col("line")))).alias("line_hash")
    )


def _remove_repeated_lines(
    docs: DataFrame, lines_df: DataFrame, repeated_df: DataFrame, count_as: str | None
) -> DataFrame:
    dropped_df = materialize(
        lookup(lines_df, materialize(repeated_df), ["line_hash"])
        .groupBy(*ROW_KEY)
        .agg(collect_set("line_no").alias("dropped"))
    )
    extra_cols = (
        {count_as: zeroifnull(array_size("dropped")).cast("long")} if count_as else {}
    )
    return remove_lines(
        selective_left_join(
            wrap_rows(docs, *row_key_columns()), dropped_df, ROW_KEY, "left"
        ),
        **extra_cols,
    )
