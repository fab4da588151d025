"""Streaming jobs, each of which stores its checkpoint and tables in one folder.

No job uses a watermark: records can be days late or have no timestamp and must still be counted,
so results do not depend on arrival order or batch boundaries.
"""

from abc import ABC, abstractmethod
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    lit,
    pmod,
    sha2,
    struct,
    to_json,
    unhex,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from cladewise.functions.text import or_empty
from cladewise.functions.times import utc_date
from cladewise.operators import lengths, matrices, notes, reads, reports
from cladewise.operators.classify import CALL_COLUMNS, CallRules, classify
from cladewise.operators.index import Library
from cladewise.operators.lengths import KmerSizes
from cladewise.operators.profiles import MATRIX_KEYS, PROFILE_KEYS
from cladewise.operators.skew import lookup, top_n_per_group
from cladewise.session import run_concurrently, task_count
from cladewise.storage import materialize, scratch_scope
from cladewise.streaming.tables import AppendTable, UpsertTable
from cladewise.vocabulary import MIN_ABUNDANCE

# Number of partitions for stored log events, assigned by a hash of the sample ID.
LOG_BUCKETS = 32
# Target reads per partition when deduplicating and writing a sample's reads for one day.
READS_PER_PART = 200_000


class StreamingJob(ABC):
    """Base class defining a stream's transformation, micro-batch sink and stored result."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def keyed_table(
        self, name: str, *keys: str, shelved_by: str = "sample_id"
    ) -> UpsertTable:
        return UpsertTable(self.spark, f"{self.folder}/{name}", keys, shelved_by)

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job. By default it stops after processing all available data."""
        return (
            self.transform(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._store_and_tidy)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def _store_and_tidy(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.store(batch, batch_id)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that Spark runs incrementally on the stream."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result of all batches processed so far."""


class ReadLanding(StreamingJob):
    """Ingests FASTQ records as reads, dropping redelivered duplicates.

    Each batch is deduplicated by digest against the stored reads for the same samples and days.
    Spark's streaming deduplication would keep one state entry per read indefinitely.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.reads = AppendTable(spark, f"{folder}/reads", "sample_id", "sequenced_on")
        self.quarantine = AppendTable(spark, f"{folder}/quarantine")

    def transform(self, stream: DataFrame) -> DataFrame:
        payload = struct(
            "file_path", "header_line", "seq", "qual", unix_micros("sequenced_at")
        )
        digest = unhex(sha2(to_json(payload), 256))
        day = coalesce(utc_date("sequenced_at").cast("string"), lit("unknown"))
        return reads.validate_records(stream).withColumns(
            {"digest": digest, "sequenced_on": day}
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        valid_df = reads.valid_reads(batch)
        run_concurrently(
            self.spark,
            lambda: self.reads.append(self._unseen(valid_df), batch_id, aligned=True),
            lambda: self.quarantine.append(reads.malformed_records(batch), batch_id),
        )

    def _unseen(self, incoming_df: DataFrame) -> DataFrame:
        """Return one read per new digest. The same shuffle also partitions them for writing."""
        partition_cols = list(self.reads.divided_by)
        combined_df = incoming_df.withColumn("is_new", lit(True))
        sizes = materialize(incoming_df.groupBy(*partition_cols).count())
        if self.reads.folder.is_finished():
            existing_df = self.reads.read(sizes).select(
                *partition_cols, "digest", lit(False).alias("is_new")
            )
            combined_df = combined_df.unionByName(existing_df, allowMissingColumns=True)
            sizes = sizes.union(existing_df.groupBy(*partition_cols).count())
        part_counts = sizes.groupBy(*partition_cols).agg(
            ceil(F.sum("count") / READS_PER_PART).alias("n_parts")
        )
        salted_df = (
            lookup(combined_df, materialize(part_counts), partition_cols)
            .withColumn("part", pmod(xxhash64("digest"), col("n_parts")))
            .repartition(task_count(self.spark), *partition_cols, "part")
        )
        deduplicated_df = top_n_per_group(
            salted_df, ["digest", *partition_cols, "part"], ["is_new"], 1
        )
        return deduplicated_df.filter("is_new").select(*incoming_df.columns)

    def result(self) -> DataFrame:
        """Return the number of ingested reads and bases per sample and UTC day."""
        per_day = self.reads.read().groupBy("sample_id", "sequenced_on")
        return per_day.agg(
            count("*").alias("n_reads"), F.sum("length").alias("n_bases")
        )


class LiveProfile(StreamingJob):
    """Maintains each sample's k-mer curve, using only the read length histogram as state."""

    def __init__(
        self, spark: SparkSession, folder: str, sizes: KmerSizes = KmerSizes()
    ):
        super().__init__(spark, folder)
        self.sizes = sizes
        self.histograms = self.keyed_table("histograms", "sample_id", "length")
        self.curves = self.keyed_table("curves", "sample_id", "k")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        valid_df = reads.valid_reads(reads.validate_records(batch))
        counts = materialize(lengths.length_histogram(valid_df))
        self.histograms.accumulate(counts, batch_id, read_count=F.sum)
        updated_histograms = self.histograms.read(touched_by=counts).join(
            counts, "sample_id", "left_semi"
        )
        self.curves.upsert(lengths.kmer_curve(updated_histograms, self.sizes), batch_id)

    def result(self) -> DataFrame:
        return self.curves.read()


class LiveClassification(StreamingJob):
    """Classifies incoming reads against a fixed library and maintains the clade counts."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        library: Library,
        rules: CallRules = CallRules(),
    ):
        super().__init__(spark, folder)
        # Build the prefilter up front so that it outlives the per-batch scratch tables.
        self.library = replace(library, stored_prefilter=library.prefilter)
        self.rules = rules
        self.calls = AppendTable(spark, f"{folder}/calls")
        self.clades = self.keyed_table("clades", "sample_id", "taxid")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        calls = classify(
            reads.valid_reads(reads.validate_records(batch)), self.library, self.rules
        )
        calls = self.calls.append(calls.select(*CALL_COLUMNS, "sequenced_at"), batch_id)
        direct_counts = calls.groupBy("sample_id", "taxid").agg(
            count("*").alias("direct_reads"), F.min("sequenced_at").alias("first_seen")
        )
        clade_counts = (
            reports.explode_ancestors(direct_counts, self.library.taxonomy)
            .groupBy("sample_id", "ancestor")
            .agg(
                *reports.clade_read_aggregates(),
                F.min("first_seen").alias("first_seen"),
            )
            .withColumnRenamed("ancestor", "taxid")
        )
        self.clades.accumulate(
            clade_counts,
            batch_id,
            direct_reads=F.sum,
            clade_reads=F.sum,
            first_seen=F.min,
        )

    def result(self) -> DataFrame:
        return self.clades.read()


class LiveAbundance(StreamingJob):
    """Standardizes incoming abundance estimates and upserts each run's matrix cells."""

    def __init__(
        self, spark: SparkSession, folder: str, minimum: float = MIN_ABUNDANCE
    ):
        super().__init__(spark, folder)
        self.minimum = minimum
        self.cells = self.keyed_table(
            "cells", *MATRIX_KEYS, *matrices.TAXON_KEYS, "sample_id"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        standardized_df = matrices.standardize(stream, PROFILE_KEYS, self.minimum)
        string_keys = {name: or_empty(name) for name in matrices.TAXON_KEYS}
        return matrices.sum_by_taxon(
            standardized_df.withColumns(string_keys), MATRIX_KEYS
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.cells.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self.cells.read()


class HourlyOutcomes(StreamingJob):
    """Counts status log outcomes per hour and stage. Duplicate events are counted once."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.hours = self.keyed_table(
            "hours", "hour_start", "stage", shelved_by="hour_start"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return notes.hourly_outcomes(stream)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.hours.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self.hours.read()


class StageDurations(StreamingJob):
    """Maintains the outcome and duration of each START event.

    New events are paired with their sample's latest stored event. A late event can fall between
    any two others, so the full history is also stored, but read only for samples with late events.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.notes = AppendTable(spark, f"{folder}/notes", "shelf")
        self.starts = self.keyed_table("starts", "note_id")
        self.newest = self.keyed_table("newest", "sample_id")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        bucket = (
            pmod(xxhash64("sample_id"), lit(LOG_BUCKETS)).cast("string").alias("shelf")
        )
        new_events = self.notes.append(
            batch.select(*notes.PAIRING_COLUMNS, bucket), batch_id
        )
        earliest_new_id = F.min("note_id").alias("earliest")
        samples = materialize(
            new_events.groupBy("sample_id", "shelf").agg(earliest_new_id)
        )
        affected_events = new_events.drop("shelf")
        if self.newest.folder.is_finished():
            previous_latest = self.newest.read(touched_by=samples).join(
                samples, "sample_id"
            )
            late_samples = materialize(
                previous_latest.filter("earliest <= note_id").select(*samples.columns)
            )
            for stored_events in (previous_latest, self._notes_around(late_samples)):
                affected_events = affected_events.union(
                    stored_events.select(*affected_events.columns)
                )
        affected_events = materialize(notes.deduplicate_events(affected_events))
        self.starts.upsert(notes.stage_durations(affected_events), batch_id)
        latest_events = top_n_per_group(
            affected_events, ["sample_id"], [desc("note_id")], 1
        )
        self.newest.upsert(latest_events.drop("place"), batch_id)

    def _notes_around(self, late_samples: DataFrame) -> DataFrame:
        """Return each sample's stored events, starting just before its ``earliest`` new event."""
        stored_events = self.notes.read(touched_by=late_samples)
        preceding_id = F.max(when(col("note_id") < col("earliest"), col("note_id")))
        lower_bounds = materialize(
            lookup(stored_events, late_samples.drop("shelf"), ["sample_id"])
            .groupBy("sample_id")
            .agg(coalesce(preceding_id, F.min("earliest")).alias("since"))
        )
        return lookup(stored_events, lower_bounds, ["sample_id"]).filter(
            "note_id >= since"
        )

    def result(self) -> DataFrame:
        return self.starts.read()
