"""Progress tracking that lets a restarted job skip samples or genomes it has already processed."""

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_set,
    create_map,
    explode,
    lit,
    when,
    xxhash64,
)

from cladewise.sources.filenames import render_file_path
from cladewise.storage import (
    Folder,
    OutputFolder,
    VersionedFolder,
    partition_folder_name,
    read_table,
    write_table,
)


class ProgressTracker:
    """Track which attempt of a job produced each stage's output for each unit of work.

    ``units`` has one row per unit, with its ``key`` and a ``fingerprint`` of its input.
    ``stage_params`` maps each stage to a string of the parameters that affect it. A stage is named
    after its folder, or after an entry in that folder, such as ``calls/files``.

    Each attempt, numbered by ``start``, first writes a ledger with one row per unit and stage.
    Its ``done_in`` column is an earlier attempt if the stage still holds that attempt's output for
    the same input and parameters, and the current attempt otherwise. Each stage's pending units
    are then published as one batch. Afterwards the stage contains exactly the units in this ledger,
    as recorded in its completion marker.
    """

    def __init__(
        self,
        folder: str,
        units: DataFrame,
        key: str,
        stage_params: Mapping[str, str],
        resume: bool = True,
        start: int | None = None,
    ):
        self.spark = units.sparkSession
        self.folder = folder
        self.key = key
        self._ledgers = VersionedFolder(self.spark, f"{folder}/ledger")
        self._facts = {stage: self.stage(stage).facts() for stage in stage_params}
        params_map = create_map(
            *(lit(value) for item in stage_params.items() for value in item)
        )
        work_items = units.select(
            key, "fingerprint", explode(params_map).alias("stage", "parameters")
        )
        join_keys = work_items.columns
        is_first_stage = col("stage") == next(iter(stage_params))
        prior_ledgers = [
            self._held(stage) for stage in stage_params if resume and self._facts[stage]
        ]
        if prior_ledgers:
            work_items = work_items.join(
                reduce(DataFrame.unionByName, prior_ledgers), join_keys, "left"
            )

        with self._ledgers.publish(start) as version:
            self.start = version.number
            done_in = (
                coalesce("done_in", lit(self.start))
                if prior_ledgers
                else lit(self.start)
            )
            observation = Observation()
            is_pending = col("done_in") == self.start
            ledger = work_items.withColumn("done_in", done_in).observe(
                observation,
                collect_set(when(is_pending, col("stage"))).alias("pending"),
                collect_set(when(~is_pending, col("stage"))).alias("kept"),
                bit_xor(when(is_first_stage, xxhash64(key, "fingerprint"))).alias(
                    "units"
                ),
                bit_xor(xxhash64(*join_keys)).alias("signature"),
            )
            self.ledger = write_table(ledger, version / "table")
        self._found = observation.get
        self.signature = self._found["signature"]

    def stage(self, name: str) -> OutputFolder:
        folder, _, entry = name.partition("/")
        return OutputFolder(self.spark, f"{self.folder}/{folder}", entry)

    def units_of(self, start: int) -> DataFrame:
        """Return the unit keys and fingerprints recorded by attempt ``start``."""
        return self._ledger_of(start).select(self.key, "fingerprint").distinct()

    def has_work(self, stage: str) -> bool:
        """Return whether the stage has pending or removed units, or has never been published."""
        is_current = (
            self._facts[stage] and self._facts[stage]["units"] == self._found["units"]
        )
        return stage in self._found["pending"] or not is_current

    def pending(self, stage: str, df: DataFrame) -> DataFrame:
        """Filter rows of the current units to those this attempt must process for the stage."""
        if stage not in self._found["kept"]:
            return df
        pending_units = self.ledger.filter(
            (col("stage") == stage) & (col("done_in") == self.start)
        )
        return df.join(pending_units, self.key, "left_semi").select(*df.columns)

    def publish(
        self,
        stage: str,
        tables: Sequence[str] = (),
        files: str | None = None,
        **facts: Any,
    ) -> AbstractContextManager[Folder]:
        """Open a staging folder for pending units, to be merged with the reused units' output.

        ``tables`` names the tables partitioned by the key, and ``files`` is the file name template
        for the ``files`` folder.
        """
        stale_paths = []
        if stage in self._found["kept"]:
            entry_col = render_file_path((files or "").partition("/")[0])
            for unit, entry_name in (
                self._outdated(stage).select(self.key, entry_col).toLocalIterator()
            ):
                partition_dir = partition_folder_name(self.spark, self.key, unit)
                stale_paths += [f"{table}/{partition_dir}" for table in tables]
                stale_paths += [f"files/{entry_name}"] if files else []
        return self._publish(stage, stage in self._found["kept"], stale_paths, facts)

    def store(self, stage: str, df: DataFrame, partitioned: bool = False) -> None:
        """Publish the pending units' rows to the stage's table, ``<folder>/<name>``.

        Set ``partitioned`` for tables that grow with the number of reads. An unpartitioned table is
        rewritten in full whenever a unit's rows have to be removed.
        """
        table_name = stage.partition("/")[2]
        has_reused_units = stage in self._found["kept"]
        if partitioned:
            with self.publish(stage, [table_name]) as staging:
                write_table(df, staging / table_name, self.key)
            return
        append_only = has_reused_units and self._outdated(stage).isEmpty()
        if has_reused_units and not append_only:
            df = df.unionByName(
                self.read(stage).join(self._kept(stage), self.key, "left_semi")
            )
        with self._publish(stage, append_only, [], {}) as staging:
            write_table(df, staging / table_name)

    def read(self, stage: str) -> DataFrame:
        """Read the stage's table, covering all current units."""
        return read_table(self.spark, f"{self.folder}/{stage}")

    def _publish(
        self,
        stage: str,
        append: bool,
        stale_paths: Sequence[str],
        facts: Mapping[str, Any],
    ) -> AbstractContextManager[Folder]:
        attempt_metadata = {"start": self.start, "units": self._found["units"]}
        return self.stage(stage).publish(
            2 if append else 1, stale_paths, **attempt_metadata, **facts
        )

    def _ledger_of(self, start: int) -> DataFrame:
        return read_table(self.spark, self._ledgers.version(start) / "table")

    def _held(self, stage: str) -> DataFrame:
        """Return the ledger rows for the stage's existing output when this attempt began."""
        return self._ledger_of(self._facts[stage]["start"]).filter(
            col("stage") == stage
        )

    def _kept(self, stage: str) -> DataFrame:
        return self.ledger.filter(
            (col("stage") == stage) & (col("done_in") != self.start)
        )

    def _outdated(self, stage: str) -> DataFrame:
        return self._held(stage).join(self._kept(stage), self.key, "left_anti")
