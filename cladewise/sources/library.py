"""Storage for a reference library: its index, taxonomy, minimizer scheme and read distributions."""

from dataclasses import asdict
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cladewise.errors import require
from cladewise.functions.sequences import MinimizerScheme
from cladewise.operators import index
from cladewise.operators.index import Library
from cladewise.operators.membership import BloomFilter
from cladewise.operators.skew import get_broadcast_limit
from cladewise.operators.taxonomy import build_ancestor_subtree
from cladewise.session import run_concurrently, task_count
from cladewise.sources.classifier_files import write_distribution
from cladewise.storage import (
    Location,
    Version,
    VersionedFolder,
    read_bucket_count,
    scale_bucket_count,
    materialize,
    read_bucketed,
    read_table,
    estimate_size_bytes,
    write_bucketed,
    write_table,
)

SHAPE_FILE = "_SHAPE"
# Maximum bucket size and approximate entry size, used to choose the bucket count of an index.
BUCKET_BYTES = 32 << 20
ENTRY_BYTES = 8


class LibraryFolder:
    """Reads and publishes the tables of one library.

    Each change publishes a new version, so readers and interrupted jobs always see a complete index.
    Every index has a unique ID, and a distribution is only valid for the index it was built from.
    Input contigs must carry their genome's ``taxid``. ``facts`` is metadata for the success marker.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.indexes = VersionedFolder(spark, f"{path}/index")

    def distributions(self, read_len: int) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.path}/distribution/{read_len}")

    def open(self) -> Library:
        version = self.indexes.current()
        require(
            version is not None,
            f"no library in {self.path}; make one with build-library",
        )
        return Library(
            index=read_bucketed(self.spark, version / "table"),
            taxonomy=read_table(self.spark, version / "taxonomy"),
            scheme=MinimizerScheme(**self.indexes.facts()["scheme"]),
            stored_prefilter=self._read_prefilter(version),
        )

    def tree_with(self, other: "LibraryFolder") -> DataFrame:
        """Return the union of both libraries' taxonomies, deduplicated by taxid."""
        taxonomy = self.indexes.table("taxonomy")
        if other.path == self.path:
            return taxonomy
        return taxonomy.unionByName(
            other.indexes.table("taxonomy").join(taxonomy, "taxid", "left_anti")
        )

    def index_id(self) -> str | None:
        return self.indexes.facts().get("id")

    def is_masked(self) -> bool:
        """Return whether the index was built from contigs with simple repeats masked."""
        return self.indexes.facts().get("masked", False)

    def has_distribution(self, read_len: int) -> bool:
        source_index_id = self.distributions(read_len).facts().get("index_id")
        return source_index_id is not None and source_index_id == self.index_id()

    def distribution(self, read_len: int) -> DataFrame:
        require(
            self.has_distribution(read_len),
            f"the library in {self.path} has no distribution for read length {read_len}; "
            f"add it by running build-library again with --read-length {read_len}",
        )
        return self.distributions(read_len).table()

    def publish_index(
        self, contigs: DataFrame, tree: DataFrame, scheme: MinimizerScheme, **facts: Any
    ) -> Library:
        """Build and publish an index of the contigs whose taxid is in the taxonomy tree."""
        with self.indexes.publish(
            id=uuid4().hex, scheme=asdict(scheme), **facts
        ) as version:
            taxonomy, n_bases = run_concurrently(
                self.spark,
                lambda: write_table(
                    build_ancestor_subtree(tree, contigs), version / "taxonomy"
                ),
                lambda: contigs.agg(F.sum("length")).first()[0] or 0,
            )
            min_buckets = n_bases * scheme.density * ENTRY_BYTES / BUCKET_BYTES
            bucket_spec = (
                "minimizer",
                scale_bucket_count(self.spark, task_count(self.spark), min_buckets),
            )
            entries = index.build_index(contigs, taxonomy, scheme)
            entries = write_bucketed(entries, version / "table", *bucket_spec)
            library = Library(entries, taxonomy, scheme)
            self._write_prefilter(library, version)
        return library

    def extend_index(
        self, contigs: DataFrame, tree: DataFrame, **facts: Any
    ) -> DataFrame:
        """Incrementally merge new contigs into the index and return the changed entries.

        Previously indexed contigs are not needed, and existing entries are not shuffled. An
        oversized bucket is split within its task.
        """
        existing = self.open()
        n_buckets = read_bucket_count(self.spark, self.indexes.current() / "table")
        taxa = contigs.select("taxid").union(existing.taxonomy.select("taxid"))
        with self.indexes.publish(
            id=uuid4().hex, scheme=asdict(existing.scheme), **facts
        ) as version:
            taxonomy = write_table(
                build_ancestor_subtree(tree, taxa), version / "taxonomy"
            )
            new_entries = materialize(
                index.build_index(contigs, taxonomy, existing.scheme)
            )
            changes = index.index_changes(existing.index, new_entries, taxonomy)
            changes = write_table(changes, version / "changes")
            min_buckets = (
                estimate_size_bytes(existing.index) + estimate_size_bytes(changes)
            ) / BUCKET_BYTES
            bucket_spec = (
                "minimizer",
                scale_bucket_count(self.spark, n_buckets, min_buckets),
            )
            entries = index.apply_changes(existing.index, changes)
            entries = write_bucketed(
                entries, version / "table", *bucket_spec, aligned=True
            )
            self._write_prefilter(Library(entries, taxonomy, existing.scheme), version)
        return changes

    def publish_distribution(
        self, contigs: DataFrame, read_len: int, **facts: Any
    ) -> DataFrame:
        """Compute and publish how reads of ``read_len`` from the library's contigs map to taxa."""
        distribution = index.read_distribution(contigs, self.open(), read_len)
        with self.distributions(read_len).publish(
            index_id=self.index_id(), **facts
        ) as version:
            stored = write_table(distribution, version / "table")
            write_distribution(stored, version / "files")
        return stored

    def _prefilter_path(self, version: Version) -> str:
        """Return the filter path for this session's broadcast limit.

        Filters are sized for a specific limit, so a session with a different one builds its own.
        """
        return version / f"prefilter/{get_broadcast_limit(self.spark)}"

    def _write_prefilter(self, library: Library, version: Version) -> None:
        if bloom := library.prefilter:
            path = self._prefilter_path(version)
            write_table(bloom.table, path)
            shape = {
                "n_rows": bloom.n_rows,
                "n_probes": bloom.n_probes,
                "n_shards": bloom.n_shards,
            }
            Location(self.spark, f"{path}/{SHAPE_FILE}").write_json(shape)

    def _read_prefilter(self, version: Version) -> BloomFilter | None:
        path = self._prefilter_path(version)
        shape_file = Location(self.spark, f"{path}/{SHAPE_FILE}")
        if not shape_file.exists():
            return None
        return BloomFilter(read_table(self.spark, path), **shape_file.read_json())
