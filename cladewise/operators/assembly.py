"""Assemble reads into unitigs, the non-branching paths of their de Bruijn graph.

The graph has a node for each k-mer on each strand, so every path appears with its reverse
complement and no step has to reorient one. Unitigs are built by merging fragments, initially single
k-mers. Each round merges adjacent fragments within a task: first those that share a minimizer, then
those that both select the edge between them by random priority. This contracts at least a third of
a long path's edges per round.
"""

import itertools
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    least,
    left,
    length,
    lit,
    when,
    xxhash64,
)

from cladewise.errors import require
from cladewise.functions.kernels import (
    MAX_PACKED_BASES,
    UPPER_CASE_CODES,
    pack_both_strands,
)
from cladewise.functions.sequences import (
    canonical,
    kmer_codes,
    reverse_complement_code,
    decode_kmer,
)
from cladewise.operators.components import find_component_roots
from cladewise.session import task_count
from cladewise.storage import materialize_with_metrics

FRAGMENTS_AT_ONCE = 1 << 20
# Merging needs several times the fragments' size in memory, and fragments grow with each round.
MAX_CHUNK_BYTES = 4 << 20
MINIMIZER_LENGTH = 11
NO_LINK = -1

# ``letters`` holds the last base of each k-mer from ``first`` to ``last``. ``before`` is the
# predecessor of ``first``, ``after`` is the successor of ``last``, and ``support`` is summed over
# the fragment's k-mers.
_FRAGMENT_SCHEMA = "first bigint, last bigint, before bigint, after bigint, support bigint, letters string"


def assemble(reads: DataFrame, k: int = 30, min_support: int = 2) -> DataFrame:
    """Return the ``seq``, ``length`` and ``mean_support`` of each unitig, on its canonical strand.

    A k-mer's support is the number of distinct molecules that contain it on either strand. K-mers
    below ``min_support`` are dropped as sequencing errors. Two k-mers are linked if the graph does
    not branch between them in either direction. A cycle starts at its smallest k-mer.
    """
    require(2 <= k <= MAX_PACKED_BASES, f"k must be from 2 to {MAX_PACKED_BASES}")
    require(min_support >= 1, "the least support must be positive")
    fragments = _build_kmer_fragments(solid_kmers(reads, k, min_support), k)
    unitigs = []
    is_open = (col("before") != NO_LINK) | (col("after") != NO_LINK)
    for round_no in itertools.count():
        partition_key = (
            _preferred_link(round_no) if round_no else _minimizer("first", k)
        )
        merged, metrics = materialize_with_metrics(
            fragments.withColumn("meeting_point", partition_key)
            .hint("rebalance", "meeting_point")
            .sortWithinPartitions("meeting_point")
            .mapInArrow(
                lambda batches: _merge_partition_fragments(batches, k), _FRAGMENT_SCHEMA
            ),
            n_open=count_if(is_open),
        )
        unitigs.append(merged.filter(~is_open))
        fragments = merged.filter(is_open)
        if not metrics["n_open"]:
            break
    n_kmers = length("letters").cast("long")
    return (
        reduce(DataFrame.union, unitigs)
        .filter(col("first") <= reverse_complement_code("last", k))
        .select(
            concat(left(decode_kmer("first", k), lit(k - 1)), "letters").alias("seq"),
            (n_kmers + k - 1).alias("length"),
            (col("support") / n_kmers).alias("mean_support"),
        )
    )


def solid_kmers(reads: DataFrame, k: int, min_support: int) -> DataFrame:
    """Return the canonical ``code`` and ``support`` of each k-mer that meets ``min_support``."""
    molecules = (
        reads.filter(col("length") >= k)
        .select(canonical("seq").alias("seq"))
        .distinct()
    )
    return (
        molecules.repartition(task_count(reads.sparkSession), "seq")
        .select(explode(array_distinct(kmer_codes("seq", k))).alias("code"))
        .groupBy("code")
        .agg(count("*").alias("support"))
        .filter(col("support") >= min_support)
    )


def _build_kmer_fragments(kmers: DataFrame, k: int) -> DataFrame:
    """Create one fragment per k-mer and strand. At most eight k-mers share an overlap."""
    strands = explode(array_distinct(array("code", reverse_complement_code("code", k))))
    overlaps = kmers.select(strands.alias("first"), "support").selectExpr(
        "*",
        f"stack(2, true, first & {4 ** (k - 1) - 1}, false, first >> 2) AS (arrives, overlap)",
    )
    window = Window.partitionBy("overlap")
    is_link = (count("*").over(window) == 2) & (count_if("arrives").over(window) == 1)
    neighbour = when(is_link, bit_xor("first").over(window).bitwiseXOR(col("first")))
    return (
        overlaps.withColumn("other", neighbour)
        .groupBy("first", "support")
        .agg(
            F.max(when(~col("arrives"), col("other"))).alias("before"),
            F.max(when(col("arrives"), col("other"))).alias("after"),
        )
        .fillna(NO_LINK)
        .selectExpr(
            "*", "first AS last", "substr('ACGT', int(first & 3) + 1, 1) AS letters"
        )
    )


def _minimizer(code: str, k: int) -> Column:
    width = min(k - 1, MINIMIZER_LENGTH)
    hashes = (
        f"xxhash64({code} >> {2 * offset} & {4**width - 1})"
        for offset in range(k - width + 1)
    )
    return expr(f"least({', '.join(hashes)})")


def _preferred_link(round_no: int) -> Column:
    """Return the smaller hash of a fragment's edges, each identified by its target k-mer."""
    return least(
        when(col("before") != NO_LINK, xxhash64(lit(round_no), "first")),
        when(col("after") != NO_LINK, xxhash64(lit(round_no), "after")),
    )


def _merge_partition_fragments(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Merge a partition in chunks, which is safe because any subset can be merged independently.

    Chunks end at ``meeting_point`` boundaries. A key is split only if it has too many fragments.
    """
    buffer = []
    for batch in batches:
        if sum(part.nbytes for part in (*buffer, batch)) >= MAX_CHUNK_BYTES:
            keys = batch["meeting_point"].to_numpy()
            split_index = np.searchsorted(keys, keys[-1])
            if split_index or (
                buffer and buffer[-1]["meeting_point"][-1].as_py() != keys[0]
            ):
                yield _merge_adjacent_fragments(
                    pa.concat_batches([*buffer, batch[:split_index]]), k
                )
                buffer, batch = [], batch[split_index:]
        buffer.append(batch)
        if sum(map(len, buffer)) >= FRAGMENTS_AT_ONCE:
            yield _merge_adjacent_fragments(pa.concat_batches(buffer), k)
            buffer = []
    if buffer:
        yield _merge_adjacent_fragments(pa.concat_batches(buffer), k)


def _merge_adjacent_fragments(fragments: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """Rank the fragments of each path by pointer doubling and concatenate them in that order."""
    indices = np.arange(len(fragments))
    predecessor = (
        pc.index_in(fragments["before"], fragments["last"])
        .fill_null(NO_LINK)
        .to_numpy()
    )
    head = np.where(predecessor == NO_LINK, indices, predecessor)
    component = find_component_roots(np.stack([indices, head]), len(indices))
    # Every fragment in a cycle has a predecessor, so break the cycle at an arbitrary one.
    cycle_roots = np.setdiff1d(component, component[head == indices])
    head[cycle_roots] = cycle_roots
    rank = (head != indices).astype(np.int64)
    while (head != head[head]).any():
        rank, head = rank + rank[head], head[head]
    order = np.lexsort([rank, head])
    offsets = np.append(np.flatnonzero(rank[order] == 0), len(order))
    starts = fragments.take(order[offsets[:-1]])
    ends = fragments.take(order[offsets[1:] - 1])
    letters = pa.ListArray.from_arrays(
        offsets.astype(np.int32), fragments["letters"].take(order)
    )
    merged = pa.record_batch(
        {
            "first": starts["first"],
            "last": ends["last"],
            "before": starts["before"],
            "after": ends["after"],
            "support": np.add.reduceat(
                fragments["support"].to_numpy()[order], offsets[:-1]
            ),
            "letters": pc.binary_join(letters, ""),
        }
    )
    is_cycle = pc.equal(merged["after"], merged["first"])
    cycles = [
        row | _finalize_cycle(row["letters"], k)
        for row in merged.filter(is_cycle).to_pylist()
    ]
    paths = merged.filter(pc.invert(is_cycle))
    return pa.concat_batches([paths, pa.RecordBatch.from_pylist(cycles, merged.schema)])


def _finalize_cycle(letters: str, k: int) -> dict:
    """Convert a cycle into a finished unitig that starts at its smallest k-mer.

    ``last`` is set to the k-mer at which the reverse-complement cycle starts.
    """
    codes = np.resize(
        UPPER_CASE_CODES.take(np.frombuffer(letters.encode(), np.uint8)),
        len(letters) + k,
    )
    forward, reverse = pack_both_strands(codes, k)
    rotation = (forward.argmin() + k - 1) % len(letters)
    return {
        "first": int(forward.min()),
        "last": int(forward[reverse.argmin()]),
        "before": NO_LINK,
        "after": NO_LINK,
        "letters": letters[rotation:] + letters[:rotation],
    }
