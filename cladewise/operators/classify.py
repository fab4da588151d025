"""Classify reads by joining their minimizers with the index and scoring each read's hits.

Minimizer runs carry the read's id rather than the full record. They are matched to the index in one
join, and only the hits are regrouped by read, in one shuffle. The data collected per read is
bounded by the read's length.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    lit,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from cladewise.errors import require
from cladewise.functions.lineages import confident_ancestor, common_prefix_length
from cladewise.functions.sequences import MinimizerScheme, minimizer_runs
from cladewise.operators.index import Library
from cladewise.operators.reads import read_id
from cladewise.operators.skew import PROBE_SAMPLE_FRACTION, bucketed_lookup, lookup
from cladewise.operators.taxonomy import select_lineages, with_lowest_common_ancestor
from cladewise.vocabulary import (
    AMBIGUOUS_LABEL,
    CLASSIFIED_CODE,
    UNCLASSIFIED_CODE,
    UNCLASSIFIED_TAXID,
)

CALL_COLUMNS = ("record_id", "sample_id", "read_id", "status", "taxid", "length")

_TRAVERSAL_STATE_FIELDS = ("score", "top", "first", "last")


@dataclass(frozen=True)
class CallRules:
    """Minimum evidence required to classify a read.

    A read needs at least ``min_hit_groups`` runs with a hit. Its call moves up the taxonomy until
    the clade covers at least the fraction ``confidence`` of the read's unambiguous k-mers.
    """

    confidence: float = 0.0
    min_hit_groups: int = 2

    def __post_init__(self):
        require(0 <= self.confidence <= 1, "the confidence must be from 0 to 1")
        require(
            self.min_hit_groups >= 0,
            "the least number of hit groups must not be negative",
        )


def extract_minimizer_runs(
    reads: DataFrame, scheme: MinimizerScheme, *keep_cols: str
) -> DataFrame:
    """Return one row per minimizer run of each read, numbered from 1 in ``run_no``."""
    runs = reads.select(
        *keep_cols, posexplode(minimizer_runs("seq", scheme)).alias("place", "run")
    )
    return runs.select(*keep_cols, (col("place") + 1).alias("run_no"), "run.*")


def look_up_runs(
    reads: DataFrame, library: Library, *keep_cols: str, with_ambiguous: bool = False
) -> DataFrame:
    """Return the runs that match the index, with their ``taxid`` and their read's ``read_kmers``.

    Most runs in real samples have no match, so a Bloom filter drops nearly all of those on the map
    side, before runs are shuffled to the buckets of a large index.
    """

    def extract_candidate_runs(input_reads: DataFrame) -> DataFrame:
        with_counts = input_reads.withColumn(
            "read_kmers", _read_kmer_count(library.scheme)
        )
        runs = extract_minimizer_runs(
            with_counts, library.scheme, "record_id", "read_kmers", *keep_cols
        ).drop("run_no")
        return library.prefilter.sift(runs, "minimizer") if library.prefilter else runs

    # A sharded filter materializes its output, so those runs are cheap to sample directly.
    is_materialized = library.prefilter and library.prefilter.n_shards > 1
    needs_probe = library.is_large and not is_materialized
    probe = (
        extract_candidate_runs(reads.sample(PROBE_SAMPLE_FRACTION, seed=0))
        if needs_probe
        else None
    )
    how = "left" if with_ambiguous else "inner"
    matches = bucketed_lookup(
        extract_candidate_runs(reads), library.index, "minimizer", how, probe
    )
    matches = matches.filter(col("taxid").isNotNull() | col("minimizer").isNull())
    # Shuffling by minimizer scatters a read's runs, so partial aggregation there would be wasted.
    return matches.repartition("record_id") if library.is_large else matches


def _read_kmer_count(scheme: MinimizerScheme) -> Column:
    return greatest(col("length") - scheme.k + 1, lit(0))


def _aggregate_hits_by_read(
    runs: DataFrame, taxonomy: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Aggregate hits into one row per read. Spark prunes any unused aggregates."""
    is_hit = col("taxid").isNotNull()
    hit = when(is_hit, struct("taxid", "enter", "leave", "n_kmers"))
    return (
        lookup(runs, taxonomy.select("taxid", "enter", "leave"), ["taxid"], "left")
        .groupBy(*keys)
        .agg(
            collect_list(hit).alias("hits"),
            F.max("enter").alias("last_entered"),
            F.min("leave").alias("first_left"),
            F.max("read_kmers").alias("read_kmers"),
            F.sum(when(is_hit, 0).otherwise(col("n_kmers"))).alias("ambiguous_kmers"),
            sort_array(collect_list(struct("first_kmer", "n_kmers", "taxid"))).alias(
                "runs"
            ),
        )
    )


def _best_span() -> Column:
    """Return the minimum and maximum ``enter`` of the top-scoring hits as ``first`` and ``last``.

    A depth-first traversal adds a hit's k-mer count on entering its taxon and subtracts it on
    leaving, so the running total is each taxon's path score. This takes a single sort per read.
    """
    enter_events = transform("hits", lambda hit: array(hit["enter"], hit["n_kmers"]))
    leave_events = transform("hits", lambda hit: array(hit["leave"], -hit["n_kmers"]))

    def make_state(*values: Column) -> Column:
        return struct(
            *(value.alias(name) for value, name in zip(values, _TRAVERSAL_STATE_FIELDS))
        )

    def update_state(acc: Column, event: Column) -> Column:
        step = event[0]
        score = acc["score"] + event[1]
        max_score = acc["top"]
        first = when(score > max_score, step).otherwise(acc["first"])
        last = when(score >= max_score, step).otherwise(acc["last"])
        return make_state(score, greatest(score, max_score), first, last)

    initial_state = make_state(*[lit(0).cast("long")] * len(_TRAVERSAL_STATE_FIELDS))
    return aggregate(
        sort_array(concat(enter_events, leave_events)), initial_state, update_state
    )


def score_taxa(runs: DataFrame, taxonomy: DataFrame, *keep_cols: str) -> DataFrame:
    """Return the k-mer count, run count and path score for each read and hit taxon.

    The path score counts the k-mers on the taxon's whole lineage. It is the running total of the
    traversal described in :func:`_best_span`.
    """
    group_keys = ["record_id", *keep_cols, "taxid"]
    traversal_window = Window.partitionBy("record_id").orderBy("step")
    return (
        lookup(runs, taxonomy.select("taxid", "enter", "leave"), ["taxid"])
        .repartition("record_id")
        .groupBy(*group_keys, "enter", "leave")
        .agg(F.sum("n_kmers").alias("hit_kmers"), count("*").alias("hit_groups"))
        .selectExpr(
            "*", "stack(2, enter, hit_kmers, leave, -hit_kmers) AS (step, change)"
        )
        .withColumn("path_score", F.sum("change").over(traversal_window))
        .filter(col("change") > 0)
        .select(*group_keys, "hit_kmers", "hit_groups", "path_score")
    )


def call_reads(
    runs: DataFrame, taxonomy: DataFrame, thresholds: CallRules, *keep_cols: str
) -> DataFrame:
    """Return the ``taxid`` and ``hit_list`` of each read in the output of :func:`look_up_runs`.

    The hit taxon with the highest path score is selected, and ties resolve to the lowest common
    ancestor. For most reads all hits lie on one lineage, so the deepest is selected without scoring.
    Hit lists and a confidence above 0 require ``runs`` to include the ambiguous runs.
    """
    keys = ["record_id", *keep_cols]
    is_single_lineage = col("last_entered") < col("first_left")
    has_min_hits = array_size("hits") >= thresholds.min_hit_groups
    bounds = {
        bound: coalesce(f"best.{bound}", "last_entered") for bound in ("first", "last")
    }
    spans = (
        _aggregate_hits_by_read(runs, taxonomy, keys)
        .withColumn("best", when(~is_single_lineage, _best_span()))
        .withColumns(
            {bound: when(has_min_hits, enter) for bound, enter in bounds.items()}
        )
        .withColumn("clear_kmers", col("read_kmers") - col("ambiguous_kmers"))
        .select(
            *keys, "first", "last", "hits", "clear_kmers", _hit_list().alias("hit_list")
        )
    )
    calls = with_lowest_common_ancestor(spans, taxonomy)
    taxid = coalesce("taxid", lit(UNCLASSIFIED_TAXID))
    if thresholds.confidence > 0:
        calls = _with_clade_support(calls, taxonomy)
        required_kmers = lit(Decimal(str(thresholds.confidence))) * col("clear_kmers")
        taxid = confident_ancestor(col("lineage"), col("support"), required_kmers)
    return calls.select(*keys, taxid.alias("taxid"), "hit_list")


def _hit_list() -> Column:
    """Format a read's sorted ``runs`` like ``77:5 0:3 A:2``, treating gaps between runs as misses.

    Adjacent runs of the same taxon are merged into one item. Each item is formatted from only its
    first and last run, so the cost is linear in the read's length.
    """
    miss_label = lit(str(UNCLASSIFIED_TAXID))
    read_kmers = col("read_kmers")

    def run_end(run: Column) -> Column:
        return run["first_kmer"] + run["n_kmers"]

    def is_boundary(run: Column, next_run: Column) -> Column:
        is_adjacent = run_end(run).eqNullSafe(next_run["first_kmer"])
        return ~(is_adjacent & run["taxid"].eqNullSafe(next_run["taxid"]))

    def format_item(label: Column, n_kmers: Column) -> Column:
        return when(n_kmers > 0, concat(label, lit(":"), n_kmers.cast("string")))

    def format_runs(runs: Column) -> Column:
        def format_item_and_gap(start: Column, next_start: Column) -> Column:
            first_run = runs[start]
            end = run_end(runs[coalesce(next_start, array_size(runs)) - 1])
            label = coalesce(first_run["taxid"].cast("string"), lit(AMBIGUOUS_LABEL))
            gap = coalesce(runs[next_start]["first_kmer"], read_kmers) - end
            return concat_ws(
                " ",
                format_item(label, end - first_run["first_kmer"]),
                format_item(miss_label, gap),
            )

        indices = sequence(lit(0), array_size(runs) - 1)
        item_starts = F.filter(
            indices, lambda i: is_boundary(get(runs, i - 1), runs[i])
        )
        items = _bind_once(
            item_starts,
            lambda starts: zip_with(
                starts, array_remove(starts, 0), format_item_and_gap
            ),
        )
        return concat_ws(" ", format_item(miss_label, runs[0]["first_kmer"]), items)

    return _bind_once(col("runs"), format_runs)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value`` through a lambda variable, so ``value`` is evaluated only once."""
    return transform(array(value), func)[0]


def _with_clade_support(calls: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Replace each call's ``hits`` with the ``lineage`` of its taxid and the ``support`` for it."""
    call_cols = calls.drop("hits").columns
    lineages = taxonomy.select("taxid", "lineage")
    hits = calls.select(*call_cols, explode_outer("hits").alias("hit"))
    hits = hits.withColumn("hit_taxid", col("hit.taxid"))
    hits = lookup(
        hits,
        select_lineages(taxonomy, "hit_taxid", "hit_lineage"),
        ["hit_taxid"],
        "left",
    )
    shared_depth = common_prefix_length("hit_lineage", "lineage").alias("shared")
    calls_with_support = (
        lookup(hits, lineages, ["taxid"], "left")
        .groupBy(*call_cols)
        .agg(
            collect_list(struct(shared_depth, col("hit.n_kmers").alias("kmers"))).alias(
                "support"
            )
        )
    )
    return lookup(calls_with_support, lineages, ["taxid"], "left")


def classify(
    reads: DataFrame,
    library: Library,
    thresholds: CallRules = CallRules(),
    hit_lists: bool = False,
) -> DataFrame:
    """Add ``read_id``, ``status``, ``taxid`` and, optionally, ``hit_list`` to the reads."""
    runs = look_up_runs(
        reads, library, with_ambiguous=hit_lists or thresholds.confidence > 0
    )
    default_hit_list = concat_ws(
        ":", lit(UNCLASSIFIED_TAXID), _read_kmer_count(library.scheme)
    )
    taxid = coalesce("taxid", lit(UNCLASSIFIED_TAXID))
    status = when(taxid == UNCLASSIFIED_TAXID, UNCLASSIFIED_CODE).otherwise(
        CLASSIFIED_CODE
    )
    calls = reads.join(
        call_reads(runs, library.taxonomy, thresholds), "record_id", "left"
    ).withColumns(
        {
            "read_id": read_id("read_name"),
            "status": status,
            "taxid": taxid,
            "hit_list": coalesce("hit_list", default_hit_list),
        }
    )
    return calls if hit_lists else calls.drop("hit_list")


def rescore(
    calls: DataFrame, taxonomy: DataFrame, percentages: Sequence[int]
) -> DataFrame:
    """Apply confidence thresholds to stored calls using only their hit lists.

    ``calls`` must have ``file_path``, ``line_no``, ``read_id``, ``taxid`` and ``hit_list``.
    """
    items = F.filter(
        split("hit_list", " "), lambda item: ~item.startswith(AMBIGUOUS_LABEL)
    )
    hits = transform(
        items,
        lambda item: struct(
            substring_index(item, ":", 1).cast("long").alias("taxid"),
            substring_index(item, ":", -1).cast("long").alias("n_kmers"),
        ),
    )
    parsed_calls = calls.select(
        "file_path", "line_no", "read_id", "taxid", hits.alias("hits")
    )
    n_kmers = expr("aggregate(hits, 0L, (total, hit) -> total + hit.n_kmers)")
    required_kmers = (
        col("n_kmers").cast("decimal(20, 0)") * col("confidence_pct") * Decimal("0.01")
    )
    return (
        _with_clade_support(parsed_calls.withColumn("n_kmers", n_kmers), taxonomy)
        .withColumn("confidence_pct", explode(lit(list(percentages))))
        .select(
            "file_path",
            "line_no",
            "confidence_pct",
            "read_id",
            "n_kmers",
            col("taxid").alias("old_taxid"),
            confident_ancestor(col("lineage"), col("support"), required_kmers).alias(
                "new_taxid"
            ),
        )
    )
