"""Summaries of the batch job's status log. Events are ordered by id, since timestamps can tie."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    max_by,
    struct,
    when,
)

from cladewise.functions.times import seconds_between, utc_date, utc_hour
from cladewise.operators.skew import with_previous_non_null
from cladewise.vocabulary import BATCH_RANKS, CLASSIFY_STAGE, ESTIMATE_STAGE, NO_RANK

OUTCOMES = ("OK", "SKIP", "FAIL")
PAIRING_COLUMNS = ("note_id", "noted_at", "sample_id", "stage", "taxon_rank", "status")


def _has_status(*statuses: str) -> Column:
    return col("status").isin(*statuses)


def _is_attempt_start() -> Column:
    return (col("stage") == CLASSIFY_STAGE) & _has_status("START")


def _is_sample_skip() -> Column:
    return (col("taxon_rank") == NO_RANK) & _has_status("SKIP")


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Drop the long text columns and deduplicate events that were delivered more than once."""
    return events.select(*PAIRING_COLUMNS).distinct()


def latest_status(events: DataFrame, ranks: Sequence[str] = BATCH_RANKS) -> DataFrame:
    """Return the state of each sample's latest attempt.

    The latest attempt contains an event type if and only if the last such event follows the last
    start. A few max aggregates per sample are therefore enough, with no sorting or collecting.
    """

    def last_event_id(condition: Column) -> Column:
        return F.max(when(condition, col("note_id")))

    def in_latest_attempt(condition: Column) -> Column:
        return last_event_id(condition) > last_event_id(_is_attempt_start())

    all_ranks_done = lit(True)
    for rank in ranks:
        all_ranks_done &= in_latest_attempt(
            (col("taxon_rank") == rank) & _has_status("OK", "SKIP")
        )
    state = (
        when(in_latest_attempt(_has_status("FAIL")), "failed")
        .when(in_latest_attempt(_is_sample_skip()), "skipped")
        .when(all_ranks_done, "done")
        .otherwise("unfinished")
    )
    return (
        deduplicate_events(events)
        .groupBy("sample_id")
        .agg(
            count_if(_is_attempt_start()).alias("n_tries"),
            max_by("noted_at", when(_is_attempt_start(), col("note_id"))).alias(
                "started_at"
            ),
            state.alias("state"),
        )
        .filter(col("n_tries") > 0)
        .withColumn("needs_rerun", col("state").isin("failed", "unfinished"))
    )


def status_count_aggregates(ranks: Sequence[str] = BATCH_RANKS) -> list[Column]:
    """Build counts over deduplicated events. "Processed" means skipped or past the last rank."""
    is_last_rank_outcome = (col("taxon_rank") == ranks[-1]) & _has_status(*OUTCOMES)
    return [
        count_if(_is_attempt_start()).alias("n_started"),
        count_if(_is_sample_skip()).alias("n_skipped"),
        count_if(_is_sample_skip() | is_last_rank_outcome).alias("n_processed"),
        count_if(_has_status("FAIL")).alias("n_failed"),
    ]


def daily_status_counts(
    events: DataFrame, ranks: Sequence[str] = BATCH_RANKS
) -> DataFrame:
    """Count started, skipped, processed and failed work per UTC day."""
    timestamped = deduplicate_events(events).filter(col("noted_at").isNotNull())
    return timestamped.groupBy(utc_date("noted_at").alias("note_date")).agg(
        *status_count_aggregates(ranks)
    )


def hourly_outcomes(events: DataFrame) -> DataFrame:
    """Compute outcome counts and failure rate per UTC hour and stage. Supports streaming input."""
    return (
        events.filter(col("noted_at").isNotNull())
        .select("note_id", utc_hour("noted_at").alias("hour_start"), "stage", "status")
        .dropDuplicates(["note_id"])
        .groupBy("hour_start", "stage")
        .agg(
            count("*").alias("n_notes"),
            *(
                count_if(_has_status(status)).alias(f"n_{status.lower()}")
                for status in OUTCOMES
            ),
        )
        .withColumn("fail_rate", expr("try_divide(n_fail, n_ok + n_skip + n_fail)"))
    )


def stage_durations(events: DataFrame) -> DataFrame:
    """Compute stage durations by pairing each START with the same sample's next event.

    Expects deduplicated events. The outcome is OPEN if the next event does not end the stage.
    Classification logs no OK of its own, so it counts as successful once estimation logs an event.
    """
    event_struct = struct("noted_at", "stage", "taxon_rank", "status")
    paired = with_previous_non_null(
        events, ["sample_id"], [desc("note_id")], event_struct, "next"
    )
    is_same_step = expr("next.stage = stage AND next.taxon_rank = taxon_rank")
    reached_estimation = (col("stage") == CLASSIFY_STAGE) & (
        col("next.stage") == ESTIMATE_STAGE
    )
    outcome = when(
        is_same_step & col("next.status").isin(*OUTCOMES), col("next.status")
    )
    outcome = outcome.when(reached_estimation, "OK")
    elapsed = when(outcome.isNotNull(), seconds_between("noted_at", "next.noted_at"))
    return paired.filter(_has_status("START")).select(
        "note_id",
        "sample_id",
        "stage",
        "taxon_rank",
        coalesce(outcome, lit("OPEN")).alias("outcome"),
        elapsed.alias("elapsed_seconds"),
    )
