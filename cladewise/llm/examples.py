"""Bounded samples of labelled texts for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, crc32, xxhash64

from cladewise.llm.text import to_utf8_bytes
from cladewise.storage import materialize

MAX_EXAMPLES = 10_000


def is_held_out() -> Column:
    """Return whether a document is in the 20% test split. Null ids are always held out."""
    return crc32(to_utf8_bytes("doc_id")) % 5 == 0


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Materialize ``text`` and ``label`` (0 or 1) for at most ``max_examples`` documents.

    Takes the labelled ids with the smallest hashes, so the sample is the same on any cluster. Null
    labels and null ids are skipped, conflicting labels for an id resolve to the maximum, and
    examples are deduplicated on text and label.
    """
    sampled_labels = (
        labels.filter(col(label_col).isin(0, 1) & col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts = docs.select("doc_id", to_utf8_bytes("text").alias("text"))
    return materialize(
        texts.join(broadcast(sampled_labels), "doc_id")
        .select("text", "label")
        .distinct()
    )


def count_labels(examples: DataFrame) -> tuple[int, int]:
    """Return the number of examples with label 0 and with label 1."""
    return tuple(
        examples.agg(*(count_if(col("label") == label) for label in (0, 1))).first()
    )


def to_sorted_partition(features: DataFrame) -> DataFrame:
    """Coalesce a bounded numeric table into one sorted partition so that fitting is deterministic."""
    return materialize(
        materialize(features).coalesce(1).sortWithinPartitions(*features.columns)
    )
