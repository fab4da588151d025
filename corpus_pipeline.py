"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the directory of corpus tables. All
stages but the last preserve the input schema, including any extra columns. Null and empty texts
fail the quality rules, duplicate rows are kept or dropped together, and empty input produces empty
output. See the operator docstrings in :mod:`cladewise.llm` for details.
"""

from pyspark.sql import DataFrame, SparkSession

from cladewise.llm import decontamination, line_dedup, near_dedup, quality_rules
from cladewise.llm.queries import packing_manifest, read_corpus_table
from cladewise.session import small_arrow_batches
from cladewise.storage import new_scratch_path, scratch_scope


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop short, repetitive or heavily stripped documents."""
    with small_arrow_batches(spark):
        return quality_rules.apply_rules(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that occur in ten or more documents. Documents left empty are kept."""
    line_count_store = line_dedup.LineCountStore(
        spark, new_scratch_path(spark, "line-runs")
    )
    return line_dedup.dedup_corpus(docs, line_count_store)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    with small_arrow_batches(spark):
        return near_dedup.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove documents that contain an item from the ``benchmark`` table."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return a manifest of each document chunk's position in the packed 2048-token sequences."""
    return packing_manifest(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output as Parquet.

    A stage's intermediate tables are deleted as soon as its output is written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
