"""Jobs that standardize and merge selected files, such as each sample's latest across all runs."""

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from cladewise.errors import require
from cladewise.functions.text import or_empty
from cladewise.operators import matrices
from cladewise.operators.publications import (
    PUBLICATION_KEYS,
    SAMPLE_RANK_KEYS,
    get_latest_publications,
)
from cladewise.session import run_concurrently
from cladewise.sources import abundance_files, textfiles
from cladewise.sources.filenames import render_file_path
from cladewise.storage import OutputFolder, materialize, write_table
from cladewise.vocabulary import MIN_ABUNDANCE


def standardize_file(
    spark: SparkSession,
    path: str,
    sample_id: str,
    output: str,
    min_abundance: float = MIN_ABUNDANCE,
) -> None:
    """Convert a sample's estimate file, regardless of its name, to the standardized CSV ``output``."""
    folder, file_name = posixpath.split(output)
    literal_cols = {"sample_id": lit(sample_id), "file_name": lit(file_name)}
    lines = abundance_files.read_estimates(spark, path, "*").filter("NOT is_header")
    rows = matrices.standardize(lines, [], min_abundance).withColumns(literal_cols)
    abundance_files.write_standardized(
        rows, spark.range(1).withColumns(literal_cols), folder or "."
    )


def merge_files(spark: SparkSession, files: Sequence[str], output: str) -> None:
    """Merge standardized files from any folders into the wide CSV ``output``.

    A single file is copied unchanged. Otherwise, malformed lines and duplicate samples raise an error.
    """
    require(len(files) > 0, "there are no files to merge")
    folder, file_name = posixpath.split(output)
    lines = textfiles.read_listed_lines(spark, files).withColumnRenamed(
        "path", "file_path"
    )
    lines = materialize(abundance_files.parse_standardized(lines))
    lines = lines.withColumn("file_name", lit(file_name))
    if len(files) == 1:
        abundance_files.copy_as_matrices(lines, folder or ".")
        return
    malformed_row = lines.filter("last_field IS NULL AND line_text != ''").first()
    require(
        not malformed_row,
        f"not four CSV fields: {malformed_row and malformed_row.line_text}",
    )
    samples = lines.filter("line_no = 1").selectExpr(
        "file_path", "last_field AS sample_id"
    )
    n_samples = samples.select("sample_id").distinct().count()
    require(
        n_samples == len(files), "each file needs a header with a sample of its own"
    )
    matrix_samples = samples.withColumn("file_name", lit(file_name))
    data_rows = lines.filter("line_no > 1 AND last_field IS NOT NULL").join(
        samples, "file_path"
    )
    cells = matrices.merge_samples(data_rows, matrix_samples, ["file_name"])
    abundance_files.write_matrices(materialize(cells), matrix_samples, folder or ".")


def publish_study_matrices(
    estimates: DataFrame, output: str, min_abundance: float = MIN_ABUNDANCE
) -> DataFrame:
    """Merge each sample's latest estimates across all runs into one matrix per rank.

    The selected files are written to ``standardized`` and the matrices to ``files``. Each returned
    cell carries the ``run_id`` of its sample's source file.
    """
    spark = estimates.sparkSession
    latest = materialize(get_latest_publications(estimates))
    rows = matrices.standardize(
        estimates.join(latest, list(PUBLICATION_KEYS)), SAMPLE_RANK_KEYS, min_abundance
    )
    rows = materialize(rows)
    file_counts = latest.groupBy("taxon_rank").agg(count("*").alias("n_files"))
    samples = latest.select(*SAMPLE_RANK_KEYS).join(file_counts, "taxon_rank")
    string_keyed_rows = rows.withColumns(
        {name: or_empty(name) for name in matrices.TAXON_KEYS}
    )
    cells = matrices.merge_samples(string_keyed_rows, latest, ["taxon_rank"], "run_id")
    multi_sample, single_sample = samples.filter("n_files > 1"), samples.filter(
        "n_files = 1"
    )
    single_sample = single_sample.withColumn(
        "file_name", render_file_path(abundance_files.MERGED_FILE)
    )

    folder = OutputFolder(spark, output)
    with folder.publish() as staging:
        merged_dir = staging / "files"
        standardized_dir = staging / "standardized"
        stored_cells, *_ = run_concurrently(
            spark,
            lambda: write_table(cells, staging / "table"),
            lambda: abundance_files.write_standardized(
                rows, samples, standardized_dir, divisible=True
            ),
            lambda: abundance_files.write_standardized(
                rows.join(single_sample, [*SAMPLE_RANK_KEYS]), single_sample, merged_dir
            ),
        )
        abundance_files.write_matrices(stored_cells, multi_sample, merged_dir)
    return folder.table()
