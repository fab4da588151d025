"""Parse reference genome contigs, resolve their taxids and select the genomes each build needs.

Records and contigs may be whole or chunked. Each chunk has a ``piece_no`` (0 for a contig's first
chunk) and a ``base_offset`` (the number of preceding bases). Tagging, tiling, statistics and
catalogue validation accept either form.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    length,
    lit,
    ltrim,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    sort_array,
    struct,
    try_divide,
    when,
)

from cladewise.functions.sequences import upper_ascii
from cladewise.functions.text import WHITE_SPACE, ends_with_any, or_empty, strip
from cladewise.operators.skew import lookup, with_group_row_number
from cladewise.operators.skipping import prune_by_key_ranges
from cladewise.session import task_count
from cladewise.storage import materialize
from cladewise.vocabulary import FASTA_SUFFIXES, TAXID_TAG

TILE_BASES = 8192


def filter_fasta_records(records: DataFrame) -> DataFrame:
    return records.filter(ends_with_any("file_path", FASTA_SUFFIXES))


def is_chunked(df: DataFrame) -> bool:
    return "piece_no" in df.columns


def first_row_per_contig(df: DataFrame) -> DataFrame:
    """Return the first chunk of each record or contig, or the input unchanged if not chunked."""
    return df.filter("piece_no = 0") if is_chunked(df) else df


def parse_contigs(records: DataFrame) -> DataFrame:
    """Parse FASTA records into ``header``, ``seq_id``, ``seq`` and ``length`` columns.

    ``seq`` is uppercased; ``masked_seq`` preserves the lowercase bases that mark repeats.
    """
    header = regexp_replace(strip("header_line", WHITE_SPACE), r"\A>", "")
    masked_seq = regexp_replace(or_empty("seq_lines"), f"[{WHITE_SPACE}]+", "")
    return (
        filter_fasta_records(records)
        .withColumns({"header": header, "masked_seq": masked_seq})
        .withColumns(
            {
                "seq_id": regexp_extract("header", rf"\A[^{WHITE_SPACE}|]*", 0),
                "seq": upper_ascii("masked_seq"),
                "length": length("masked_seq").cast("long"),
            }
        )
        .drop("header_line", "seq_lines")
    )


def split_into_tiles(
    contigs: DataFrame,
    overlap: int,
    *keep_cols: str,
    size: int = TILE_BASES,
    as_ascii: bool = True,
) -> DataFrame:
    """Split contigs into overlapping tiles and repartition them to avoid skew from long contigs.

    A tile holds ``size + overlap`` bases starting at ``offset``, so every window of
    ``overlap + 1`` bases lies in exactly one tile. With ``as_ascii``, non-ASCII characters are
    replaced with N. Tiles that span several chunks are assembled in the same shuffle.
    """
    seq_if_ascii = when(octet_length("masked_seq") == col("length"), col("masked_seq"))
    bases = seq_if_ascii.otherwise(regexp_replace("masked_seq", r"[^\x00-\x7F]", "N"))
    bases = bases if as_ascii else col("masked_seq")
    # Extract all tiles in one regex pass; a substring per tile would cost O(contig length) each.
    pattern = lit(f"(?s)(?=(.{{1,{size + overlap}}}+)).{{1,{size}}}+")

    def explode_tiles(seq: Column, first_offset: Column, *columns: str) -> DataFrame:
        tiles = posexplode(regexp_extract_all(seq, pattern)).alias("place", "tile")
        return (
            contigs.select("contig_id", *columns, first_offset.alias("first"), tiles)
            .select(
                "contig_id", *columns, expr(f"first + place * {size} AS offset"), "tile"
            )
            .repartition(task_count(contigs.sparkSession), "contig_id", "offset")
        )

    if not is_chunked(contigs):
        return explode_tiles(bases, lit(0), *keep_cols)
    # Left-pad each chunk with spaces to align it with the start of the first tile that overlaps it.
    first_offset = expr(f"greatest(base_offset - {overlap}, 0) DIV {size} * {size}")
    padding = repeat(lit(" "), (col("base_offset") - first_offset).cast("int"))
    parts = sort_array(collect_list(struct("base_offset", ltrim("tile").alias("part"))))
    return (
        explode_tiles(concat(padding, bases), first_offset, *keep_cols, "base_offset")
        .groupBy("contig_id", *keep_cols, "offset")
        .agg(array_join(parts["part"], "").alias("tile"))
    )


def contig_stats(contigs: DataFrame) -> DataFrame:
    """Compute the size, N50, ambiguous base count and GC fraction of each genome."""

    def count_bases(letters: str) -> Column:
        remaining = col("masked_seq")
        for letter in letters:
            remaining = replace(remaining, lit(letter))
        return col("length") - length(remaining)

    base_counts = contigs.withColumns(
        {"gc": count_bases("GCgc"), "at": count_bases("ATat")}
    )
    base_sums = [F.sum(name).alias(name) for name in ("gc", "at")]
    if is_chunked(contigs):
        per_contig = base_counts.groupBy("genome", "file_path", "contig_id")
        base_counts = materialize(
            per_contig.agg(F.sum("length").alias("length"), *base_sums)
        )
    by_length = base_counts.groupBy("genome", "length").agg(
        count("*").alias("contigs"), F.sum("length").alias("bases"), *base_sums
    )
    genome_window = Window.partitionBy("genome")
    cumulative_bases = F.sum("bases").over(genome_window.orderBy(desc("length")))
    unambiguous_bases = F.sum("gc") + F.sum("at")
    stats = (
        by_length.withColumn(
            "holds_half", 2 * cumulative_bases >= F.sum("bases").over(genome_window)
        )
        .groupBy("genome")
        .agg(
            F.sum("contigs").alias("n_contigs"),
            F.sum("bases").alias("total_bases"),
            F.max("length").alias("longest"),
            F.max(when(col("holds_half"), col("length"))).alias("n50"),
            (F.sum("bases") - unambiguous_bases).alias("ambiguous_bases"),
            try_divide(F.sum("gc"), unambiguous_bases).alias("gc_fraction"),
        )
    )
    return count_fasta_files(base_counts).join(stats, "genome")


def count_fasta_files(files: DataFrame) -> DataFrame:
    """Count distinct FASTA paths per genome as ``n_files``, omitting genomes that have none."""
    per_genome = filter_fasta_records(files).groupBy("genome")
    return per_genome.agg(count_distinct("file_path").alias("n_files"))


def explode_build_genomes(builds: DataFrame) -> DataFrame:
    """Return one row per build and distinct genome it includes."""
    genome_names = array_distinct(array_compact("includes"))
    return builds.select("build_name", explode(genome_names).alias("genome"))


def select_required_genomes(builds: DataFrame, genomes: DataFrame) -> DataFrame:
    """Select ``genome`` and ``taxid`` for catalogued genomes that are in a build and have a taxid."""
    included = genomes.join(explode_build_genomes(builds), "genome", "left_semi")
    return included.filter(col("taxid").isNotNull()).select("genome", "taxid")


def plan_builds(
    builds: DataFrame, genomes: DataFrame, files: DataFrame, tree: DataFrame
) -> DataFrame:
    """Report the input status of each build's genomes and whether the whole build is ready."""
    status = (
        when(col("catalogued").isNull(), "not_in_catalogue")
        .when(col("n_files") == 0, "no_fasta")
        .when(col("in_tree").isNull(), "bad_taxid")
        .otherwise("ok")
    )
    build_genomes = explode_build_genomes(builds)
    genome_statuses = (
        build_genomes.groupBy("genome")
        .agg(count("*").alias("n_builds"))
        .join(genomes.withColumn("catalogued", lit(True)), "genome", "left")
        .join(count_fasta_files(files), "genome", "left")
        .join(tree.select("taxid", lit(True).alias("in_tree")), "taxid", "left")
        .fillna({"n_files": 0})
        .withColumn("status", status)
    )
    is_ready = bool_and(col("status") == "ok").over(Window.partitionBy("build_name"))
    return build_genomes.join(genome_statuses, "genome").select(
        "build_name",
        "genome",
        "accession",
        "taxid",
        "n_files",
        "status",
        "n_builds",
        is_ready.alias("build_ready"),
    )


def tag_records(records: DataFrame, genomes: DataFrame) -> DataFrame:
    """Return the FASTA records of ``genomes`` with ``seq_no`` and a header suffixed with the taxid."""
    genome_records = filter_fasta_records(records).join(
        genomes.select("genome", "taxid"), "genome"
    )
    row_number_args = (["genome"], ["file_path", "contig_id"], "seq_no")
    if is_chunked(genome_records):
        genome_records = materialize(genome_records)
        first_chunks = first_row_per_contig(genome_records).select(
            "genome", "file_path", "contig_id"
        )
        seq_numbers = materialize(
            with_group_row_number(first_chunks, *row_number_args).select(
                "contig_id", "seq_no"
            )
        )
        numbered = lookup(genome_records, seq_numbers, ["contig_id"])
    else:
        numbered = with_group_row_number(genome_records, *row_number_args)
    tag = concat(lit(TAXID_TAG), col("taxid").cast("string"))
    return numbered.withColumn(
        "tagged_header", concat(strip("header_line", WHITE_SPACE), tag)
    )


def resolve_taxids(
    contigs: DataFrame, accessions: DataFrame, genomes: DataFrame
) -> DataFrame:
    """Resolve each contig's taxid from its first header tag, falling back to the accession map.

    ``agrees`` indicates whether it matches the catalogue's taxid for the contig's genome. A stored
    accession map is pruned to the key ranges that cover the untagged contigs' IDs.
    """
    tag = regexp_extract(
        "header", rf"{re.escape(TAXID_TAG)}([0-9]{{1,15}})(?![0-9])", 1
    )
    contig_tags = materialize(
        contigs.select(
            "contig_id", "genome", "seq_id", tag.try_cast("long").alias("tagged")
        )
    )
    untagged_ids = contig_tags.filter(col("tagged").isNull()).select("seq_id")
    accession_taxids = prune_by_key_ranges(
        accessions, "accession_version", untagged_ids
    ).select(col("accession_version").alias("seq_id"), col("taxid").alias("mapped"))
    taxid = coalesce("tagged", "mapped")
    taxid_source = (
        when(col("tagged").isNotNull(), "tag")
        .when(col("mapped").isNotNull(), "accession")
        .otherwise("none")
    )
    return (
        contig_tags.join(accession_taxids, "seq_id", "left")
        .join(
            genomes.select("genome", col("taxid").alias("catalogued")), "genome", "left"
        )
        .select(
            "contig_id",
            "genome",
            "seq_id",
            taxid.alias("taxid"),
            taxid_source.alias("found_by"),
            (taxid == col("catalogued")).alias("agrees"),
        )
    )


def validate_catalogue_contigs(contigs: DataFrame, genomes: DataFrame) -> DataFrame:
    """Validate the contigs of catalogued genomes, setting ``fault`` on those not retrievable by ID.

    If a genome has duplicate IDs, only the first non-empty contig is valid; ``n_records`` counts
    all non-empty contigs with that ID. Chunked input stays chunked: each chunk keeps its own
    ``length`` and inherits the contig-level columns.
    """
    if not is_chunked(contigs):
        return _validate_sequence_ids(contigs, genomes, "seq")
    chunks = materialize(contigs.drop("masked_seq"))
    per_contig = chunks.groupBy("contig_id", "genome", "file_path", "header", "seq_id")
    validated = _validate_sequence_ids(
        per_contig.agg(F.sum("length").alias("length")), genomes
    ).drop("length")
    chunk_seqs = chunks.select("contig_id", "piece_no", "base_offset", "length", "seq")
    return lookup(chunk_seqs, materialize(validated), ["contig_id"])


def _validate_sequence_ids(
    contigs: DataFrame, genomes: DataFrame, *keep_cols: str
) -> DataFrame:
    catalogued_contigs = contigs.join(genomes.select("genome", "taxid"), "genome")
    first_occurrences = (
        contigs.filter((col("length") > 0) & (col("seq_id") != ""))
        .groupBy("genome", "seq_id")
        .agg(F.min("contig_id").alias("owner"), count("*").alias("n_records"))
    )
    error_reason = (
        when(col("length") == 0, "empty sequence")
        .when(col("seq_id") == "", "empty id")
        .when(col("contig_id") != col("owner"), "id already used")
    )
    title = regexp_extract("header", rf"(?s)[{WHITE_SPACE}]+(.*)", 1)
    return catalogued_contigs.join(
        first_occurrences, ["genome", "seq_id"], "left"
    ).select(
        "genome",
        "seq_id",
        title.alias("title"),
        "taxid",
        "length",
        "n_records",
        "contig_id",
        "file_path",
        *keep_cols,
        error_reason.alias("fault"),
    )
