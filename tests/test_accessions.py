"""Test parallel parsing and data skipping for large accession maps. All maps are synthetic."""

import gzip

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from cladewise.operators import genomes, skipping
from cladewise.plans import ingest
from cladewise.sources import fasta, taxdump
from cladewise.storage import write_table
from tests.comparison import sum_plan_metric, rows_of
from tests.files import write_files
from tests.test_split_reading import session_with_split_size

EDGE_CASE_LINES = '\n"Q\t"Q.1\tnone\t1\nshort\n\tB.1\t7\t\t\nC\tC.1\t8\t2\r\n'
MAP_LINES = "".join(f"X{n * 7919}\tX{n * 7919}.1\t{n % 5}\t{n}\n" for n in range(4000))
MAP_TEXT = (
    f"{taxdump.ACCESSION_HEADER}{EDGE_CASE_LINES}{MAP_LINES}é\té.1\t9\t9".encode()
)


def test_resolving_one_assembly_scans_small_fraction_of_map(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setitem(skipping.SMALL_ROW_GROUP_OPTIONS, "parquet.block.size", "16384")
    n_rows = 300_000
    shuffled_ids = (n * 7919 % n_rows for n in range(n_rows))
    lines = "".join(f"X{n:06}\tX{n:06}.1\t{1 + n % 5}\t0\n" for n in shuffled_ids)
    map_files = {"nucl_gb.accession2taxid": lines, "nucl_wgs.accession2taxid": ""}
    catalogue_df = spark.sql("SELECT 'g' AS genome, 1L AS taxid")
    dump_dir = write_files(tmp_path / "dump", map_files)
    map_df = ingest.load_accession_map(dump_dir, catalogue_df, f"{tmp_path}/map")

    lookup_ids = [5, *range(150_000, 150_300), 299_990]
    records = (
        "".join(f">X{n:06}.1 title\nAC\n" for n in lookup_ids)
        + ">Y\n>Z|kraken:taxid|7\n"
    )
    genomes_dir = write_files(tmp_path / "genomes", {"g/g.fna": records})
    resolved_df = ingest.resolve_taxids(
        genomes_dir, map_df, catalogue_df, f"{tmp_path}/out"
    )
    expected = [(f"X{n:06}.1", 1 + n % 5) for n in lookup_ids] + [("Y", None), ("Z", 7)]
    assert rows_of(resolved_df, "seq_id", "taxid") == expected

    contigs_df = genomes.parse_contigs(fasta.read_fasta(spark, genomes_dir))
    n_scanned = sum_plan_metric(
        genomes.resolve_taxids(contigs_df, map_df, catalogue_df),
        "Scan",
        "numOutputRows",
    )
    assert n_scanned < 0.03 * n_rows


def test_many_scattered_assemblies_scan_small_fraction_of_map(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setitem(skipping.SMALL_ROW_GROUP_OPTIONS, "parquet.block.size", "8192")
    n_rows = 500_000
    source_df = spark.range(n_rows).selectExpr(
        "format_string('X%06d.1', id) key", "xxhash64(id) taxid"
    )
    sorted_df = skipping.sort_by_key_range(source_df, "key")
    map_df = write_table(
        sorted_df, f"{tmp_path}/map", **skipping.SMALL_ROW_GROUP_OPTIONS
    )
    lookup_keys = [
        (f"X{5000 * assembly + n:06}.1",) for assembly in range(100) for n in range(20)
    ]
    pruned_df = skipping.prune_by_key_ranges(
        map_df, "key", spark.createDataFrame([*lookup_keys, (None,)], "k string")
    )
    assert sum_plan_metric(pruned_df, "Scan", "numOutputRows") < 0.1 * n_rows
    assert rows_of(pruned_df, "key") == lookup_keys


@pytest.mark.parametrize("member_bytes", [1001, len(MAP_TEXT)])
def test_compressed_map_is_parsed_in_parallel_and_matches_uncompressed(
    spark, tmp_path, member_bytes
):
    offsets = range(0, len(MAP_TEXT), member_bytes)
    members = b"".join(
        gzip.compress(MAP_TEXT[offset : offset + member_bytes]) for offset in offsets
    )
    other_files = {
        "nucl_wgs.accession2taxid": "W\tW.1\t3\t4\n",
        "._nucl_gb.accession2taxid.gz": b"junk",
    }
    plain_dir = write_files(
        tmp_path / "plain", {"nucl_gb.accession2taxid": MAP_TEXT, **other_files}
    )
    gzip_dir = write_files(
        tmp_path / "packed", {"nucl_gb.accession2taxid.gz": members, **other_files}
    )
    accessions_df = taxdump.read_accessions(
        session_with_split_size(spark, 4000), gzip_dir
    )
    assert rows_of(accessions_df) == rows_of(taxdump.read_accessions(spark, plain_dir))
    assert (
        accessions_df.groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 2000
    )


def test_truncated_gzip_map_raises(spark, tmp_path):
    truncated = gzip.compress(MAP_TEXT)[:-99]
    write_files(
        tmp_path,
        {"nucl_gb.accession2taxid.gz": truncated, "nucl_wgs.accession2taxid.gz": ""},
    )
    with pytest.raises(PySparkException, match="damaged gzip data in nucl_gb"):
        taxdump.read_accessions(spark, str(tmp_path)).count()
