"""Query tests on a synthetic study small enough to compute the expected rows by hand.

Genus 2 contains species 3 and 4. Each species has one unique contig and one shared contig.
"""

import math
import random
from datetime import UTC, datetime, timedelta

import pytest

from cladewise import queries
from cladewise.queries.study import SCHEME
from tests.brute_force import (
    run_length_encode,
    minimizers,
    random_bases,
    reverse_complement,
)
from tests.comparison import rows_of
from tests.studies import write_study

RNG = random.Random(11)
UNIQUE_SEQ = "C" + random_bases(RNG, 58) + "G" + random_bases(RNG, 40)
SHARED_SEQ = "T" + random_bases(RNG, 48) + "T" + random_bases(RNG, 10)
OTHER_SEQ = random_bases(RNG, 80)
READS = [
    UNIQUE_SEQ[:60],
    reverse_complement(SHARED_SEQ[:50]),
    "T" + UNIQUE_SEQ[1:59] + "A",
    "ACGT",
]
NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)

REPORTS = {
    "r/X": [
        (5, 5, "U", 0),
        (42, 2, "R", 1),
        (40, 20, "G", 2),
        (15, 15, "S", 3),
        (5, 5, "S", 4),
    ],
    "r/Y": [
        (10, 0, "R", 1),
        (8, 8, "S", 3),
        (7, 7, "S", 3),
        (1, 1, "S", 99),
        (1, *[None] * 3),
    ],
    "r/Z": [(3, 3, "U", 0)],
    "bare/X": [(1, 1, "R", 1)],
}
DISTRIBUTION = ["2\t3:50:100 4:50:100", "3\t3:50:100", "4\t4:50:100"]
ESTIMATES = [("X", 3, 30, 0.75), ("X", 4, 10, 0.25), ("BLANK", 4, 10, 1.0)]
LOG_ENTRIES = [
    (0, "kraken2", "-", "START"),
    (5, "bracken", "phylum", "START"),
    (7, "bracken", "phylum", "FAIL"),
    (3600, "bracken", "species", "START"),
]
TABLES = {
    "taxon_nodes": [
        (1, 1, "no rank"),
        (2, 1, "genus"),
        (3, 2, "species"),
        (4, 2, "species"),
    ],
    "taxon_names": [
        (taxid, f"T{taxid}", None, "scientific name") for taxid in range(1, 5)
    ],
    "genomes": [("fowl_ref", None, None, 3, None), ("other", None, None, 4, None)],
    "library_builds": [("standard", ["fowl_ref", "other"])],
    "fasta_records": [
        (1, "fowl_ref", "a.fna", ">A.1 own", UNIQUE_SEQ),
        (2, "fowl_ref", "a.fna", ">S|kraken:taxid|2", SHARED_SEQ),
        (3, "other", "b.fna", ">B.2", OTHER_SEQ),
        (4, "other", "b.fna", ">S", SHARED_SEQ),
        (5, "bits", "c.fna", ">x", "ACGTNN"),
        (6, "bits", "c.fna", ">y", "gg\ncc\n"),
        (7, "bits", "d.fna", ">z", "ATA"),
    ],
    "accession_taxids": [("A", "A.1", 3, 1, "nucl_gb"), ("B", "B.1", 4, 2, "nucl_gb")],
    "fastq_records": [
        (n, "S.fq.gz", f"@r{min(n, 4)}", seq, "I" * len(seq), NOON if n < 4 else None)
        for n, seq in enumerate([*READS, READS[-1]], 1)
    ],
    "read_labels": [(n, taxid, None, False) for n, taxid in enumerate([3, 3, 4, 3], 1)],
    "clade_reports": [
        (*report.split("/"), line_no, 0.0, *line, "name")
        for report, lines in REPORTS.items()
        for line_no, line in enumerate(lines, 1)
    ],
    "stage_lines": [
        ("database50mers.kmer_distrib", line_no, "r", "distribution", text)
        for line_no, text in enumerate(DISTRIBUTION, 2)
    ],
    "abundance_estimates": [
        (
            "r",
            sample,
            "species",
            NOON,
            f" T{taxid}",
            taxid,
            "S",
            reads,
            0,
            reads,
            fraction,
        )
        for sample, taxid, reads, fraction in ESTIMATES
    ],
    "run_notes": [
        (n, NOON + timedelta(seconds=seconds), "S", "S.fq.gz", *step, "")
        for n, (seconds, *step) in enumerate(LOG_ENTRIES)
    ],
}


def count_distinct_minimizers(*sequences: str) -> int:
    scheme = (SCHEME.k, SCHEME.length, SCHEME.mask, SCHEME.toggle)
    return len(
        {minimizer for seq in sequences for minimizer in minimizers(seq, *scheme)}
    )


def test_queries_report_missing_inputs_unclassified_repeats_and_rerun_changes(
    spark, tmp_path
):
    rerun_rows = [
        ("s", "X", "species", NOON, "T", taxid, "S", 7, 0, 7, 0.5)
        for taxid in (3, 3, 9)
    ]
    overrides = {
        "genomes": [
            *TABLES["genomes"],
            ("bits", None, None, 9, None),
            ("lost", None, None, 3, None),
        ],
        "library_builds": [
            *TABLES["library_builds"],
            ("odd", ["other", "bits", "lost", "Other"]),
        ],
        "fastq_records": [
            (n, "S.fq.gz", "@r", seq, "I" * len(seq), NOON)
            for n, seq in enumerate(["G" * 31, "C" * 30, "A" * 40, UNIQUE_SEQ])
        ],
        "abundance_estimates": TABLES["abundance_estimates"] + rerun_rows,
    }
    folder = write_study(tmp_path, TABLES | overrides)
    plan_df, kmers_df, reruns_df = (
        queries.get_available_queries()[name](spark, folder)
        for name in ("build_plan", "top_unclassified_kmers", "rerun_changes")
    )
    assert rows_of(
        plan_df.filter("NOT build_ready"), "genome", "status", "n_builds"
    ) == [
        ("Other", "not_in_catalogue", 1),
        ("bits", "bad_taxid", 1),
        ("lost", "no_fasta", 1),
        ("other", "ok", 2),
    ]
    assert rows_of(kmers_df) == [("S", 1, "C" * 30, 2, 3), ("S", 2, "A" * 30, 1, 11)]
    assert rows_of(reruns_df, "taxonomy_id", "old_reads", "new_reads", "presence") == [
        (3, 30, 14, "both"),
        (4, 10, 0, "old_only"),
        (9, 0, 7, "new_only"),
    ]
