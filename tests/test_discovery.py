"""Check validation and assembly against Python references, and variants against known counts."""

import os
import random
from collections import Counter, defaultdict

import pytest

from cladewise.operators import assembly
from cladewise.operators.variants import variant_counts
from cladewise.plans.discovery import ASSEMBLY_FILE, assemble_unclassified
from cladewise.queries import libraries
from cladewise.queries.study import SCHEME
from tests.brute_force import (
    run_length_encode,
    minimizers,
    random_bases,
    reverse_complement,
    runs,
    windows,
)
from tests.comparison import rows_of
from tests.files import fastq_text, read_files, write_files
from tests.studies import write_study
from tests.test_masking import masked

# Genera 2 and 3 contain species 4 to 7, and 8 is a strain of species 4.
LINEAGES = {4: (1, 2, 4), 5: (1, 2, 5), 6: (1, 3, 6), 7: (1, 3, 7), 8: (1, 2, 4, 8)}


def reference_chains(sequences: list[str], k: int, min_support: int) -> list[tuple]:
    unique_seqs = {min(seq, reverse_complement(seq)) for seq in sequences}
    counts = Counter(
        kmer for seq in unique_seqs for kmer in set(run_length_encode(seq, k))
    )
    support = {
        oriented_kmer: n
        for kmer, n in counts.items()
        if n >= min_support
        for oriented_kmer in (kmer, reverse_complement(kmer))
    }
    edges = {}
    for kmer in support:
        successors = [kmer[1:] + base for base in "ACGT" if kmer[1:] + base in support]
        if len(successors) == sum(base + kmer[1:] in support for base in "ACGT") == 1:
            edges[kmer] = successors[0]
    chain_by_kmer = {}
    for kmer in sorted(support.keys() - edges.values()) + sorted(support):
        chain = []
        while kmer and kmer not in chain_by_kmer:
            chain.append(kmer)
            chain_by_kmer[kmer], kmer = chain, edges.get(kmer)

    def to_sequence(chain: list[str]) -> str:
        return chain[0] + "".join(kmer[-1] for kmer in chain[1:])

    return sorted(
        (
            to_sequence(chain),
            len(to_sequence(chain)),
            sum(map(support.get, chain)) / len(chain),
        )
        for kmer, chain in chain_by_kmer.items()
        if kmer == chain[0]
        and to_sequence(chain) <= to_sequence(chain_by_kmer[reverse_complement(kmer)])
    )


@pytest.mark.parametrize(
    ("k", "min_support", "at_once"), [(4, 2, 1 << 20), (9, 1, 30), (10, 1, 500)]
)
def test_assembly_handles_branches_cycles_and_hairpins(
    cramped, monkeypatch, k, min_support, at_once
):
    monkeypatch.setattr(assembly, "FRAGMENTS_AT_ONCE", at_once)
    rng = random.Random(k)
    prefix, hairpin_arm, cycle, repeat_arm = (
        random_bases(rng, n) for n in (60, 25, 30, 12)
    )
    sequences = [
        prefix + "A" + random_bases(rng, 15),
        prefix[20:] + "C" + random_bases(rng, 15),
    ]
    sequences += [
        hairpin_arm + reverse_complement(hairpin_arm),
        cycle * 2,
        (repeat_arm + reverse_complement(repeat_arm)) * 2,
    ]
    sequences += [
        "G" * 20,
        "CA" * 10,
        "AT" * 10,
        "ACGNT",
        "",
        reverse_complement(sequences[0]),
    ]
    reads_df = cramped.createDataFrame(
        [(seq, len(seq)) for seq in sequences], ["seq", "length"]
    )
    actual = rows_of(assembly.assemble(reads_df, k, min_support))
    assert actual == reference_chains(sequences, k, min_support)


def test_assembled_sequences_are_written_to_fasta_with_ids(
    spark, library_folder, tmp_path
):
    unknown_seq = "C" + random_bases(random.Random(1), 98) + "C"
    reads = fastq_text(
        unknown_seq, unknown_seq[:70], reverse_complement(unknown_seq[41:])
    )
    raw_dir = write_files(tmp_path / "raw", {"S.fq.gz": reads})
    (contig,) = assemble_unclassified(
        spark, raw_dir, library_folder.path, f"{tmp_path}/out"
    ).collect()
    assert read_files(tmp_path / "out/assembly/files") == {
        ASSEMBLY_FILE: f">{contig.seq_id} length=100 support=2.00\n{unknown_seq[:80]}\n{unknown_seq[80:]}\n"
    }


def kmer_minimizers(seq: str) -> list[int | None]:
    return minimizers(seq, SCHEME.k, SCHEME.length, SCHEME.mask, SCHEME.toggle)


def reference_index(contigs: list[tuple[int, str]]) -> dict[int, tuple]:
    lineages_by_minimizer = defaultdict(list)
    for taxid, seq in contigs:
        for minimizer in set(kmer_minimizers(masked(seq.upper())[0])) - {None}:
            lineages_by_minimizer[minimizer].append(LINEAGES[taxid])
    return {
        minimizer: os.path.commonprefix(lineages)
        for minimizer, lineages in lineages_by_minimizer.items()
    }


def reference_call(kmers: list[int | None], index: dict[int, tuple]) -> int:
    hits = [(index[minimizer], n) for minimizer, n in runs(kmers) if minimizer in index]
    if len(hits) < 2:
        return 0
    scores = {
        lineage: sum(n for ancestor, n in hits if lineage[: len(ancestor)] == ancestor)
        for lineage, _ in hits
    }
    return os.path.commonprefix(
        [lineage for lineage in scores if scores[lineage] == max(scores.values())]
    )[-1]


@pytest.mark.parametrize("session_name", ["spark", "cramped"])
def test_validation_matches_leave_one_out_classification(
    request, session_name, tmp_path
):
    rng = random.Random(4)
    blocks = [random_bases(rng, rng.randint(22, 70)) for _ in range(14)] + [
        "CA" * 25,
        "N",
        "acgtt",
    ]
    taxids = {"a": 4, "b": 4, "c": 5, "d": 6, "e": 7, "f": 8}
    contigs = [
        (name, "".join(rng.choices(blocks, k=n))) for name in taxids for n in (0, 1, 9)
    ]
    builds = {"all": [*taxids, "a"], "alone": ["d"]}
    parents = {
        lineage[n]: lineage[max(n - 1, 0)]
        for lineage in LINEAGES.values()
        for n in range(len(lineage))
    }
    tables = {
        "taxon_nodes": [(*edge, "clade") for edge in parents.items()],
        "genomes": [(name, None, None, taxid, None) for name, taxid in taxids.items()],
        "library_builds": [*builds.items(), ("unready", ["a", "absent"])],
        "fasta_records": [
            (n, name, "x.fna", ">c", seq) for n, (name, seq) in enumerate(contigs)
        ],
    }
    expected = Counter()
    for build, names in builds.items():
        build_contigs = [(taxids[name], seq) for name, seq in contigs if name in names]
        for held_out_taxid, seq in build_contigs:
            indexes = reference_index(build_contigs), reference_index(
                [contig for contig in build_contigs if contig[0] != held_out_taxid]
            )
            for window in windows(kmer_minimizers(seq), 21):
                expected[
                    build,
                    held_out_taxid,
                    *(reference_call(window, index) for index in indexes),
                ] += 1

    session = request.getfixturevalue(session_name)
    actual = rows_of(
        libraries.library_validation(session, write_study(tmp_path, tables))
    )
    assert actual == sorted(
        (*key, n, key[3] not in (0, *LINEAGES[key[1]])) for key, n in expected.items()
    )
    assert {row[-1] for row in actual} == {False, True}


def test_variant_counts_ignore_duplicates_low_quality_bases_and_dna_damage(spark):
    # The reference sequence is CCAGTACGG, starting at position 11.
    def make_alignment(
        sample: str, seq: str, qual: str = "IIIIIIIII", strand: str = "+"
    ) -> tuple:
        ref_seq = "CCAGTaCGG" if strand == "+" else "CCGtACTGG"
        return sample, 1, 11, strand, seq, qual, ref_seq

    rows = [
        make_alignment("S", "TCAGGACGA"),
        make_alignment("S", "CCAGCACGG", "IIIIIIIIH"),
        make_alignment("S", "TCGTCCTGA", strand="-"),
        make_alignment("T", "CCATTACGG"),
        make_alignment("U", "CCATCACGG", "III45IIII"),
        make_alignment("V", "CCAGNACGG"),
    ]
    columns = [
        "sample_id",
        "contig_id",
        "start_pos",
        "strand",
        "seq",
        "qual",
        "stretch",
    ]
    assert rows_of(variant_counts(spark.createDataFrame(rows * 2, columns))) == [
        (1, 15, "T", "S", 0, 0, 2, 0),
        (1, 15, "T", "T", 0, 0, 0, 1),
        (1, 15, "T", "U", 0, 1, 0, 0),
    ]
