"""Small study datasets for tests. All data is synthetic, and much is deliberately malformed."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cladewise.sources.tables import SCHEMAS
from tests.brute_force import random_bases, reverse_complement

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}
CUTOFF = datetime(2025, 4, 15, tzinfo=UTC)
WIDE_TAXID = 9_000_000_001
DEEP_SPECIES = 145


def write_study(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every study table as Parquet. Tables missing from `tables` are written empty."""
    for name, ddl in SCHEMAS.items():
        columns = [column.split() for column in ddl.split(",")]
        schema = pa.schema(
            [(column, ARROW_TYPES[data_type]) for column, data_type in columns]
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet", 200
        )
    return str(output_dir)


def edge_case_tables() -> dict[str, list[tuple]]:
    """Build a study with ties, nulls, duplicates, deep and broken lineages, and unsafe names."""
    rng = random.Random(7)
    bases = _make_genome_bases(rng)
    records = _make_fastq_records(rng, bases)
    source_taxids = [13, 14, 22, DEEP_SPECIES, WIDE_TAXID, 777, None]
    tables = {
        "taxon_nodes": NODES,
        "taxon_names": NAMES,
        "genomes": GENOMES,
        "library_builds": BUILDS,
        "accession_taxids": ACCESSIONS,
        "fasta_records": _make_fasta_records(bases),
        "fastq_records": records,
        "read_labels": [
            (
                record[0],
                rng.choice(source_taxids),
                rng.choice([True, False, None]),
                rng.random() < 0.3,
            )
            for record in records[::3]
        ],
        "clade_reports": _make_clade_reports(rng),
        "abundance_estimates": _make_estimates(rng),
        "stage_lines": _make_stage_lines(rng),
        "run_notes": _make_log_entries(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


NODES = [
    (1, 1, "no rank"),
    (2, 1, "no rank"),
    (3, 2, "superkingdom"),
    (10, 3, "phylum"),
    (11, 10, "family"),
    (16, 11, "subfamily"),
    (12, 16, "genus"),
    (13, 12, "species"),
    (14, 12, "species"),
    (15, 14, "species"),
    (21, 11, "genus"),
    (22, 21, "species"),
    (WIDE_TAXID, 22, "strain"),
    (30, 1, "Phylum"),
    (31, 30, ""),
    (100, 3, "phylum"),
    *((taxid, taxid - 1, "clade") for taxid in range(101, DEEP_SPECIES)),
    (DEEP_SPECIES, DEEP_SPECIES - 1, "species"),
    # A second self-referencing root, a cycle and a missing parent, each with a child node.
    (500, 500, "no rank"),
    (501, 500, "species"),
    (600, 601, "genus"),
    (601, 600, "family"),
    (602, 600, "species"),
    (700, 699, "genus"),
    (701, 700, "species"),
]
NAMES = [
    (1, "root", None, "scientific name"),
    (10, "Zeta", None, "scientific name"),
    (10, "Älpha", None, "scientific name"),
    (11, ' Fowls, "true"\t', "Fowls <birds>", "scientific name"),
    (12, "Fowlus", None, "scientific name"),
    (13, "Fowlus refus", None, "scientific name"),
    (13, "Fowlus refus", None, "scientific name"),
    (13, "Aardfowl", None, "synonym"),
    (14, "Fowlus ferus", None, "Scientific name"),
    (22, "", None, "scientific name"),
    (DEEP_SPECIES, "Profundus | imus", None, "scientific name"),
]
GENOMES = [
    ("fowl_ref", "A.1", "Fowl", 13, "datasets"),
    ("fowl_twin", "A.2", None, 13, None),
    ("wild", "B.1", "Wild fowl", 14, "datasets"),
    ("nested", None, "A species in a species", 15, "datasets"),
    ("quail/east", "C.1", "Quail", WIDE_TAXID, "datasets"),
    ("_deep", "D.1", "Deep", DEEP_SPECIES, "datasets"),
    ("late", "E.1", "Added later", 22, "datasets"),
    ("retired", "F.1", "Retired taxid", 777, "datasets"),
    ("looped", "G.1", "Under a loop", 602, "datasets"),
    ("untaxed", "H.1", "No taxid", None, "datasets"),
    ("absent", "I.1", "No files", 22, "manual"),
    ("tiny", "J.1", "Shorter than k", 31, "datasets"),
]
_STANDARD = [
    "fowl_ref",
    "fowl_twin",
    "wild",
    "nested",
    "quail/east",
    "_deep",
    "wild",
    None,
]
BUILDS = [
    ("standard", _STANDARD),
    ("extended", [*_STANDARD, "late", "retired"]),
    ("../tiny", ["tiny"]),
    ("broken", ["Wild", "absent", "untaxed", "looped", "late"]),
    ("empty", []),
    ("nothing", None),
]
ACCESSIONS = [
    ("fowl_ref", "fowl_ref.1", 13, 1, "nucl_wgs"),
    ("fowl_ref", "fowl_ref.1", 14, None, "nucl_gb"),
    ("fowl_ref", "fowl_ref.1", 14, None, "nucl_gb"),
    ("fowl_ref", "fowl_ref.1", 22, 2, "nucl_gb"),
    ("wild", "wild.1", 0, 3, "nucl_gb"),
    ("wild", "wild.1", 777, 3, "nucl_wgs"),
    ("wild", "wild.2", 14, 4, "nucl_gb"),
    ("late", "late.1", None, 5, "nucl_gb"),
    ('"quoted', ' "quoted.1', WIDE_TAXID, 6, "dead_nucl"),
    ("", "", 13, None, "nucl_gb"),
]


def _make_genome_bases(rng: random.Random) -> dict[str, str]:
    shared_seq, family_seq, genus_seq = (random_bases(rng, 150) for _ in range(3))
    bases = {name: random_bases(rng, 500) + shared_seq for name, *_ in GENOMES}
    for name in ("fowl_ref", "wild", "nested"):
        bases[name] += genus_seq + family_seq
    bases["quail/east"] += reverse_complement(family_seq)
    bases["late"] += bases["wild"][:200] + bases["quail/east"][:100]
    bases["fowl_twin"] = bases["fowl_ref"][:300]
    bases["fowl_ref"] += "NNé" + "G" * 120 + random_bases(rng, 80).lower()
    bases["fowl_ref"] += random_bases(rng, 17_000)
    bases["tiny"] = "ACGTACGT"
    del bases["absent"]
    return bases


def _make_fasta_records(bases: dict[str, str]) -> list[tuple]:
    rows = []
    for index, (genome, sequence) in enumerate(bases.items()):
        newline = "\r\n" if index % 2 else "\n"
        lines = "".join(
            sequence[start : start + 60] + newline
            for start in range(0, len(sequence), 60)
        )
        rows.append(
            (genome, "data/a b+c.fna", f">{genome}.1 first{newline[:-1]}", lines)
        )
    rows += [
        ("fowl_ref", "data/a b+c.fna", ">fowl_ref.1\t again ", bases["fowl_ref"][:400]),
        ("fowl_ref", "data/a b+c.fna", ">copy", bases["fowl_ref"][:400]),
        ("fowl_ref", "../.up/_x%2F:[1].fasta", ">>odd|kraken:taxid|0013 t", None),
        ("fowl_ref", "../.up/_x%2F:[1].fasta", "> no id", "AC GT\tnn\n\n"),
        ("fowl_ref", "../.up/_x%2F:[1].fasta", ">", ""),
        ("wild", "Z.fna", ">w|kraken:taxid|1234567890123456|kraken:taxid|14", "ßacgt"),
        ("wild", "notes.fna.txt", ">ignored", "ACGT" * 20),
        ("absent", "upper.FNA", ">ignored", "ACGT" * 20),
        ("unlisted", "u.fna", ">u.1 not in the catalogue", bases["wild"][:90]),
    ]
    return [(7 * index - 20, *row) for index, row in enumerate(rows)]


def _make_fastq_records(rng: random.Random, bases: dict[str, str]) -> list[tuple]:
    def random_fragment(genome: str, length: int) -> str:
        sequence = bases[genome][: rng.choice([1200, None])]
        start = rng.randrange(len(sequence) - length)
        return sequence[start : start + length]

    def random_read() -> str:
        genomes = rng.choices(
            ["fowl_ref", "wild", "nested", "quail/east", "_deep", "late"], k=2
        )
        fragment = random_fragment(genomes[0], rng.randint(25, 110))
        position = rng.randrange(len(fragment))
        return rng.choice(
            [
                fragment,
                reverse_complement(fragment),
                fragment.lower(),
                fragment[:position] + rng.choice("ACGTNé") + fragment[position + 1 :],
                random_fragment(genomes[0], 36) + "N" + random_fragment(genomes[1], 36),
            ]
        )

    files = {
        "deep/qc_S2.fq.gz": [random_read() for _ in range(500)] + ["G" * 70] * 150,
        "again/redo_S2.fq.gz": [random_read() for _ in range(40)]
        + [bases["fowl_ref"][7900:8400]],
        "pit 7+/Sö.1.fq.gz": [random_read() for _ in range(150)]
        + ["", "ACGT", "N" * 40, "ß" * 31],
        "a/b.fq.gz": [random_read() for _ in range(30)],
        "a__b.fq.gz": [random_read() for _ in range(30)],
        "../_up:/%2F/.x_.fq.gz": [random_read() for _ in range(20)],
        "/abs//007.fq.gz": [random_bases(rng, 60) for _ in range(5)] + ["ACGT" * 15],
        "root_only4.fq.gz": [bases["_deep"][-100:]],
        "ignored.fq.gz.tmp": [random_read()],
        "IGNORED.FQ.GZ": [random_read()],
    }
    timestamps = [
        None,
        CUTOFF,
        CUTOFF - timedelta(microseconds=1),
        CUTOFF + timedelta(days=9),
    ]
    comments = ["", " comment", "\tcomment"]
    rows = [
        (
            path,
            f"@r{n}{rng.choice(comments)}",
            seq,
            rng.choice("@+I") * len(seq),
            timestamp,
        )
        for path, sequences in files.items()
        for n, (seq, timestamp) in enumerate(
            zip(sequences, rng.choices(timestamps, k=len(sequences)))
        )
    ]
    rows += rng.sample(rows, 60)
    rows += [
        ("bad_S8.fq.gz", "no at sign", "ACGT", "IIII", CUTOFF),
        ("bad_S8.fq.gz", None, None, None, None),
        ("cut_S6.fq.gz", "@cut", "ACGT", "II", CUTOFF),
        ("cut_S6.fq.gz", "@", None, "", CUTOFF),
        ("cut_S6.fq.gz", "@", "", "", CUTOFF),
        ("cut_S6.fq.gz", "@ends in return\r", "AC\r", "II\r", None),
    ]
    return [(3 * index - 50, *row) for index, row in enumerate(rows)]


def _inject_nulls(rng: random.Random, *values) -> tuple:
    return tuple(None if rng.random() < 0.06 else value for value in values)


_TAXA = [
    0,
    1,
    2,
    3,
    10,
    11,
    12,
    13,
    14,
    15,
    21,
    22,
    WIDE_TAXID,
    100,
    DEEP_SPECIES,
    602,
    777,
]


def _make_clade_reports(rng: random.Random) -> list[tuple]:
    rows = []
    for run in ("run/1", "_run2", "no distribution"):
        for sample in ("S1", "", "..", "S:4"):
            line_numbers = sorted(rng.sample(range(-3, 70_000), 40))
            for line_no in line_numbers:
                counts = rng.choices([-1, 0, 5, 10, 100, 5_000_000_000], k=2)
                rank_code = rng.choice(["U", "R", "R", "P", "G", "S", "S1", ""])
                name = " " * rng.randrange(8) + rng.choice(
                    ["taxon", '"quoted', "tab\tbed ", ""]
                )
                fields = (
                    round(rng.random(), 2),
                    *counts,
                    rank_code,
                    rng.choice(_TAXA),
                    name,
                )
                rows.append((run, sample, line_no, *_inject_nulls(rng, *fields)))
    rows.append(("run/1", "cut", 1, None, None, None, None, None, None))
    rows.append(("run/1", "sound", 1, 100.0, 12, 2, "R", 1, "root"))
    rows.append(("run/1", "sound", 2, 83.33, 10, 10, "S", 13, "  Fowlus refus"))
    return rows + rng.sample(rows, 40)


def _make_estimates(rng: random.Random) -> list[tuple]:
    rows = []
    timestamps = [
        CUTOFF - timedelta(days=1),
        CUTOFF - timedelta(microseconds=1),
        CUTOFF,
    ]
    names = [
        "Fowlus",
        " Fowlus\t",
        "",
        'with "quotes", too',
        "name",
        'b\\"s',
        "#hash\r",
    ]
    fractions = [0.001, 0.00099, 0.5, 0.0, -1.0, float("nan")]
    for run in ("run/1", "_run2", "Run3"):
        for sample in rng.sample(
            ["S1", "S,2", "", ".S4", "BLANK1", "BLANK2", "blank"], 5
        ):
            for rank in rng.sample(["species", "genus", "phylum", "order"], 3):
                for _ in range(rng.randint(1, 12)):
                    n_reads = rng.choice([-3, 0, 1, 7, 7, 40, 5_000_000_000])
                    values = (
                        rng.choice(names),
                        rng.choice(_TAXA),
                        "S",
                        n_reads,
                        0,
                        n_reads,
                    )
                    values = _inject_nulls(rng, *values, rng.choice(fractions))
                    rows.append((run, sample, rank, rng.choice(timestamps), *values))
    rows.append(
        (
            "uncontrolled",
            "S1",
            "genus",
            CUTOFF,
            None,
            None,
            None,
            None,
            None,
            None,
            None,
        )
    )
    rows.append(
        (
            "uncontrolled",
            "S9",
            "species",
            CUTOFF,
            "Alone",
            31,
            "S",
            4,
            0,
            4,
            float("inf"),
        )
    )
    return rows + rng.sample(rows, 20)


def _make_stage_lines(rng: random.Random) -> list[tuple]:
    def random_hit_list() -> str:
        labels = rng.choices(["A", "013", *map(str, _TAXA)], k=rng.randint(1, 6))
        return " ".join(
            f"{label}:{rng.choice([0, 1, 3, 10**15 - 1])}" for label in labels
        )

    def random_distribution() -> list[str | None]:
        genome_taxids = [13, 14, 15, 22, WIDE_TAXID, DEEP_SPECIES, 777]
        lines = [
            f"{mapped_taxid}\t"
            + " ".join(
                f"{genome_taxid}:{rng.choice([0, 3, 50])}:{rng.choice([100, 6_000_000_000])}"
                for genome_taxid in rng.choices(genome_taxids, k=4)
            )
            for mapped_taxid in rng.choices(_TAXA, k=25)
        ]
        return [
            "mapped_taxid\tentries",
            "12\t 13:1:0  13:2 x 13:9:90\r",
            None,
            "1\t2\t3",
            *lines,
        ]

    header = "classifier,clade,tax_id,"
    files = {
        ("lengths", "r", "x/_a.txt"): [
            "a\t5",
            "a\t5",
            '"b\t007',
            "\t0",
            "c\t230",
            None,
            "",
        ],
        ("lengths", "r", "b:c.txt"): [
            "a\t123456",
            "a\t5\t6",
            "a\t٣",
            "a\t-1",
            "a 5",
            "d\t5\r",
        ],
        ("kmer_matrix", "r", "m1.csv"): [
            "length,k_100,count,k_20,k_23,k_x,k_123456,k_020",
            "50,1,2,300,200,9,9,4",
            "50,1,2,300,200,9,9,4",
            "60,,1,1.5,999999999999999",
            None,
        ],
        ("kmer_matrix", "r", "m2.csv"): ["k_7"],
        ("kmer_matrix", "r", "m3.csv"): [None, "length,k_20", "5,6"],
        ("calls", "r", "calls.tsv"): [
            *(
                f"C\tr{n}\t{rng.choice(_TAXA)}\t50\t{random_hit_list()}"
                for n in range(150)
            ),
            "C\t\t13\t\tA:5",
            "C\tr\t13\t50\t13:5 ",
            "C\tr\t13\t50\t13:5\r",
            "C\tr\tx\t50\t13:5",
            "C\tr\t13\t50",
            None,
        ],
        (
            "distribution",
            "run/1",
            "one/database50mers.kmer_distrib",
        ): random_distribution(),
        (
            "distribution",
            "run/1",
            "One/database050mers.kmer_distrib",
        ): random_distribution(),
        ("distribution", "_run2", "database50mers.kmer_distrib"): random_distribution(),
        (
            "distribution",
            "_run2",
            "old_database50mers.kmer_distrib",
        ): random_distribution(),
        (
            "distribution",
            "no distribution",
            "n/database75mers.kmer_distrib",
        ): random_distribution(),
        ("standardized", "run/1", "S1/S1_species.csv"): [
            header + '"S,""1"""',
            "k,Fowlus,13,0.25",
            ' k ,"Fowlus\t", 13,5e-1',
            'k,"a, ""b""",013,NaN',
            ",,,",
            'k,stray"quote,1,0.5',
            'k,"open,1,0.5',
            "k,five,1,2,3",
            "k,Huge,2,1e999",
            "k,Suffixed,2,1d",
            None,
        ],
        ("standardized", "run/1", "S2/S2_species.csv"): [
            header + " S2",
            "k,Other,14,.5",
        ],
        ("standardized", "run/1", "S3/S3_species.csv"): [header + "S3"],
        ("standardized", "run/1", "S4/S4_species.csv"): ["cut,header", "k,Lost,9,0.5"],
        ("standardized", "run/1", "S1/S1_genus.csv"): [
            header + "S1",
            "k, Only ,12,0.1",
            "junk",
        ],
        ("standardized", "_run2", "a_genus.csv"): [header + "Twice", "k,Fowlus,12,0.5"],
        ("standardized", "_run2", "b_genus.csv"): [header + "Twice", "k,Fowlus,12,0.5"],
        ("standardized", "_run2", "no/underscore"): [header, "k,Fowlus,12,0.5"],
    }
    rows = [
        (path, line_no, run, kind, text)
        for (kind, run, path), lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    rows.append(("m4.csv", 2, "r", "kmer_matrix", "length,k_20"))
    rows.append(("S5/S5_species.csv", 5, "run/1", "standardized", "k,Headless,9,0.5"))
    return rows


def _make_log_entries(rng: random.Random) -> list[tuple]:
    rows = []
    for note_id in rng.sample(range(-100_000, 100_000), 260):
        sample = rng.choice(["busy"] * 12 + [f"S{n}" for n in range(24)])
        timestamp = CUTOFF + timedelta(
            seconds=rng.choice([-1, 0, 1, 3599, 3600, 90_000.5])
        )
        rank = rng.choice(["-", "phylum", "species"])
        status = rng.choice(
            ["START", "START", "START", "OK", "OK", "SKIP", "FAIL", "ok"]
        )
        timestamp, rank, status = _inject_nulls(rng, timestamp, rank, status)
        stage = rng.choice(["kraken2", "bracken", "bracken", "other"])
        rows.append(
            (note_id, timestamp, sample, "raw/x.fq.gz", stage, rank, status, "made up")
        )
    return rows + rng.sample(rows, 60)
