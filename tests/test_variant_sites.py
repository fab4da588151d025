"""Variant counting uses only the bases at variant sites."""

import random

from cladewise.operators.variants import variant_counts
from tests.brute_force import random_bases, reverse_complement
from tests.comparison import sum_plan_metric, rows_of

SCHEMA = (
    "sample_id string, contig_id long, start_pos long, strand string, seq string, stretch string, "
    "qual string"
)


def test_explodes_only_bases_at_variant_sites(spark):
    rng, rows = random.Random(1), []
    left_flank = random_bases(rng, 126)
    right_flank = random_bases(rng, 100)
    reference = left_flank + "AC" + right_flank
    variant = left_flank + "CG" + right_flank
    for start in range(150):
        read_and_ref = (variant[start : start + 70], reference[start : start + 70])
        rows.append(("S", 1, start + 1, "+", *read_and_ref, "I" * 70))
        rows.append(
            ("S", 1, start + 1, "-", *map(reverse_complement, read_and_ref), "I" * 70)
        )
    counts = variant_counts(spark.createDataFrame(rows, SCHEMA))
    assert rows_of(counts) == [
        (1, 127, "A", "S", 0, 140, 0, 0),
        (1, 128, "C", "S", 0, 0, 140, 0),
    ]
    assert sum_plan_metric(counts, "Generate", "numOutputRows") < 5 * len(rows)
