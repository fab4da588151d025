import pytest

from cladewise.operators.membership import BloomFilter
from cladewise.operators.skew import selective_left_join, fits_broadcast
from cladewise.storage import materialize
from tests.comparison import get_executed_plan, rows_of


@pytest.mark.parametrize(
    "session_name, n_keys, is_bypassed",
    [("spark", 300, False), ("cramped", 300, True), ("cramped", 3000, False)],
)
def test_every_join_strategy_matches_plain_join(
    request, session_name, n_keys, is_bypassed
):
    session = request.getfixturevalue(session_name)
    left_df = session.range(4000).selectExpr(
        "id", "int(nullif(id % 3500, 7)) a", "string(id % 2) b"
    )
    right_df = materialize(
        session.range(n_keys).selectExpr("3 * id AS a", "'0' AS b", "-id AS found")
    )
    join_keys = ["a", "b"]
    for how in ("left", "left_anti"):
        actual_df = selective_left_join(left_df, right_df, join_keys, how)
        expected_df = left_df.join(right_df, join_keys, how)
        assert ("Union" in get_executed_plan(actual_df)) == is_bypassed
        assert actual_df.columns == expected_df.columns
        assert sorted(actual_df.collect(), key=str) == sorted(
            expected_df.collect(), key=str
        )


def test_bloom_filter_split_preserves_rows_with_few_false_positives(spark):
    bloom = BloomFilter.of(spark.range(1000), "id", 1 << 20)
    candidates, non_matches = map(rows_of, bloom.split(spark.range(10_000), "id"))
    assert sorted(candidates + non_matches) == [(n,) for n in range(10_000)]
    assert candidates[:1000] == [(n,) for n in range(1000)] and len(candidates) < 1300


def test_broadcast_threshold_uses_uncompressed_size(sifting):
    wide_df = sifting.range(20, numPartitions=1).selectExpr(
        "id", "binary(repeat('x', 500)) AS bytes"
    )
    assert not fits_broadcast(materialize(wide_df))
    assert fits_broadcast(materialize(wide_df.limit(2)))
