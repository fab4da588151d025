"""Skew helpers must match the equivalent plain operations and spread hot keys across partitions."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count_distinct,
    desc,
    size,
    spark_partition_id,
)

from cladewise.operators import skew
from cladewise.operators.membership import BloomFilter
from cladewise.storage import materialize, write_bucketed
from tests.comparison import get_executed_plan, rows_of
from tests.conftest import CONSTRAINED_SETTINGS, session_with_settings


@pytest.fixture(scope="module")
def events():
    """Return (key, position, value) rows, about half of which share a single hot key."""
    rng = random.Random(1)
    return [
        (
            rng.choice(["hot"] * 5 + list("abcde")),
            position,
            rng.choice([None, None, position]),
        )
        for position in rng.sample(range(-3000, 3000), 1500)
    ]


def make_events_df(session, events):
    return session.createDataFrame(events, "key string, position long, value long")


def test_small_lookup_table_is_broadcast(spark):
    lookup_df = materialize(spark.range(5))
    assert "Exchange hashpartitioning" not in get_executed_plan(
        skew.lookup(spark.range(99), lookup_df, ["id"])
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_table_lookup_salts_hot_keys(cramped, how):
    df = cramped.range(30_000).selectExpr(
        "id", "CASE WHEN id < 10000 THEN 7 WHEN id < 20000 THEN id END AS key"
    )
    lookup_df = cramped.range(25_000).selectExpr(
        "id AS key", "explode(array(1, 2)) AS copy"
    )
    joined_df = skew.lookup(df, materialize(lookup_df), ["key"], how)
    assert rows_of(joined_df) == rows_of(df.join(lookup_df, "key", how))
    key_partitions = rows_of(
        joined_df.withColumn("task", spark_partition_id()), "key", "task"
    )
    assert len({partition_id for key, partition_id in key_partitions if key == 7}) > 1


@pytest.mark.parametrize(
    ("max_bytes", "passed_share"), [(1 << 20, 0.02), (10_000, 0.25)]
)
def test_bloom_filter_fits_size_limit_without_false_negatives(
    spark, max_bytes, passed_share
):
    bloom = BloomFilter.of(spark.range(20_000), "id", max_bytes)
    assert 8 * bloom.table.agg(F.sum(array_size("_words"))).first()[0] <= max_bytes
    filtered_df = bloom.sift(
        spark.range(-1, 120_000).selectExpr("nullif(id, -1) AS id"), "id"
    )
    assert filtered_df.filter("id IS NULL OR id < 20000").count() == 20_001
    assert filtered_df.filter("id >= 20000").count() < passed_share * 100_000


def test_sharded_bloom_filter_works_when_single_filter_exceeds_size_limit(spark):
    keys_df, max_bytes = spark.range(20_000), 4096
    assert BloomFilter.of(keys_df, "id", max_bytes) is None
    bloom = BloomFilter.of(keys_df, "id", max_bytes, in_shards=True)
    assert (
        8 * bloom.table.agg(F.sum(size("_words"))).first()[0]
        == max_bytes * bloom.n_shards
    )
    filtered_df = bloom.sift(
        spark.range(-1, 120_000).selectExpr("nullif(id, -1) AS id"), "id"
    )
    assert filtered_df.filter("id IS NULL OR id < 20000").count() == 20_001
    assert filtered_df.filter("id >= 20000").count() < 0.05 * 100_000


@pytest.mark.parametrize(("n_keys", "rows_travel"), [(25, False), (50_000, True)])
def test_bucketed_lookup_shuffles_only_distinct_keys_when_keys_repeat(
    sifting, tmp_path, n_keys, rows_travel
):
    lookup_df = sifting.range(0, 9000, 2).selectExpr("id AS key", "-id AS value")
    bucketed_df = write_bucketed(lookup_df, f"{tmp_path}/table", "key", 4)
    df = sifting.range(50_000).selectExpr("id", f"nullif(id % {n_keys}, 4) AS key")
    actual = skew.bucketed_lookup(df, bucketed_df, "key", "left")
    assert ("hashpartitioning" in get_executed_plan(actual)) == rows_travel
    expected = df.join(lookup_df, "key", "left")
    assert rows_of(actual, *expected.columns) == rows_of(expected)


def test_row_numbers_continue_across_partitions(cramped, events):
    numbered_df = skew.with_group_row_number(
        make_events_df(cramped, events), ["key"], [desc("position")], "number"
    )
    assert rows_of(numbered_df, "key", "position", "number") == sorted(
        (key, position, sum(k == key and p >= position for k, p, _ in events))
        for key, position, _ in events
    )


@pytest.mark.parametrize("n", [3, 1001])
def test_top_n_with_and_without_window_group_limit(spark, n):
    df = spark.range(2000).withColumn("key", col("id") < 2)
    top_df = skew.top_n_per_group(df, ["key"], [desc("id")], n)
    expected = [(0, 2), (1, 1), *((2000 - rank, rank) for rank in range(n, 0, -1))]
    assert rows_of(top_df, "id", "place") == expected
    assert ("WindowGroupLimit" in get_executed_plan(top_df)) == (n == 3)


def test_previous_non_null_value_carries_across_partitions(spark, events):
    # With five rows per partition, many partitions contain only null values.
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "300")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = make_events_df(session, events)
    df = skew.with_previous_non_null(df, ["key"], ["position"], col("value"), "before")
    session.conf.set("spark.sql.shuffle.partitions", "8")

    def get_previous_value(key, position):
        preceding_values = [
            v for k, p, v in events if k == key and p < position and v is not None
        ]
        return max(preceding_values, default=None)

    assert rows_of(df, "position", "before") == sorted(
        (position, get_previous_value(key, position)) for key, position, _ in events
    )


@pytest.mark.parametrize("keys", [[], ["matrix"]])
def test_large_matrix_is_complete_and_spans_multiple_partitions(spark, keys):
    rows = (
        spark.range(700)
        .selectExpr("id AS row", "id < 1000 AS matrix")
        .select("row", *keys)
    )
    columns = (
        spark.range(600)
        .selectExpr("id AS col", "id < 1000 AS matrix")
        .select("col", *keys)
    )
    cells = skew.matrix_cells(rows, columns, keys).withColumn(
        "task", spark_partition_id()
    )
    counts = cells.agg(
        F.count("*"), count_distinct("row", "col"), count_distinct("task")
    )
    n_cells, n_distinct, n_partitions = counts.first()
    assert n_cells == n_distinct == 700 * 600
    assert n_partitions > 1
    assert "Cartesian" not in get_executed_plan(
        cells
    ) and "NestedLoop" not in get_executed_plan(cells)


def rows_per_partition(df) -> list[int]:
    return [count for _, count in df.groupBy(spark_partition_id()).count().collect()]


def test_bucketed_lookup_spreads_hot_and_null_keys_across_buckets(cramped, tmp_path):
    lookup_df = cramped.range(500).selectExpr("id AS key", "-id AS value")
    bucketed_df = write_bucketed(lookup_df, f"{tmp_path}/it's here", "key", 8)
    df = cramped.range(30_000).selectExpr(
        "id", "array(7, NULL, id % 1000)[int(id % 3)] AS key"
    )
    actual = skew.bucketed_lookup(df, bucketed_df, "key", "left")
    assert rows_of(actual) == rows_of(
        df.selectExpr("*", "if(key < 500, -key, NULL) AS value")
    )
    assert max(rows_per_partition(actual)) < 5000


def test_tiled_join_spreads_key_skewed_on_both_sides(spark):
    session = session_with_settings(
        spark, CONSTRAINED_SETTINGS | {"spark.sql.shuffle.partitions": "32"}
    )
    df = session.range(3010).selectExpr("greatest(id, 2999) AS key", "id AS a")
    joined_df = skew.tiled_join(
        df, materialize(df.withColumnRenamed("a", "b")), ["key"]
    )
    expected = sum(range(3000)) ** 2 + sum(n * n for n in range(3000, 3010))
    assert joined_df.selectExpr("count(*)", "sum(a * b)").first() == (
        3000**2 + 10,
        expected,
    )
    assert max(rows_per_partition(joined_df)) < 0.4 * 3000**2


@pytest.mark.parametrize("session", ["spark", "sifting", "cramped"])
def test_sparse_lookup_shuffles_unmatched_rows_only_if_no_bloom_filter_fits(
    request, session, monkeypatch
):
    spark = request.getfixturevalue(session)
    original_join = skew.salted_join
    shuffle_counts = []

    def spy_join(left_df, *args):
        shuffle_counts.append(left_df.count())
        return original_join(left_df, *args)

    monkeypatch.setattr(skew, "salted_join", spy_join)
    lookup_df = materialize(
        spark.range(0, 100_000, 50).selectExpr("id AS key", "-id AS value")
    )
    df = spark.range(100_000).selectExpr("nullif(id, 0) AS key")
    actual = rows_of(skew.sparse_lookup(df, lookup_df, "key"))
    assert actual == [(key, -key) for key in range(50, 100_000, 50)]
    assert (
        sum(shuffle_counts)
        <= {"spark": 0, "sifting": 4000, "cramped": 100_000}[session]
    )
